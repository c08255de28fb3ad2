"""Life event dates and the ages derived from them."""
