"""Source mixing and token packing, which turn documents into training sequences."""
