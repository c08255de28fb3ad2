"""Document quality scoring and language identification."""
