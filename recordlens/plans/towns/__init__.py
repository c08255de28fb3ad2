"""Town-level aggregations of ads and job titles."""
