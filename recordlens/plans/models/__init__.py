"""Models that impute missing values in the source tables, trained on manually labelled rows."""
