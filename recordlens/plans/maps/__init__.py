"""Point, marker and choropleth layers for maps."""
