"""Geospatial analysis of customer and seller locations and distances."""
