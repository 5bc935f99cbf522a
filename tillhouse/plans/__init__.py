"""Warehouse pipelines: stage the raw tables, build the star schema and keep both up to date."""
