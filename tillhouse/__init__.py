"""A PySpark sales warehouse for an online marketplace.

Loads raw exports into a star schema, ingests manually entered records, and builds reports, data
quality checks, streaming jobs and models on top. Every job takes a SparkSession and a data
directory; the underlying DataFrame transformations can also be used on their own.
"""

__version__ = "0.1.0"
