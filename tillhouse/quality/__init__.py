"""Data quality checks that report what cleaning would drop, set to null or hide."""
