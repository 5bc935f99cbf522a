"""Ingest manually entered records: cast types, enrich with seller data and append."""
