"""Structured Streaming jobs that incrementally update tables as files arrive.

Each `start_...` function starts a query on the given streams and returns it. By default the query
processes all available data and stops; with `every="1 minute"` it keeps running on that trigger
interval. Either way it resumes from its checkpoint. No job sets a watermark, because late data
must never be dropped.
"""
