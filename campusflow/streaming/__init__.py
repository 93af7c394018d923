"""Structured Streaming jobs over the call stream, and incremental merges of
billing batches and remote page fetches."""
