"""Structured Streaming jobs and the keyed Parquet tables their sinks upsert into."""
