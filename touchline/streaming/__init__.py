"""Structured Streaming jobs that ingest Parquet files from input directories.

No job uses a watermark: records may arrive days late or be redelivered, and neither must affect the result.
"""
