"""Normalize source-specific records into events with a common envelope schema."""
