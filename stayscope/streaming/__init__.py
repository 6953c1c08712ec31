"""Structured Streaming jobs that incrementally update tables from feeds of later snapshots."""
