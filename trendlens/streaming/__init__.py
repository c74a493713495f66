"""Structured Streaming jobs with checkpointed running totals and per-batch snapshot publishing."""
