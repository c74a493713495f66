"""Readers for posts, the raw feed, configuration tables and stored result snapshots."""
