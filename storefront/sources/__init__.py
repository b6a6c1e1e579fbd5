"""Readers of the raw feeds, and writers of warehouse partitions."""
