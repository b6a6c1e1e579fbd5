"""Structured Streaming jobs that land raw feeds restartably."""
