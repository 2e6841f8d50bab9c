"""Structured Streaming jobs that consume the feed of weather readings."""
