"""Structured Streaming jobs over the post feed."""
