"""Structured Streaming jobs over the area reading and station weather feeds."""
