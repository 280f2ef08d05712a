"""Structured Streaming jobs over the change exports."""
