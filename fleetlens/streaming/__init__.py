"""Structured Streaming jobs over arriving exports."""
