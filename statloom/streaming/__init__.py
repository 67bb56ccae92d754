"""Structured Streaming jobs over landing folders of detection files."""
