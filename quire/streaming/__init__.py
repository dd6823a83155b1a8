"""Structured Streaming jobs over the script-text stream, and their result tables."""
