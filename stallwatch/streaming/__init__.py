"""Structured Streaming jobs over the live request feed and the event files."""
