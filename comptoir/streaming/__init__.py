"""Structured Streaming jobs. Each processes the available data and stops, or keeps running on a trigger interval."""
