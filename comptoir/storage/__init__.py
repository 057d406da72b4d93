"""Table storage and load strategies for any file system that Spark supports."""
