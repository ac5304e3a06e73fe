"""Streaming jobs that update stored tables and handle late, duplicate and out-of-order rows."""
