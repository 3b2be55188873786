"""Streaming jobs that incrementally update stored tables, regardless of arrival order or batch boundaries."""
