"""Standalone queries for each step of the daily pipeline, for tracing rows during debugging."""
