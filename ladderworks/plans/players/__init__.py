"""Queries on player history over the season."""
