"""Summaries, rankings and distributions for analysts."""
