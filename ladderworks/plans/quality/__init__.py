"""Checks for data quality issues that the quality gate does not cover."""
