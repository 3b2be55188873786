"""Batch jobs and reports, grouped by subject area.

Each consists of a DataFrame transformation and a named query that runs it on a data directory. Queries that
write data accept an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
