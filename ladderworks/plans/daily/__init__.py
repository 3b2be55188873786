"""The daily pipeline: collect, validate and process snapshots, then publish the results."""
