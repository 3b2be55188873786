"""Jobs that report which records the collector received, retained and dropped."""
