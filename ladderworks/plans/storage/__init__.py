"""Jobs that load, merge and export stored tables."""
