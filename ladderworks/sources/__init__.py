"""Readers and writers for landing tables, snapshot files, published outputs and persisted state."""
