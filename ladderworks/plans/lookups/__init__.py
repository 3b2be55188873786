"""Reports on collector health and API quota usage."""
