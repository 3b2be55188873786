"""DataFrame transformations shared across plans, with their SQL equivalents where available."""
