"""Build a validated list of loads from the configuration tables."""
