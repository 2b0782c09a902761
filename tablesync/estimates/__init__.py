"""Estimates from sketches, samples and small models for when exact results are too expensive."""
