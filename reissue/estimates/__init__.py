"""Sketch-based approximate aggregations and statistical models."""
