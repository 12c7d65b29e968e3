"""Batch jobs parameterised by DataFrames, paths and settings, with no hardcoded tables or dates."""
