"""Readers of the input tables and of the pipeline's own written outputs."""
