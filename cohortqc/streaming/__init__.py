"""Incremental processing of arriving files and of a growing run log."""
