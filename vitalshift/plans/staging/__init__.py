"""Typed, deduplicated views of the raw tables."""
