"""Ingestion of landed pages, responses and exports into the raw tables."""
