"""Readers for input tables and landed payloads, and writers for results."""
