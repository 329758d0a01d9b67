"""Model builds and the scheduled refresh, which runs ingestion first."""
