"""Training-load features and tests for unusual load before regime changes."""
