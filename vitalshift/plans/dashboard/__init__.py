"""Regime labels from manually maintained boundaries, and the dashboard measures built on them."""
