"""Stationarity tests, change-point detection, and the detection latency of simpler baselines."""
