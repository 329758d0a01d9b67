"""Telemetry models and analyses, with one package per domain.

In each package, ``jobs.py`` contains the entry points, which take a SparkSession and a data directory.
The other modules contain DataFrame transformations. Each ``.sql`` file is an independent reference
implementation of a job, used by the tests.
"""
