"""Scalar Spark SQL expression helpers.

Each function takes and returns SQL expression strings, so it can be used in ``selectExpr``,
``where`` and the lambdas of higher-order array functions. Results do not depend on the session
time zone or ANSI mode.
"""
