"""SQL expressions for arithmetic on timestamps without a time zone (TIMESTAMP_NTZ)."""

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Seconds from _ORIGIN to 9999-12-31 23:59:59, the end of Spark's timestamp range.
_MAX_SECONDS = 315_537_897_599


def to_whole_seconds(timestamp: str) -> str:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return f"CAST({timestamp} - {_ORIGIN} AS bigint)"


def add_seconds(timestamp: str, seconds: str) -> str:
    """Add whole seconds to a timestamp, returning null if the result is outside the years 1 to 9999."""
    in_range = f"{to_whole_seconds(timestamp)} + double({seconds}) BETWEEN 0 AND {_MAX_SECONDS}"
    return f"IF({in_range}, {timestamp} + ({seconds}) * INTERVAL '1' SECOND, NULL)"


def to_utc_ntz(timestamp_ltz: str) -> str:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp_ltz}) * INTERVAL '0.000001' SECOND)"


def zone_or_null(zone_name: str) -> str:
    """Return the time zone name, or null for an unrecognised name that would make Spark raise an error."""
    is_parseable = f"try_cast(concat('2000-01-01 00:00:00 ', {zone_name}) AS timestamp_ltz) IS NOT NULL"
    return rf"IF({zone_name} RLIKE r'^[A-Za-z][\w/+-]*\z' AND {is_parseable}, {zone_name}, NULL)"
