"""SQL expressions for parsing device payloads. Unparseable values become null."""

from vitalshift.functions.clock import to_utc_ntz

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
_DECIMAL_PATTERN = r"r'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z'"
_DATE_PATTERN = r"r'^\d{4}-\d{2}-\d{2}\z'"
_OFFSET_PATTERN = r"r'^\d{4}-.+:.+[+-]\d{2}:?\d{2}\z'"


def _parse_json(text: str, data_type: str, accept_condition: str) -> str:
    # from_json ignores anything after the first value. To detect trailing content, wrap the text in a
    # map between two sentinel keys. The sentinel is the text's own hash, so the text cannot contain it.
    # The parsed map has exactly these two entries only if the text is a single JSON value.
    sentinel = f"string(xxhash64({text}))"
    envelope = f"""concat('{{"sealed":{{"', {sentinel}, '":', {text}, ',"', {sentinel}, '":null}}}}')"""
    parsed = f"from_json({envelope}, 'sealed map<string, {data_type}>, error string', {_JSON_OPTIONS})"
    is_single_value = f"map_keys(doc.sealed) = array_repeat({sentinel}, 2)"
    return f"map_values(get(filter(array({parsed}), doc -> {is_single_value} AND ({accept_condition})), 0).sealed)[0]"


def parse_json_lenient(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``. Malformed JSON and individual fields that do not match the schema become null."""
    # Parsing with a placeholder schema reads no fields, so it can fail only on syntax errors.
    is_well_formed = f"from_json(doc.error, 'unused int, error string', {_JSON_OPTIONS}).error IS NULL"
    return _parse_json(text, data_type, f"doc.error IS NULL OR {is_well_formed}")


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``, returning null if it is malformed or any field does not match the schema."""
    return _parse_json(text, data_type, "doc.error IS NULL")


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN doubles with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def number(text: str) -> str:
    """Parse a decimal string as a finite double."""
    return f"IF({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def whole_number(text: str) -> str:
    """Parse a decimal string as a bigint, rounding half away from zero."""
    return f"try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)"


def round_to_bigint(value: str) -> str:
    """Convert a double to a bigint, rounding half away from zero."""
    # Skip round() where possible: it is slow on doubles, and most samples are already whole numbers.
    return f"try_cast(IF({value} = rint({value}), {value}, round({value})) AS bigint)"


def flag(text: str) -> str:
    """Parse a string as a boolean."""
    return f"try_cast({text} AS boolean)"


def wall_clock(text: str) -> str:
    """Parse a string as a local timestamp (TIMESTAMP_NTZ), ignoring any UTC offset."""
    return (
        f"IF(ltrim({text}) LIKE '____-__-__%', try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_utc_timestamp(text: str) -> str:
    """Parse a timestamp and convert it to UTC. Values without an offset are assumed to be in UTC."""
    return f"IF({text} RLIKE {_OFFSET_PATTERN}, {to_utc_ntz(f'try_cast({text} AS timestamp_ltz)')}, {wall_clock(text)})"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return f"IF({text} RLIKE {_DATE_PATTERN}, try_cast({text} AS date), NULL)"


def verbatim(text: str) -> str:
    """Return the text unchanged."""
    return text
