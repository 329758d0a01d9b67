"""Staging of activity streams.

A *track* is one row per activity with a typed array for each sample column. Streams arrive as
arrays and stay arrays through joins and coverage checks; they are exploded to one row per sample
only at the end, which avoids shuffling individual sample rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from vitalshift.functions.parsing import (
    finite_or_null,
    flag,
    parse_json_strict,
    parse_json_lenient,
    round_to_bigint,
    number,
)
from vitalshift.operators.partitioning import repartition_if_small
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.sources.catalog import ACTIVITY_KEY


def _parse_string_array(json: str) -> str:
    return parse_json_lenient(json, "array<string>")


# Try a strict parse of the whole array first; fall back to per-element conversion if any element is malformed.
def _parse_double_array(json: str) -> str:
    return f"coalesce({parse_json_strict(json, 'array<double>')}, transform({_parse_string_array(json)}, text -> {number('text')}))"


def _parse_boolean_array(json: str) -> str:
    return f"coalesce({parse_json_strict(json, 'array<boolean>')}, transform({_parse_string_array(json)}, text -> {flag('text')}))"


def _pairs(json: str) -> str:
    strict_expr = parse_json_strict(json, "array<array<double>>")
    return f"coalesce({strict_expr}, transform({_parse_string_array(json)}, pair -> {_parse_double_array('pair')}))"


# Maps each known stream type to its parser and the sample columns derived from an array element ``x``.
STREAM_TYPES = {
    "time": (_parse_double_array, {"time_offset_sec": round_to_bigint("x")}),
    "heartrate": (_parse_double_array, {"heartrate": round_to_bigint("x")}),
    "cadence": (_parse_double_array, {"cadence_spm": round_to_bigint("x")}),
    "velocity_smooth": (_parse_double_array, {"velocity_mps": finite_or_null("x")}),
    "altitude": (_parse_double_array, {"altitude_m": finite_or_null("x")}),
    "grade_smooth": (_parse_double_array, {"grade_pct": finite_or_null("x")}),
    "distance": (_parse_double_array, {"distance_m": finite_or_null("x")}),
    "moving": (_parse_boolean_array, {"is_moving": "x"}),
    "latlng": (
        _pairs,
        {
            "latitude": finite_or_null("get(x, 0)"),
            "longitude": finite_or_null("get(x, 1)"),
        },
    ),
}
_BACKFILL_STREAM_TYPES = ("time", "heartrate")


def count_non_null(array_expr: str) -> str:
    """Return SQL that counts the non-null elements of a track's array, or 0 if the stream is missing."""
    return f"coalesce(array_size(array_compact({array_expr})), 0L)"


def activity_tracks(raw_streams: DataFrame) -> DataFrame:
    """Build tracks from the latest version of each stream. ``n_samples`` is the length of the longest stream.

    Streams of an unknown type produce no column but still count towards ``n_samples``.
    """
    is_latest = (
        "(version, i) -> NOT version.stream_type <=> get(unknown, i + 1).stream_type"
    )
    tracks = _parse_streams(raw_streams, STREAM_TYPES)
    lengths = [
        f"array_size({column})"
        for _, outputs in STREAM_TYPES.values()
        for column in outputs
    ]
    lengths.append(f"array_max(filter(unknown, {is_latest}).length)")
    return tracks.selectExpr(
        "* EXCEPT (unknown)", f"greatest({', '.join(lengths)}, 0L) AS n_samples"
    )


def build_heart_rate_tracks(raw_streams: DataFrame) -> DataFrame:
    """Build tracks with only the time and heart-rate streams needed to match watch readings."""
    return _parse_streams(raw_streams, _BACKFILL_STREAM_TYPES).drop("unknown")


def track_samples(tracks: DataFrame) -> DataFrame:
    """Explode to one row per zero-based ``sample_index``, null-padding shorter arrays and repeating other columns."""
    array_columns = _get_sample_columns(tracks)
    scalar_columns = [
        column
        for column in tracks.columns
        if column not in (*array_columns, "n_samples")
    ]
    zip_args = [f"coalesce({column}, array())" for column in array_columns]
    if "n_samples" in tracks.columns:
        zip_args.append("array_repeat(true, int(n_samples))")
    samples = tracks.selectExpr(
        *scalar_columns,
        f"posexplode(arrays_zip({', '.join(zip_args)})) AS (index, sample)",
    )
    value_exprs = (
        f"sample.`{i}` AS {column}" for i, column in enumerate(array_columns)
    )
    return samples.selectExpr(
        *scalar_columns, "bigint(index) AS sample_index", *value_exprs
    )


def _get_sample_columns(tracks: DataFrame) -> list[str]:
    return [
        field.name for field in tracks.schema if isinstance(field.dataType, ArrayType)
    ]


def _parse_streams(raw_streams: DataFrame, stream_types: Collection[str]) -> DataFrame:
    """Parse ``stream_types`` into sample columns for each activity, passing through the ``unknown`` column."""
    # The streams that are only ever needed together share one parse expression, which keeps the plan small.
    batched_types = [
        name
        for name in stream_types
        if STREAM_TYPES[name][0] is _parse_double_array
        and name not in _BACKFILL_STREAM_TYPES
    ]
    json_columns = ", ".join(f"{name}_json" for name in batched_types)
    parse_exprs = (
        [
            f"transform(array({json_columns}), json -> {_parse_double_array('json')}) AS together"
        ]
        if batched_types
        else []
    )
    output_exprs = []
    for name in stream_types:
        parse, outputs = STREAM_TYPES[name]
        array_ref = (
            f"together[{batched_types.index(name)}]"
            if name in batched_types
            else f"{name}_elements"
        )
        parse_exprs += (
            [] if name in batched_types else [f"{parse(f'{name}_json')} AS {array_ref}"]
        )
        output_exprs += [
            f"transform({array_ref}, x -> {expr}) AS {column}"
            for column, expr in outputs.items()
        ]
    parsed_df = _collect_latest_streams(raw_streams).selectExpr(
        *ACTIVITY_KEY, "unknown", *parse_exprs
    )
    return parsed_df.selectExpr(*ACTIVITY_KEY, "unknown", *output_exprs)


def _collect_latest_streams(raw_streams: DataFrame) -> DataFrame:
    """Deduplicate and pivot each activity's streams in one aggregation. Unknown types keep only their lengths."""
    latest_exprs = (
        f"max_by(stream_json, loaded_at) FILTER (WHERE stream_type = '{name}') AS {name}_json"
        for name in STREAM_TYPES
    )
    unknown_expr = f"""sort_array(collect_set(struct(stream_type, loaded_at, array_size({_parse_string_array("stream_json")}) AS length))
        FILTER (WHERE stream_type NOT IN {tuple(STREAM_TYPES)})) AS unknown"""
    valid_df = raw_streams.filter("subject_id IS NOT NULL AND activity_id IS NOT NULL")
    pivoted_df = aggregate_by_key(valid_df, ACTIVITY_KEY, unknown_expr, *latest_exprs)
    # Referencing every column prevents column pruning, so all uses in a plan share one scan and shuffle.
    has_any_stream = f"coalesce({', '.join(f'{name}_json' for name in STREAM_TYPES)}) IS NOT NULL OR size(unknown) > 0"
    return repartition_if_small(pivoted_df.filter(has_any_stream), *ACTIVITY_KEY)
