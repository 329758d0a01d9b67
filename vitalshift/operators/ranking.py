"""Skew-resistant deduplication and row numbering by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the SQL expressions in ``order_by``.

    Spark also applies the one-row limit before the shuffle, so each task emits only one row per key,
    even for keys with a huge number of versions or duplicates.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_sql} AS _rank").filter("_rank = 1").drop("_rank")


def get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the most recently loaded record for each key. A null ``loaded_at`` counts as the latest."""
    return first_per_key(df, key_cols, ["loaded_at DESC NULLS FIRST"])


def with_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    chunk_sql: str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``, without shuffling all of a key's rows to one task.

    ``chunk_sql`` must be non-decreasing in ``order_by`` order, nulls last, such as the date of a timestamp.
    Rows are numbered within chunks; only a key's per-chunk row counts are gathered in one partition.
    """
    chunked_df = df.selectExpr(
        "*",
        f"struct(struct({', '.join(key_cols)}) AS key, {chunk_sql} AS chunk) AS _place",
    )
    offsets_df = (
        chunked_df.groupBy("_place")
        .count()
        .selectExpr(
            "_place",
            "sum(count) OVER (PARTITION BY _place.key ORDER BY _place.chunk NULLS LAST) - count AS _earlier",
        )
    )
    row_number_sql = f"_earlier + row_number() OVER (PARTITION BY _place ORDER BY {', '.join(order_by)})"
    return chunked_df.join(offsets_df, "_place").selectExpr(
        *df.columns, f"{row_number_sql} AS {output_col}"
    )
