"""Skew-resistant joins, all implemented as equi-joins."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from vitalshift.functions.clock import to_whole_seconds
from vitalshift.operators.partitioning import fits_broadcast, get_shuffle_partitions
from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key

# Maximum number of 64-bit words in a Bloom filter. Broadcasting it costs about 32 bytes per non-zero word.
FILTER_WORDS_CONFIG_KEY = "spark.vitalshift.filterWords"
DEFAULT_FILTER_WORDS = 1 << 21


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    salts: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise it is replicated ``salts``
    times, and fact rows are salted with a hash of the ``spread_by`` column, which is deterministic
    across task retries. Both sides then end in a plain shuffle, so adaptive query execution can
    split any remaining skewed partitions. By default, ``salts`` scales with the square root of the
    shuffle partition count, which balances skew reduction against replication cost.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    salts = salts or math.isqrt(8 * get_shuffle_partitions(fact_df))
    salted_df = fact_df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {salts}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {salts - 1}L)) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def band_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_gap_sec: int,
    merge_fn: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most ``max_gap_sec`` apart.

    A short time bucket is added to the join key, which distributes a hot key across its time range.
    Each left row is exploded into the one or two buckets that its band overlaps. ``merge_fn`` can combine
    right rows with the same timestamp; it receives the grouping columns and needs no extra shuffle.
    """
    bucket_width = 4 * max_gap_sec + 1
    left_sec_sql = to_whole_seconds(left_time_col)
    # Put the bucket first because Spark sorts fastest when the leading key alone distinguishes rows.
    join_keys = ["_slot", *on]
    left_bucketed_df = left_df.selectExpr(
        "*",
        f"explode(sequence(({left_sec_sql} - {max_gap_sec}) DIV {bucket_width}, ({left_sec_sql} + {max_gap_sec}) DIV {bucket_width})) AS _slot",
    )
    right_bucketed_df = right_df.selectExpr(
        "*", f"{to_whole_seconds(right_time_col)} DIV {bucket_width} AS _slot"
    )
    if merge_fn:
        right_bucketed_df = merge_fn(
            right_bucketed_df.repartition(*join_keys), [*join_keys, right_time_col]
        )
    joined_df = left_bucketed_df.join(right_bucketed_df, join_keys)
    return joined_df.filter(
        f"abs({right_time_col} - {left_time_col}) <= INTERVAL '{max_gap_sec}' SECOND"
    ).drop("_slot")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose ``on`` columns have no match in ``keys_df``, without shuffling ``df``.

    Builds a blocked Bloom filter (Putze, Sanders and Singler, 2007) in which each key sets four bits of one word,
    so the ``FILTER_WORDS_CONFIG_KEY`` setting caps the broadcast row count regardless of the number of keys.
    There are no false negatives. The false positive rate is under 1 in 1,000 at one key per word, and 1 in 30 at eight.
    """
    return split_by_bloom_filter(df, keys_df, on)[0]


def bloom_word_and_mask_sql(hash_sql: str, num_words: int) -> tuple[str, str]:
    """Return SQL for the word index and four-bit mask of a 64-bit hash in a Bloom filter of ``num_words`` words."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    return f"shiftrightunsigned({hash_sql}, 24) % {num_words}", " | ".join(bit_exprs)


def _get_filter_word_count(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(FILTER_WORDS_CONFIG_KEY, str(DEFAULT_FILTER_WORDS))
    )


def fits_bloom_filter_size(lookup_df: DataFrame) -> bool:
    """Return whether broadcasting ``lookup_df`` costs about the same as broadcasting a Bloom filter of its keys.

    A filter stores two 64-bit integers per non-zero word. Collisions are rare at up to one key per eight words.
    """
    is_bigint_pair = [data_type for _, data_type in lookup_df.dtypes] == [
        "bigint",
        "bigint",
    ]
    return is_bigint_pair and 8 * lookup_df.count() <= _get_filter_word_count(lookup_df)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key and rows that definitely do not. See ``apply_bloom_filter``."""
    num_words = _get_filter_word_count(df)
    column_types = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({column} AS {column_types[column]})' for column in on)}) AS _probe"
    word_sql, mask_sql = bloom_word_and_mask_sql("_probe", num_words)
    hashed_keys_df = keys_df.selectExpr(hash_sql).selectExpr(
        "_probe", f"{word_sql} AS _word"
    )
    bloom_df = broadcast(
        aggregate_by_key(hashed_keys_df, ["_word"], f"bit_or({mask_sql}) AS _bits")
    )
    probe_df = df.selectExpr("*", hash_sql)
    may_match = expr(f"{word_sql} = _word AND ({mask_sql}) & ~_bits = 0")
    candidates_df, unmatched_df = (
        probe_df.join(bloom_df, may_match, how).drop("_probe")
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def prefilter_by_nearby_days(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    other_time_col: str,
    max_gap_sec: int,
) -> DataFrame:
    """Keep rows whose day is within ``max_gap_sec`` of a row in ``other_df`` with the same key.

    Use this before an exact join to reduce its shuffle. It relies on ``apply_bloom_filter``, so a few extra rows pass.
    """
    first_day_sql, last_day_sql = (
        f"({to_whole_seconds(other_time_col)} {sign} {max_gap_sec}) DIV 86400"
        for sign in "-+"
    )
    day_keys_df = other_df.selectExpr(
        *on, f"explode(sequence({first_day_sql}, {last_day_sql})) AS _day"
    )
    dated_df = df.selectExpr("*", f"{to_whole_seconds(time_col)} DIV 86400 AS _day")
    return apply_bloom_filter(dated_df, day_keys_df, [*on, "_day"]).drop("_day")


def nearest_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_gap_sec: int,
    left_key_cols: Sequence[str],
    merge_fn: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Join each left row, identified by ``left_key_cols``, to the nearest right row within ``max_gap_sec``.

    ``gap_sec`` is the absolute difference of the two timestamps truncated to seconds; ties go to the earlier
    row. ``right_df`` must be unique per key and timestamp after the optional ``merge_fn`` (see ``band_join``).
    Unmatched left rows are dropped.
    """
    joined_df = band_join(
        left_df, right_df, on, left_time_col, right_time_col, max_gap_sec, merge_fn
    )
    gaps_df = joined_df.selectExpr(
        "*",
        f"abs({to_whole_seconds(right_time_col)} - {to_whole_seconds(left_time_col)}) AS gap_sec",
    )
    return first_per_key(gaps_df, left_key_cols, ["gap_sec", right_time_col])
