"""Permutation tests and bootstrap confidence intervals for samples stored in array columns.

A *pool* is a row with two null-free arrays, ``pre`` and ``comparison``. Each row's random generator
is seeded from its key, so results do not depend on row order, partitioning or task retries.
"""

from collections.abc import Iterable, Iterator, Sequence
from decimal import MAX_PREC, Context, Decimal
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sort_array
from pyspark.sql.types import StructType

from vitalshift.functions.numeric import TOLERANCE, array_mean
from vitalshift.operators.series import series_udf

SEED = 42
NUM_PERMUTATIONS = 10_000
NUM_RESAMPLES = 2_000

# Maximum number of random draws held in memory at once.
_BLOCK_DRAWS = 100_000
# Totals that the stratified test sums over strata; ``drawn`` has one difference of means per permutation.
# ``observed`` is serialized as a decimal string and summed exactly, so it does not depend on summation order.
_TOTALS_SCHEMA = (
    "n_strata bigint, observed string, magnitude double, drawn array<double>"
)


def _row_seed(key_cols: Sequence[str], seed: int) -> Column:
    return expr(f"shiftrightunsigned(xxhash64({seed}, {', '.join(key_cols)}), 1)")


def _describe(pools_df: DataFrame) -> DataFrame:
    """Add the group sizes, ``observed_diff`` and the helper columns used to evaluate a permutation.

    The difference of means is proportional to the first group's sum of ``_deviations`` from the pooled
    mean. A split is at least as extreme as the observed one if that sum's absolute value is ``_reach`` or more.
    """
    stats_df = pools_df.selectExpr(
        "*",
        "bigint(size(pre)) AS n_pre",
        "bigint(size(comparison)) AS n_comparison",
        f"{array_mean('pre')} - {array_mean('comparison')} AS observed_diff",
        "concat(pre, comparison) AS _pooled",
        "greatest(array_max(_pooled), -array_min(_pooled)) AS _magnitude",
    )
    tolerance_sql = f"{TOLERANCE} * _magnitude"
    return stats_df.selectExpr(
        "*",
        """aggregate(_pooled, 0D, (total, x) -> total + x,
            total -> transform(_pooled, x -> x - total / size(_pooled))) AS _deviations""",
        f"(abs(observed_diff) - {tolerance_sql}) * try_divide(n_pre * n_comparison, size(_pooled)) AS _reach",
    )


def exact_permutation_test(pools_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the exact two-sided p-value for the difference of means; ``pre`` may have at most two values.

    Pairs are counted without enumerating them. Each value defines an interval in which a second value
    forms a non-extreme pair, and one sweep over the sorted bounds and values counts those in each interval.
    """
    sweep_events_sql = """sort_array(flatten(transform(_deviations, d -> array(
        struct(-_reach - d AS place, 1 AS side), struct(d AS place, 0 AS side), struct(_reach - d AS place, -1 AS side)
    ))))"""
    non_extreme_pairs_sql = f"""aggregate({sweep_events_sql}.side, struct(0L AS seen, 0L AS pairs),
        (run, side) -> struct(run.seen + int(side = 0) AS seen, run.pairs - side * run.seen AS pairs)).pairs"""
    self_pairs_sql = (
        "size(filter(_deviations, d -> -_reach - d < d AND d < _reach - d))"
    )
    counts_df = _describe(pools_df).selectExpr(
        "*",
        """CASE WHEN observed_diff IS NULL THEN NULL
                WHEN n_pre = 1 THEN n_comparison + 1
                WHEN n_pre = 2 THEN (n_comparison + 2) * (n_comparison + 1) DIV 2
                ELSE raise_error('the exact test takes at most two values in pre') END AS n_splits""",
        f"""CASE WHEN n_splits IS NULL OR _reach <= 0 THEN n_splits
                 WHEN n_pre = 1 THEN size(filter(_deviations, d -> abs(d) >= _reach))
                 ELSE n_splits - ({non_extreme_pairs_sql} - {self_pairs_sql}) DIV 2 END AS n_extreme""",
    )
    return counts_df.selectExpr(
        *key_cols,
        "n_pre",
        "n_comparison",
        "observed_diff",
        "n_splits",
        "n_extreme",
        "n_extreme / n_splits AS p_value",
    )


def random_permutation_test(
    pools_df: DataFrame,
    key_cols: Sequence[str],
    relabellings: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the Monte Carlo two-sided p-value for the difference of means, for groups of any size."""
    p_value_udf = series_udf(
        partial(_monte_carlo_p_value, relabellings=relabellings), "double"
    )
    p_value = p_value_udf("_pooled", "n_pre", "_reach", _row_seed(key_cols, seed))
    return _describe(pools_df).select(
        *key_cols, "observed_diff", p_value.alias("p_value"), "n_pre", "n_comparison"
    )


def _monte_carlo_p_value(
    pooled: np.ndarray, n_pre: int, reach: float | None, seed: int, relabellings: int
) -> float | None:
    if reach is None:
        return None
    rng = np.random.default_rng(seed)
    deviations = pooled - pooled.mean()
    # Floyd's algorithm for sampling without replacement, vectorized across permutations.
    indices = np.empty((n_pre, relabellings), dtype=np.intp)
    for step, max_index in enumerate(range(len(deviations) - n_pre, len(deviations))):
        candidates = rng.integers(max_index + 1, size=relabellings)
        indices[step] = np.where(
            (indices[:step] == candidates).any(axis=0), max_index, candidates
        )
    n_extreme = np.count_nonzero(abs(deviations[indices].sum(axis=0)) >= reach)
    return (n_extreme + 1) / (relabellings + 1)


def stratified_permutation_test(
    pools_df: DataFrame,
    key_cols: Sequence[str],
    stratum: str,
    relabellings: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Test each key's mean difference across its strata, permuting labels only within each stratum.

    Only pools with exactly one ``pre`` value and a non-empty ``comparison`` are included. Each task
    pre-aggregates the draws for its own strata, so a key may have any number of strata. Returns
    ``n_strata``, ``mean_diff`` and ``p_value``.
    """
    eligible_df = _describe(pools_df).where("n_pre = 1 AND n_comparison > 0")
    strata_df = eligible_df.select(
        *key_cols,
        "observed_diff",
        "_magnitude",
        expr(
            "transform(_deviations, d -> d * (n_comparison + 1) / n_comparison) AS possible_diffs"
        ),
        _row_seed([*key_cols, stratum], seed).alias("seed"),
    )
    totals_schema = StructType(
        [*strata_df.select(*key_cols).schema, *StructType.fromDDL(_TOTALS_SCHEMA)]
    )

    def sample_and_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = (
            (
                *key,
                1,
                observed,
                magnitude,
                np.random.default_rng(row_seed).choice(possible_diffs, relabellings),
            )
            for *key, observed, magnitude, possible_diffs, row_seed in _iter_tuples(
                batches
            )
        )
        return _sum_totals_by_key(draws, len(key_cols), totals_schema.names)

    def merge_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _sum_totals_by_key(
            _iter_tuples(batches), len(key_cols), totals_schema.names
        )

    merged_df = (
        strata_df.mapInPandas(sample_and_sum, totals_schema)
        .repartition(*key_cols)
        .mapInPandas(merge_totals, totals_schema)
    )
    totals_df = merged_df.withColumn("observed", col("observed").cast("double"))
    # The last term allows for floating-point summation error when the true observed difference is 0.
    extreme_sql = f"filter(drawn, total -> abs(total) >= (1 - {TOLERANCE}) * abs(observed) - 1e-13 * magnitude)"
    return totals_df.selectExpr(
        *key_cols,
        "n_strata",
        "observed / n_strata AS mean_diff",
        f"(size({extreme_sql}) + 1) / {relabellings + 1} AS p_value",
    )


def _iter_tuples(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _sum_totals_by_key(
    rows: Iterable[tuple], key_length: int, columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Sum the ``_TOTALS_SCHEMA`` fields by the leading key fields, keeping one running total per key."""
    totals = {}
    exact_context = Context(prec=MAX_PREC, traps=[])
    for row in rows:
        key, (n_strata, observed, magnitude, drawn) = row[:key_length], row[key_length:]
        acc = totals.get(key, (0, Decimal(0), 0.0, 0.0))
        observed_sum = exact_context.add(acc[1], Decimal(observed))
        totals[key] = (
            acc[0] + n_strata,
            observed_sum,
            acc[2] + magnitude,
            acc[3] + drawn,
        )
    if totals:
        yield pd.DataFrame(
            [(*key, *sums) for key, sums in totals.items()], columns=columns
        ).astype({"observed": str})


def bootstrap_mean_interval(
    values: str,
    key_cols: Sequence[str],
    level: float = 0.95,
    resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> Column:
    """Compute the percentile bootstrap interval (``ci_low``, ``ci_high``) for the mean of an array column."""
    interval_udf = series_udf(
        partial(_compute_bootstrap_interval, level=level, resamples=resamples),
        "ci_low double, ci_high double",
    )
    return interval_udf(sort_array(values), _row_seed(key_cols, seed))


def _compute_bootstrap_interval(
    values: np.ndarray, seed: int, level: float, resamples: int
) -> tuple[float, float]:
    rng, n = np.random.default_rng(seed), len(values)
    block_size = max(_BLOCK_DRAWS // n, 1)
    index_blocks = (
        rng.integers(n, size=(n, min(block_size, resamples - offset)))
        for offset in range(0, resamples, block_size)
    )
    resample_sums = np.concatenate(
        [values.take(indices).sum(axis=0) for indices in index_blocks]
    )
    return tuple(
        np.quantile(
            resample_sums, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf"
        )
        / n
    )
