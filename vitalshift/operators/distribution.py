"""Per-group value distributions: histograms and percentile ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import TOLERANCE, less_or_nearly_equal, nearly_equal
from vitalshift.operators.reshape import aggregate_by_key


def percentile_rank_sql(value: str, population: str) -> str:
    """Return SQL for the percentage of the array ``population`` at or below ``value``; null if either is missing."""
    count_sql = (
        f"size(filter({population}, member -> {less_or_nearly_equal('member', value)}))"
    )
    return (
        f"IF({value} IS NULL, NULL, try_divide(100D * {count_sql}, size({population})))"
    )


def compute_histogram(
    df: DataFrame, key_cols: Sequence[str], num_bins: int, value_col: str = "value"
) -> DataFrame:
    """Count each key's non-null values in equal-width bins between its minimum and maximum.

    Returns ``bin_no`` (1-based), ``bin_low``, ``bin_high`` and ``n``, including empty bins. A constant
    group gets a range of width 1 centered on its value.
    """
    partition_sql = ", ".join(key_cols)
    is_constant_sql = nearly_equal("_least", "_greatest")
    value_counts_df = aggregate_by_key(
        df.filter(f"{value_col} IS NOT NULL"), [*key_cols, value_col], "count(*) AS n"
    )
    bounds_df = value_counts_df.selectExpr(
        "*",
        f"min({value_col}) OVER (PARTITION BY {partition_sql}) AS _least",
        f"max({value_col}) OVER (PARTITION BY {partition_sql}) AS _greatest",
    )
    binned_df = bounds_df.selectExpr(
        *key_cols,
        "n",
        f"IF({is_constant_sql}, _least - 0.5, _least) AS low",
        f"IF({is_constant_sql}, _least + 0.5, _greatest) AS high",
        f"least(floor(try_divide({value_col} - low, high - low) * {num_bins} + {TOLERANCE}) + 1, {num_bins}) AS bin_no",
    )
    bin_counts_df = aggregate_by_key(
        binned_df, [*key_cols, "low", "high", "bin_no"], "sum(n) AS n"
    )
    histograms_df = aggregate_by_key(
        bin_counts_df,
        [*key_cols, "low", "high"],
        "map_from_entries(collect_list(struct(bin_no, n))) AS counts",
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(1L, {num_bins}L)) AS bin_no"
    ).selectExpr(
        *key_cols,
        "bin_no",
        f"low + (high - low) * (bin_no - 1) / {num_bins} AS bin_low",
        f"IF(bin_no = {num_bins}, high, low + (high - low) * bin_no / {num_bins}) AS bin_high",
        "coalesce(counts[bin_no], 0) AS n",
    )
