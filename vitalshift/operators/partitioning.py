"""DataFrame size estimation, and repartitioning for CPU-intensive stages."""

from pyspark.sql import DataFrame

# Estimated size of a narrow row in a broadcast hash table, excluding string data.
_ESTIMATED_ROW_BYTES = 64


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its files or cache, is within the broadcast threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def keys_fit_broadcast(keys_df: DataFrame) -> bool:
    """Like ``fits_broadcast`` for a large table's distinct keys, but measure them if the plan estimate is too high."""
    threshold = _get_sql_conf(keys_df).autoBroadcastJoinThreshold()
    string_size_exprs = (
        f"coalesce(octet_length({column}), 0)"
        for column, data_type in keys_df.dtypes
        if data_type == "string"
    )
    size_sql = f"coalesce(sum({' + '.join([f'{_ESTIMATED_ROW_BYTES}L', *string_size_exprs])}), 0)"
    return fits_broadcast(keys_df) or (
        threshold > 0 and keys_df.selectExpr(size_sql).first()[0] <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def get_max_partition_bytes(df: DataFrame) -> int:
    """Return the maximum bytes per file scan partition configured for the session of ``df``."""
    return _get_sql_conf(df).filesMaxPartitionBytes()


def has_small_input(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` would fit in a single file split."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return size_bytes <= get_max_partition_bytes(df)


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest file-based source of ``df``, or 0 if there is none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return max((table.relation().sizeInBytes() for table in tables), default=0)


def repartition_for_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` to the shuffle partition count, capped at one partition per core for small inputs.

    Adaptive query execution coalesces partitions by size, which leaves cores idle when little data
    needs heavy computation. It does not override an explicit partition count.
    """
    num_partitions = get_shuffle_partitions(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        (
            num_cores
            if num_cores < num_partitions and has_small_input(df)
            else num_partitions
        ),
        *key_cols,
    )


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input before parsing, which would otherwise use only one or two cores.

    Larger or streaming inputs are returned unchanged. Pass ``key_cols`` only if they form a unique key;
    without them, rows are distributed round-robin, which also spreads duplicates evenly.
    """
    return (
        repartition_for_parallelism(df, *key_cols)
        if not df.isStreaming and has_small_input(df)
        else df
    )
