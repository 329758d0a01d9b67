"""Daily series as array rows, for the few computations that are sequential by nature.

A series has at most one value per date, so the calendar bounds its length, however many raw
records lie behind it. Spark spreads the series over the cluster; NumPy sees one at a time.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitalshift.operators.reshape import aggregate_by_key


def pack_series(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key, in which each of ``columns`` is an array ordered by the first of them."""
    packed = aggregate_by_key(
        rows, key, f"sort_array(collect_list(struct({', '.join(columns)}))) AS _rows"
    )
    return packed.selectExpr(
        *key, *(f"_rows.{column} AS {column}" for column in columns)
    )


def unpack_series(
    packed: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per element of the parallel arrays ``columns``, with its ``position`` from 1."""
    exploded = packed.selectExpr(
        *keep, f"posexplode(arrays_zip({', '.join(columns)})) AS (_index, _row)"
    )
    return exploded.selectExpr(*keep, "_index + 1L AS position", "_row.*")


def series_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Make an Arrow UDF that calls ``function`` once per row, passing arrays as NumPy arrays.

    Thousands of series cross to Python in one batch, where a grouped map would pay for each.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def native(cell: pa.Scalar):
        return (
            cell.values.to_numpy(zero_copy_only=False)
            if isinstance(cell, pa.ListScalar)
            else cell.as_py()
        )

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*map(native, row)) for row in zip(*columns)], arrow_type
        )

    apply.__name__ = getattr(function, "func", function).__name__
    # The result is deterministic. The mark keeps the optimizer from copying the call into filters.
    return arrow_udf(apply, spark_type).asNondeterministic()
