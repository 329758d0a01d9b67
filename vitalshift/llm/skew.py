"""Salted joins and group aggregates for skewed keys.

Each key's rows are spread over as many salts as there are shuffle partitions, using a hash that is
deterministic across task retries. Per-key data is then replicated only to the salts that have rows,
so rare keys avoid replication while hot keys are spread across all tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, pmod, xxhash64

from vitalshift.operators.partitioning import get_shuffle_partitions

SALT_COLUMN = "_salt"


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add ``SALT_COLUMN``, derived only from a hash of the ``spread_by`` column."""
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df)))
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per ``key``. ``spread_by`` should vary within a hot key."""
    salted = add_salt(df, spread_by)
    salted_lookup = salted.select(key, SALT_COLUMN).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_group_totals(
    df: DataFrame, key: str, spread_by: str, aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add per-``key`` aggregates to every row. The key must not be null.

    ``aggregations`` maps each output column name to a function (``sum``, ``min`` or ``max``) and a SQL expression.
    """
    salted = add_salt(df, spread_by)
    partial = salted.groupBy(key, SALT_COLUMN).agg(
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in aggregations.items()
        )
    )
    merged = partial.groupBy(key).agg(
        collect_list(SALT_COLUMN).alias(SALT_COLUMN),
        *(
            F.expr(f"{func}({name}) AS {name}")
            for name, (func, _) in aggregations.items()
        ),
    )
    return salted.join(
        merged.withColumn(SALT_COLUMN, explode(SALT_COLUMN)), [key, SALT_COLUMN]
    ).drop(SALT_COLUMN)
