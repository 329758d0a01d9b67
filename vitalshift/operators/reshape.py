"""DataFrame reshaping helpers: JSON field extraction, unpivoting, unions and aggregation."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalshift.functions.parsing import parse_json_lenient


class JsonField(NamedTuple):
    """A dotted path to a JSON field and the conversion applied to its string value."""

    path: str
    convert: Callable[[str], str]


def _build_string_schema(paths: Iterable[str]) -> str:
    children = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        children[name].append(subpath)
    fields = (
        f"{name} {_build_string_schema(subpaths) if all(subpaths) else 'string'}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def with_json_fields(
    df: DataFrame, fields: Mapping[str, JsonField], json_col: str = "raw_json"
) -> DataFrame:
    """Add one typed column per field, parsing ``json_col`` once and skipping all other fields.

    Leaf values are read as strings and converted individually, so a malformed value does not affect other fields.
    """
    document_sql = parse_json_lenient(
        json_col, _build_string_schema(field.path for field in fields.values())
    )
    typed_exprs = (
        f"{field.convert(f'_document.{field.path}')} AS {name}"
        for name, field in fields.items()
    )
    return df.selectExpr("*", f"{document_sql} AS _document").selectExpr(
        "* EXCEPT (_document)", *typed_exprs
    )


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot ``value_cols`` into rows, with the column name in ``var_name`` and its ``value`` as a double.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, which avoids a downstream shuffle.
    """
    stack_args = ", ".join(f"'{column}', double({column})" for column in value_cols)
    return df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {stack_args}) AS ({var_name}, value)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group by ``key_cols`` and evaluate SQL aggregate expressions."""
    return df.groupBy(*key_cols).agg(*map(expr, agg_exprs))
