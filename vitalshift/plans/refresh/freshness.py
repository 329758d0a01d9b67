"""Per-subject freshness checks for stored marts."""

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.plans.lineage import Lineage, uses_detected_boundaries
from vitalshift.plans.refresh.models import get_mart_tables
from vitalshift.session import create_empty_df
from vitalshift.sources.catalog import read_table
from vitalshift.sources.store import Warehouse

CHANGED = "changed"
UNTRACKED = "untracked"
NOT_BUILT = "not_built"


def find_stale_subjects(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Return one row per mart and subject that is stale relative to ``data_dir``, with ``reason`` and ``inputs``."""
    spark = warehouse.spark
    lineage = Lineage(spark, data_dir, uses_detected_boundaries(spark))
    stale_dfs = [
        create_empty_df(
            spark,
            "table_name string, subject_id bigint, reason string, input_name string",
        )
    ]
    for name, mart in get_mart_tables(warehouse).items():
        if mart.has_stamp(lineage.versions(name)):
            continue
        reason = CHANGED
        subjects = lineage.changes(name, warehouse.path)
        if subjects is None:
            reason = UNTRACKED if mart.exists() else NOT_BUILT
            subjects = _get_source_subjects(lineage, name)
        stale_dfs.append(
            subjects.selectExpr("*", f"'{name}' AS table_name", f"'{reason}' AS reason")
        )
    inputs_expr = "array_join(sort_array(collect_set(input_name)), ', ') AS inputs"
    return aggregate_by_key(
        union_all(stale_dfs).distinct(),
        ["table_name", "subject_id", "reason"],
        inputs_expr,
    )


def _get_source_subjects(lineage: Lineage, mart_name: str) -> DataFrame:
    return union_all(
        read_table(lineage.spark, lineage.data_dir, name).selectExpr(
            "subject_id", f"'{name}' AS input_name"
        )
        for name in lineage.versions(mart_name)
    )
