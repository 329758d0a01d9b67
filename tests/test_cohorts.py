"""Test cohort results and sketch estimates against exact counts."""

import numpy as np
import pytest
from pyarrow.compute import field

from tests.compare import rows, query_reference, to_sorted_tuples
from vitalshift.plans.cohorts.population import count_active_subjects


def with_cohort(result, data_dir: str) -> list[dict]:
    cohort_by_subject = dict(
        to_sorted_tuples(
            query_reference("subjects", data_dir).filter(field("cohort").is_valid()),
            "subject_id",
            "cohort",
        )
    )
    return [
        {**row, "cohort": cohort_by_subject.get(row["subject_id"], "unknown")}
        for row in rows(result)
    ]


def test_active_subject_estimates_are_within_tolerance_at_high_cardinality(spark):
    readings_df = spark.range(400_000).selectExpr(
        "id AS subject_id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id % 2 * INTERVAL '10' DAY AS start_time",
    )
    latest_row = max(
        rows(count_active_subjects(readings_df)), key=lambda row: row["activity_date"]
    )
    assert [
        latest_row[f"subjects_{window_days}d"] for window_days in (1, 7, 28)
    ] == pytest.approx([200_000, 200_000, 400_000], rel=0.02)
