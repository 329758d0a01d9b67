"""Cohort membership lookup."""

from pyspark.sql import DataFrame

from vitalshift.operators.joins import lookup_join

UNKNOWN_COHORT = "unknown"


def with_cohort(
    df: DataFrame, subjects_df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add the subject's ``cohort``. If rows per subject are unbounded, pass a ``spread_by`` column to avoid skew."""
    cohorts_df = subjects_df.select("subject_id", "cohort")
    if spread_by:
        joined_df = lookup_join(df, cohorts_df, ["subject_id"], "left", spread_by)
    else:
        joined_df = df.join(cohorts_df, "subject_id", "left")
    return joined_df.fillna({"cohort": UNKNOWN_COHORT})
