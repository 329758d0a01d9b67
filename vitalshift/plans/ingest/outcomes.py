"""Pending fetches and ingestion outcomes for landed pages, responses and exports.

An *outcome* row has ``subject_id``, the landed item's ``source_id`` and timestamp, an ``outcome``
and the record count ``n``, which is 1 if the whole item fails. The row for a page's readable
records also lists them in ``delivered``, each with its status for that load in ``fate``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vitalshift.functions.parsing import number
from vitalshift.operators.joins import lookup_join
from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.plans.staging.records import activity_records, filter_runs
from vitalshift.sources.catalog import ACTIVITY_KEY, RECORD_KEY
from vitalshift.sources.exports import EXPORT_KEY
from vitalshift.sources.responses import OUTCOMES

REPORT_SCHEMA = """subject_id bigint, source_id bigint, landed_at timestamp_ntz, outcome string, n bigint,
    delivered array<struct<id string, position bigint, fate string>>"""


def find_pending_runs(raw_activities: DataFrame, raw_streams: DataFrame) -> DataFrame:
    """Return the runs with no stored stream. Any stored stream counts, regardless of its content."""
    all_runs = filter_runs(activity_records(raw_activities)).select(
        *ACTIVITY_KEY, "start_date"
    )
    return all_runs.join(
        raw_streams.select(*ACTIVITY_KEY).distinct(), ACTIVITY_KEY, "left_anti"
    )


def count_fetch_outcomes(fetch_results: DataFrame) -> DataFrame:
    """Count each subject's pending runs by fetch outcome."""
    count_exprs = (
        f"count_if(outcome = '{outcome}') AS n_{outcome}" for outcome in OUTCOMES
    )
    return aggregate_by_key(
        fetch_results, ["subject_id"], "count(*) AS n_pending", *count_exprs
    )


def find_outdated_streams(
    stored: DataFrame, raw_activities: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Return the keys of activities whose ``stored`` streams came from a response that is not the latest for a run."""
    response_keys = latest_responses.selectExpr(
        *ACTIVITY_KEY, "response_id AS source_id"
    )
    current_responses = response_keys.join(
        filter_runs(activity_records(raw_activities)), ACTIVITY_KEY, "left_semi"
    )
    return (
        stored.filter("source_id IS NOT NULL")
        .join(current_responses, response_keys.columns, "left_anti")
        .select(*ACTIVITY_KEY)
    )


def with_high_water_mark(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the high-water ``mark``: the latest ``start_date`` among the subject's ``stored`` activities."""
    high_water_marks = aggregate_by_key(
        stored, ["subject_id"], "max(start_date) AS mark"
    )
    return lookup_join(
        incoming, high_water_marks, ["subject_id"], "left", spread_by="id"
    )


def describe_late_arrivals(late_arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Report each late activity's days behind the high-water mark and whether it updates a ``stored`` record."""
    with_action = late_arrivals.join(
        stored.selectExpr(*RECORD_KEY, "'updated' AS action"), RECORD_KEY, "left"
    )
    return with_high_water_mark(with_action.drop("raw_json"), stored).selectExpr(
        *RECORD_KEY,
        "start_date",
        "mark AS high_water_mark",
        "bigint(datediff(mark, start_date)) AS days_behind_mark",
        "source_id AS page_id",
        "loaded_at",
        "coalesce(action, 'inserted') AS action",
    )


def summarize_page_outcomes(
    records: DataFrame, stored: DataFrame, skipped: DataFrame | None = None
) -> DataFrame:
    """Report failed and unreadable pages, and count the records with and without an id in the remaining pages.

    A record's ``fate`` is derived from the tables after the load: ``applied`` if it is in ``stored``, ``skipped`` if
    the high-water mark filtered it out, and otherwise ``superseded`` by a later version.
    """
    join_keys = ["source_id", "loaded_at", "position"]
    statuses = union_all(
        df.filter("source_id IS NOT NULL").selectExpr(*join_keys, f"'{status}' AS fate")
        for status, df in (("applied", stored), ("skipped", skipped))
        if df is not None
    )
    outcomes = records.selectExpr(
        "*", "page_id AS source_id", "coalesce(problem, 'readable') AS outcome"
    )
    with_status = outcomes.join(statuses, join_keys, "left").fillna(
        {"fate": "superseded"}
    )
    return aggregate_by_key(
        with_status.withColumnRenamed("loaded_at", "landed_at"),
        ["subject_id", "source_id", "landed_at", "outcome"],
        "count(*) AS n",
        "collect_list(struct(id, position, fate)) FILTER (WHERE problem IS NULL) AS delivered",
    )


def explode_record_outcomes(report: DataFrame) -> DataFrame:
    """Explode page outcomes to one row per delivered record, with its page position and load status."""
    return report.selectExpr(
        "subject_id",
        "source_id AS page_id",
        "landed_at AS fetched_at",
        "inline(delivered)",
    )


def get_record_lineage(stored: DataFrame, id_column: str) -> DataFrame:
    """Return the load time and source of the current version of each record in a raw table."""
    latest_origin_expr = (
        "max(struct(loaded_at, source_id, position, loaded_by)) AS origin"
    )
    records = aggregate_by_key(
        stored.withColumnRenamed(id_column, "record_id"),
        ["subject_id", "record_id"],
        latest_origin_expr,
    )
    return records.select("subject_id", "record_id", "origin.*")


def summarize_response_outcomes(fetch_results: DataFrame) -> DataFrame:
    """Report the fetch outcomes of pending runs; ``source_id`` is null for runs without a response."""
    outcomes = fetch_results.selectExpr(
        "subject_id", "response_id AS source_id", "fetched_at AS landed_at", "outcome"
    )
    return aggregate_by_key(outcomes, outcomes.columns, "count(*) AS n").to(
        StructType.fromDDL(REPORT_SCHEMA)
    )


def summarize_export_outcomes(
    parsed_exports: DataFrame, record_types: Sequence[str]
) -> DataFrame:
    """Report malformed exports, and count records of ``record_types`` with and without a numeric value in the rest."""
    type_filter = f"record.type IN ({', '.join(map(repr, record_types))})"
    counts = aggregate_by_key(
        parsed_exports,
        EXPORT_KEY,
        "every(well_formed) AS well_formed",
        f"sum(size(filter(records, record -> {type_filter}))) AS total",
        f"sum(size(filter(records, record -> {type_filter} AND {number('record.value')} IS NULL))) AS bad",
    )
    outcomes_expr = """IF(well_formed, map('readable', total - bad, 'record_without_value', bad),
        map('malformed_export', 1L))"""
    outcomes = counts.selectExpr(
        "subject_id",
        "export_id AS source_id",
        "exported_at AS landed_at",
        f"explode({outcomes_expr}) AS (outcome, n)",
    )
    return outcomes.filter("n > 0 OR outcome = 'readable'").to(
        StructType.fromDDL(REPORT_SCHEMA)
    )


def find_pending_exports(exports: DataFrame, report: DataFrame) -> DataFrame:
    """Return the exports missing from ``report`` that are newer than the subject's latest well-formed export in it."""
    processed = report.selectExpr(
        "subject_id", "source_id AS export_id", "landed_at AS exported_at", "outcome"
    )
    latest_applied = aggregate_by_key(
        processed.filter("outcome = 'readable'"),
        ["subject_id"],
        "max((exported_at, export_id)) AS newest",
    )
    unprocessed = exports.join(processed, EXPORT_KEY, "left_anti")
    candidates = lookup_join(
        unprocessed, latest_applied, ["subject_id"], "left", spread_by="export_id"
    )
    return candidates.filter(
        "newest IS NULL OR (exported_at, export_id) > newest"
    ).drop("newest")
