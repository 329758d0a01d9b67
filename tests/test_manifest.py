"""Test change detection on plain Parquet tables, incremental mart refreshes, and analyses that skip stale rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.builders import timestamp_at
from tests.compare import get_executed_plan_nodes, get_metric, to_sorted_tuples
from vitalshift.plans.refresh.models import build
from vitalshift.sources.catalog import RAW_SCHEMAS, read_table, get_table_versions
from vitalshift.sources.filesystem import list_files
from vitalshift.sources.manifest import Manifest
from vitalshift.sources.selection import IdSet, prune_files
from vitalshift.sources.store import Table

EMPTY_TABLES = dict.fromkeys([*RAW_SCHEMAS, "subjects", "regime_boundaries"], [])
SAMPLE_STREAMS = {
    "time": [0, 1],
    "heartrate": [150, 151],
    "latlng": [[1, 2], [1, 3]],
    "moving": [True, True],
}


def write_table_file(
    folder: Path, file_stem: str, rows: list[dict], table_name: str = "raw_sleep"
) -> Path:
    """Write one Parquet file to a table, overwriting any file with the same name."""
    path = folder / f"{table_name}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make.to_arrow_table(table_name, rows), path)
    return path


def make_sleep_rows(*subject_ids: int) -> list[dict]:
    return [
        night
        for subject_id in subject_ids
        for night in make.nights([50, 52, 54], subject_id)
    ]


def make_sleep_manifest(spark, folder: Path) -> Manifest:
    version = get_table_versions(spark, str(folder), ["raw_sleep"])["raw_sleep"]
    return Manifest(spark, str(folder), "raw_sleep", version, str(folder / "out"))


def snapshot_tables(spark, data_dir: Path, folder: Path) -> str:
    """Copy the current table contents for use by the reference SQL queries."""
    return make.write_tables(
        folder,
        **{
            name: read_table(spark, str(data_dir), name).toArrow()
            for name in EMPTY_TABLES
        },
    )


def test_prune_files_scans_selected_files_and_misses_none_when_filter_is_saturated(
    spark, tmp_path
):
    for subject_id in range(200):
        write_table_file(
            tmp_path, f"é 100% {subject_id}", [make.sleep_record(0, subject=subject_id)]
        )
    sleep_df = read_table(spark, str(tmp_path), "raw_sleep")
    selected_files_df = list_files(spark, f"{tmp_path}/raw_sleep.parquet").filter(
        "uri LIKE '%0.parquet'"
    )
    pruned_df = prune_files(sleep_df, selected_files_df)
    saturated_df = prune_files(sleep_df, selected_files_df, max_words=1)
    [n_files_scanned] = [
        get_metric(node, "numFiles")
        for node in get_executed_plan_nodes(pruned_df)
        if node.nodeName().startswith("Scan")
    ]
    actual_ids, saturated_ids = (
        {row.subject_id for row in df.collect()} for df in (pruned_df, saturated_df)
    )
    assert set(range(0, 200, 10)) <= actual_ids & saturated_ids
    assert n_files_scanned == len(actual_ids) <= 22


@pytest.mark.parametrize("max_listed", [0, 9])
@pytest.mark.parametrize("ids", [[], [1, 3, None]])
def test_restrict_and_exclude_are_complementary(spark, cluster_sized, ids, max_listed):
    df = spark.createDataFrame(
        list(enumerate([1, 1, 2, 3, None])), "n int, subject_id bigint"
    )
    id_set = IdSet(
        spark.createDataFrame(
            [(subject_id,) for subject_id in ids], "subject_id bigint"
        ),
        max_listed=max_listed,
    )
    matched, unmatched = (
        to_sorted_tuples(filter_fn(df, "n"), "n")
        for filter_fn in (id_set.restrict, id_set.exclude)
    )
    assert matched == ([(0,), (1,), (3,)] if ids else []) and sorted(
        matched + unmatched
    ) == to_sorted_tuples(df, "n")


def test_detects_change_when_value_moves_to_adjacent_column(spark, tmp_path):
    write_table_file(tmp_path, "all", [make.raw_record("same", None, None)])
    (manifest := make_sleep_manifest(spark, tmp_path)).update()
    write_table_file(tmp_path, "all", [make.raw_record(None, None, "same")])
    assert to_sorted_tuples(
        make_sleep_manifest(spark, tmp_path).touched_since(manifest.changes.version()),
        "subject_id",
    ) == [(1,)]


def test_interrupted_update_does_not_lose_changed_subjects(
    spark, tmp_path, monkeypatch
):
    def fail_on_contents_append(table, rows, original_append=Table.append):
        assert not table.path.endswith("contents"), "stopped"
        return original_append(table, rows)

    write_table_file(tmp_path, "first", make_sleep_rows(1))
    (manifest := make_sleep_manifest(spark, tmp_path)).update()
    initial_version = manifest.changes.version()
    write_table_file(tmp_path, "second", make_sleep_rows(2))
    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(Table, "append", fail_on_contents_append)
        make_sleep_manifest(spark, tmp_path).update()
    write_table_file(tmp_path, "third", make_sleep_rows(3))
    (manifest := make_sleep_manifest(spark, tmp_path)).update()
    assert set(
        to_sorted_tuples(manifest.touched_since(initial_version), "subject_id")
    ) == {(2,), (3,)}
