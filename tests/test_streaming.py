"""Test that streaming flows match their batch results regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests import builders as make
from tests.builders import timestamp_at
from tests.compare import to_sorted_tuples
from vitalshift.sources.catalog import read_stream
from vitalshift.sources.store import Table, Warehouse
from vitalshift.streaming.records import build_current_sleep_flow


def shuffled_third(table: pa.Table, split_index: int) -> pa.Table:
    return table.take(
        np.random.default_rng(0).permutation(table.num_rows)[split_index::3]
    )


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the micro-batch was applied, forcing a replay."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def table_reads(monkeypatch) -> list[tuple[str, bool]]:
    """Record the table name of each ``Table.read`` call and whether it was filtered by subject."""
    reads = []

    def record_read(table, subjects=None, original_read=Table.read):
        reads.append((Path(table.path).name, subjects is not None))
        return original_read(table, subjects)

    monkeypatch.setattr(Table, "read", record_read)
    return reads


def test_flow_starts_empty_runs_continuously_and_ingests_files_with_old_mtime(
    spark, tmp_path
):
    (tmp_path / "raw_sleep.parquet").mkdir()
    flow = build_current_sleep_flow(
        read_stream(spark, str(tmp_path), "raw_sleep"),
        Warehouse(spark, str(tmp_path / "out")),
    )
    assert flow.catch_up().isEmpty()
    make.write_tables(tmp_path, raw_sleep=[make.sleep_record(0)])
    make.write_tables(tmp_path / "delayed", raw_sleep=[make.sleep_record(1)])
    late_file = tmp_path / "delayed" / "raw_sleep.parquet" / "part-0.parquet"
    os.utime(late_file, (10**9, 10**9))
    query = flow.start("100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "raw_sleep.parquet" / "delayed.parquet").hardlink_to(late_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(flow.catch_up(), "id") == [("n0",), ("n1",)]
