"""Test the on-disk Parquet layout of stored tables."""

import pyarrow.parquet as pq

from vitalshift.sources.store import Table


def test_bucket_is_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["subject_id"], bucketed=True)
    table.overwrite(
        spark.range(300_000).selectExpr(
            "id AS subject_id", "sha2(string(id), 256) AS v"
        )
    )
    file_metadata = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    row_group_sizes = [
        metadata.row_group(i).num_rows
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert (
        sum(row_group_sizes) == table.read().count() == 300_000
        and max(row_group_sizes) < 150_000
    )
