"""Test stored tables and exports, including recovery from interrupted writes."""

import random
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import get_executed_plan_nodes, get_metric, to_sorted_tuples
from vitalshift.operators.joins import FILTER_WORDS_CONFIG_KEY
from vitalshift.operators.partitioning import keys_fit_broadcast
from vitalshift.session import get_shared_dir
from vitalshift.sources.changes import get_changed_subjects
from vitalshift.sources.filesystem import StoragePath
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table, Warehouse


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.sql(f"VALUES {', '.join(map(str, values))} AS t(k, v)")


def contents(table: Table) -> list[tuple]:
    """Return the sorted rows, read through a new Table instance that shares no state with the writer."""
    return to_sorted_tuples(
        Table(table.spark, table.path, spread_by=table.spread_by).read(), "k", "v"
    )


@pytest.mark.parametrize("spread_by", [None, "v"])
def test_appends_replacements_and_deletes_apply_in_order(
    spark, pairs, tmp_path, cluster_sized, spread_by
):
    table = Table(spark, str(tmp_path), key=["k"], spread_by=spread_by)
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    initial_df = table.read()
    table.replace(pairs((1, "e")), keys=pairs((2, ""), (9, "")))
    table.append(pairs((1, "f"), (2, "g")))
    assert contents(table) == [(1, "e"), (1, "f"), (2, "g"), (3, "d")]
    table.replace(pairs((1, "h")))
    assert contents(table) == [(1, "h"), (2, "g"), (3, "d")]
    assert initial_df.count() == 4


def test_failed_write_leaves_table_intact_and_can_be_retried(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.overwrite(pairs((1, "old")))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            spark.range(9).selectExpr(
                "int(id) AS k", "IF(id < 8, 'new', raise_error('lost')) AS v"
            )
        )
    assert contents(table) == [(1, "old")]
    table.overwrite(pairs((2, "new")))
    assert contents(table) == [(2, "new")]


def test_read_ignores_uncommitted_files(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.overwrite(pairs((1, "old")))
    table.replace(pairs((1, "half written")))
    Path(table.current_folders()[-1].removeprefix("file:"), "_SUCCESS").unlink()
    table.replace(pairs((2, "new")))
    assert contents(table) == [(1, "old"), (2, "new")]


def test_upsert_best_is_order_independent_and_idempotent(spark, pairs, tmp_path):
    batches = [[(1, 5), (1, 6), (2, 1)], [(1, 2), (2, 3), (3, 1)]]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = Table(spark, f"{tmp_path}/{i}", key=["k"])
        for batch in ordered_batches:
            table.upsert_best(pairs(*batch), ["v DESC"])
        assert table.upsert_best(pairs(*ordered_batches[0]), ["v DESC"]).isEmpty()
        assert contents(table) == [(1, 6), (2, 3), (3, 1)]


def test_compacts_into_snapshot_when_max_commits_is_exceeded(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"], max_commits=2)
    for i in range(3):
        table.replace(pairs((0, i), (i + 1, i)))
    assert (len(table.current_folders()), len(table.superseded_folders())) == (1, 3)
    assert contents(table) == [(0, 2), (1, 0), (2, 1), (3, 2)]


def test_compacts_when_changes_exceed_snapshot_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"], min_fold_bytes=0)
    folder_counts = []
    for num_rows in (20_000, 10, 12_000, 12_000):
        table.replace(spark.range(num_rows).selectExpr("id AS k", "xxhash64(id) AS v"))
        folder_counts.append(len(table.current_folders()))
    assert folder_counts == [1, 2, 3, 1]


def test_single_subject_read_prunes_other_buckets(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), key=["subject_id"], bucketed=True, bucket_bytes=200
    )
    for value in ("old", "new"):
        table.replace(
            spark.range(100).selectExpr("id AS subject_id", f"'{value}' AS v")
        )
    update_df = spark.sql("SELECT 7L AS subject_id, 'newest' AS v")
    [(subject_bucket,)] = to_sorted_tuples(
        spark.read.parquet(table.current_folders()[0]).filter("subject_id = 7"),
        "bucket",
    )
    other_bucket_files = [
        file
        for file in tmp_path.glob("*/bucket=*/*.parquet")
        if file.parent.name != f"bucket={subject_bucket}"
    ]
    assert len(other_bucket_files) > 8
    for file in other_bucket_files:
        file.write_text("deliberately corrupted, so that reading it fails")
    table.upsert_best(update_df, ["v DESC"], IdSet(update_df))
    assert to_sorted_tuples(table.read(IdSet(update_df)), "subject_id", "v") == [
        (7, "newest")
    ]


@pytest.mark.parametrize(
    "rows_each, bucket_bytes",
    [(1, 128 << 20), (3, 200 << 10)],
    ids=["one bucket", "many"],
)
def test_selective_read_scans_under_ten_percent_of_rows(
    spark, tmp_path, rows_each, bucket_bytes
):
    table = Table(
        spark,
        str(tmp_path),
        key=["subject_id", "n"],
        bucketed=True,
        bucket_bytes=bucket_bytes,
    )
    all_subjects_df = (
        spark.range(120_000 * rows_each)
        .selectExpr("id % 120000 AS subject_id", "id AS n")
        .repartition(8)
    )
    table.overwrite(all_subjects_df)
    table.replace(all_subjects_df.filter("n = 0"))
    subject_ids = sorted(random.Random(0).sample(range(120_000), 100))
    selected_df = Table(spark, table.path).read(
        IdSet(spark.createDataFrame(zip(subject_ids), "subject_id bigint"))
    )
    rows_scanned = sum(
        get_metric(node, "numOutputRows")
        for node in get_executed_plan_nodes(selected_df)
        if "Scan" in node.nodeName()
    )
    assert rows_scanned < 12_000 * rows_each
    assert to_sorted_tuples(selected_df, "subject_id") == sorted(
        zip(subject_ids * rows_each)
    )


def test_reading_thousands_of_subjects_scans_only_matching_pages(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "table"),
        key=["subject_id"],
        bucketed=True,
        bucket_bytes=1 << 20,
    )
    spark.range(2_000_000).toDF("subject_id").write.parquet(f"{tmp_path}/given")
    table.overwrite(spark.read.parquet(f"{tmp_path}/given"))
    subject_ids = sorted(random.Random(0).sample(range(2_000_000), 2000))
    selected_df = table.read(
        IdSet(spark.createDataFrame(zip(subject_ids), "subject_id bigint"))
    )
    rows_scanned = sum(
        get_metric(node, "numOutputRows")
        for node in get_executed_plan_nodes(selected_df)
        if "Scan" in node.nodeName()
    )
    assert len(subject_ids) < rows_scanned <= len(subject_ids) * table.page_rows
    assert to_sorted_tuples(selected_df, "subject_id") == list(zip(subject_ids))


@pytest.mark.parametrize(
    "bucket_bytes", [1 << 15, 1 << 20], ids=["few buckets", "one bucket"]
)
def test_dense_subject_filter_uses_single_scan_and_small_plan(
    spark, tmp_path, bucket_bytes
):
    table = Table(
        spark,
        str(tmp_path / "table"),
        key=["subject_id"],
        bucketed=True,
        bucket_bytes=bucket_bytes,
    )
    spark.range(20_000).toDF("subject_id").write.parquet(f"{tmp_path}/given")
    table.overwrite(spark.read.parquet(f"{tmp_path}/given"))
    selected_df = table.read(IdSet(spark.range(0, 20_000, 4).toDF("subject_id")))
    plan_nodes = get_executed_plan_nodes(selected_df)
    assert sum(node.nodeName().startswith("Scan parquet") for node in plan_nodes) == 1
    assert sum(len(node.expressions().toString()) for node in plan_nodes) < 5000
    assert to_sorted_tuples(selected_df, "subject_id") == list(zip(range(0, 20_000, 4)))


def test_append_does_not_recompute_snapshot_size(spark, tmp_path, monkeypatch):
    def guarded_size(location, original_size=StoragePath.size):
        assert "snapshot" not in location.path
        return original_size(location)

    table = Table(spark, str(tmp_path), bucketed=True)
    row_df = spark.range(1).toDF("subject_id")
    table.overwrite(row_df)
    table.append(row_df)
    monkeypatch.setattr(StoragePath, "size", guarded_size)
    table.append(row_df)
    assert Table(spark, str(tmp_path)).read().count() == 3


@pytest.mark.parametrize("max_listed", [0, 1000], ids=["joined", "listed"])
def test_subject_filter_returns_exactly_matching_rows(
    spark, tmp_path, cluster_sized, max_listed
):
    table = Table(
        spark,
        str(tmp_path),
        key=["subject_id"],
        spread_by="v",
        bucketed=True,
        bucket_bytes=4000,
    )
    for version in (0, 1):
        table.replace(
            spark.range(-900, 900, 1 + version).selectExpr(
                "id AS subject_id", f"{version} AS v"
            )
        )
    subject_ids_df = spark.range(-900, 1000, 3).selectExpr(
        "explode(array(id, id, NULL)) AS subject_id"
    )
    expected = [(subject, 1 - subject % 2) for subject in range(-900, 900, 3)]
    assert (
        to_sorted_tuples(
            table.read(IdSet(subject_ids_df, max_listed=max_listed)), "subject_id", "v"
        )
        == expected
    )
    assert table.read(IdSet(subject_ids_df.limit(0))).isEmpty()


def test_change_set_survives_compaction_and_is_unknown_after_overwrite_or_expiry(
    spark, tmp_path
):
    def make_subjects_df(*ids: int):
        return spark.createDataFrame(zip(ids), "subject_id bigint")

    def get_changed_since(version: str) -> list[int] | None:
        changed = get_changed_subjects(
            {"table": table}, {"table": version}, {"table": table.version()}
        )
        return changed and [
            subject for (subject,) in to_sorted_tuples(changed.ids, "subject_id")
        ]

    table = Table(
        spark, str(tmp_path / "table"), key=["subject_id"], bucketed=True, max_commits=2
    )
    table.overwrite(make_subjects_df(1, 2, 3))
    initial_version = table.version()
    assert get_changed_since(initial_version) == []
    table.replace(make_subjects_df(4), keys=make_subjects_df(1))
    table.append(make_subjects_df(5))
    table.append(make_subjects_df(6))
    assert len(table.superseded_folders()) == 3 and get_changed_since(
        initial_version
    ) == [1, 4, 5, 6]
    assert to_sorted_tuples(table.read(version=initial_version), "subject_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert get_changed_since("another table") is None

    recent_version = table.version()
    Path(table.superseded_folders()[1].removeprefix("file:")).rename(
        tmp_path / "expired"
    )
    assert (
        get_changed_since(initial_version) is None
        and get_changed_since(recent_version) == []
    )
    table.overwrite(make_subjects_df(7))
    assert get_changed_since(recent_version) is None


def test_write_invalidates_stamp_and_incomplete_stamp_is_not_trusted(
    spark, pairs, tmp_path
):
    table = Table(spark, str(tmp_path), key=["k"])
    table.overwrite(pairs((1, 1)))
    for version in "ab":
        table.stamp({"input": version})
    assert table.has_stamp({"input": "b"}) and not table.has_stamp({"input": "a"})
    table.replace(pairs((1, 2)))
    assert not table.has_stamp({"input": "b"}) and table.last_stamp() == {"input": "b"}
    Path(
        table.current_folders()[-1].removeprefix("file:"), "_STAMP-built-0000000000"
    ).touch()
    assert table.last_stamp() is None


def test_directory_version_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    def get_version_and_call_count() -> tuple[str, int]:
        client = spark.sparkContext._gateway._gateway_client
        calls = []
        original_send = client.send_command
        with monkeypatch.context() as patch:
            patch.setattr(
                client,
                "send_command",
                lambda command, **kwargs: calls.append(command)
                or original_send(command, **kwargs),
            )
            # Exclude Py4J memory commands (prefix "m"): they only release objects and depend on Python GC timing.
            return StoragePath(spark, str(tmp_path)).version(), sum(
                not command.startswith("m") for command in calls
            )

    (tmp_path / "first").write_text("a")
    single_file_version, single_file_calls = get_version_and_call_count()
    for i in range(500):
        (tmp_path / f"{i}").write_text("a")
    multi_file_version, multi_file_calls = get_version_and_call_count()
    assert (
        multi_file_calls <= single_file_calls
        and get_version_and_call_count()[0] == multi_file_version
    )
    (tmp_path / "77").write_text("changed")
    assert (
        len({single_file_version, multi_file_version, get_version_and_call_count()[0]})
        == 3
    )


def test_keys_fit_broadcast_accounts_for_key_length(spark, cluster_sized):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    short_keys_df, long_keys_df = (
        spark.range(500).selectExpr(f"repeat(string(id % 3), {n}) AS k").distinct()
        for n in (1, 1000)
    )
    assert keys_fit_broadcast(short_keys_df) and not keys_fit_broadcast(long_keys_df)


def test_large_replacement_of_few_keys_uses_broadcast_join(
    spark, tmp_path, cluster_sized
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    table = Table(spark, str(tmp_path), key=["k"])
    for num_keys in (3, 2):
        table.replace(spark.range(6000).selectExpr(f"id % {num_keys} AS k", "id AS v"))
    assert (
        "BroadcastHashJoin"
        in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert table.read().count() == 8000


@pytest.mark.parametrize("words", [1 << 21, 1], ids=["roomy filter", "full filter"])
def test_replacements_above_broadcast_threshold_shuffle_only_bloom_filter_matches(
    spark, tmp_path, cluster_sized, words
):
    table = Table(spark, str(tmp_path), key=["subject_id", "id"], bucketed=True)
    for step in (1, 50):
        ids_df = spark.range(0, 20_000, step)
        table.replace(
            ids_df.selectExpr(
                "id % 7 AS subject_id", "string(id) AS id", f"{step} AS v"
            )
        )
    spark.conf.set(FILTER_WORDS_CONFIG_KEY, words)
    try:
        current_df = table.read()
    finally:
        spark.conf.unset(FILTER_WORDS_CONFIG_KEY)
    assert to_sorted_tuples(current_df, "id", "v") == sorted(
        (str(id), 1 if id % 50 else 50) for id in range(20_000)
    )
    shuffles = [
        node
        for node in get_executed_plan_nodes(current_df)
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum(get_metric(node, "shuffleRecordsWritten") for node in shuffles) < 2000
    ) == (words > 1)


@pytest.mark.parametrize(
    "limit, words, scans",
    [(1000, 1, 1), (-1, 1 << 21, 1), (-1, 8, 2)],
    ids=[
        "within the broadcast limit",
        "as small as their filter",
        "larger than their filter",
    ],
)
def test_replaced_subject_keys_are_computed_once_and_reused(
    spark, tmp_path, cluster_sized, limit, words, scans
):
    def make_readings(value: int, *subjects: int | None) -> list[tuple]:
        return [(subject, value) for subject in subjects for _ in range(200)]

    def make_df(rows: list[tuple]):
        return spark.createDataFrame(rows, "subject_id bigint, v bigint")

    table = Table(spark, str(tmp_path), key=["subject_id"], spread_by="v")
    table.overwrite(make_df(make_readings(0, None, 1, 2, 3, 4)))
    table.replace(
        make_df(make_readings(1, None, 1, 2)).repartition(8),
        keys=make_df(make_readings(1, 3)),
    )
    table.replace(make_df(make_readings(2, 2, 5)))
    table.replace(make_df([]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    spark.conf.set(FILTER_WORDS_CONFIG_KEY, words)
    try:
        current_df = table.read()
    finally:
        spark.conf.unset(FILTER_WORDS_CONFIG_KEY)
    assert (
        sum(
            node.nodeName().startswith("Scan parquet")
            for node in get_executed_plan_nodes(current_df)
        )
        == scans
    )
    null_key_rows = make_readings(0, None) + make_readings(1, None)
    keyed_rows = (
        make_readings(1, 1)
        + make_readings(2, 2)
        + make_readings(0, 4)
        + make_readings(2, 5)
    )
    assert to_sorted_tuples(current_df, "subject_id", "v") == null_key_rows + keyed_rows


def test_replace_requires_key(spark, pairs, tmp_path):
    with pytest.raises(ValueError, match="without a key"):
        Table(spark, str(tmp_path)).replace(pairs((1, 1)))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/absent").read()


def test_export_round_trips_and_overwrites_previous_export(spark, pairs, tmp_path):
    export = Warehouse(spark, str(tmp_path)).export("result")
    export.write(pairs((0, "earlier")))
    input_df = spark.sql(
        """VALUES (0.1D + 0.2D, ' a, "b"\\nc ↓ '), (1e-7D, NULL), (NULL, 'x') AS t(k, v)"""
    )
    assert to_sorted_tuples(export.write(input_df), "k", "v") == to_sorted_tuples(
        input_df, "k", "v"
    )
    with pytest.raises(Exception, match="lost"):
        export.write(
            spark.range(9).selectExpr(
                "id AS k", "IF(id < 8, 'new', raise_error('lost')) AS v"
            )
        )
    assert (export.read().columns, export.read().count()) == (["k", "v"], 3)
    assert not any(
        "earlier" in file.read_text()
        for file in (tmp_path / "exports" / "result").rglob("*.csv")
    )


def test_warehouse_defaults_to_unique_path_under_shared_dir(spark):
    assert Warehouse(spark).path.startswith(get_shared_dir(spark))
    assert Warehouse(spark).path != Warehouse(spark).path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
