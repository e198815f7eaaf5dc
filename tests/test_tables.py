"""Tests for table storage: file layout, atomic commits and merges that minimize file rewrites."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, struct, xxhash64

from tellerlake.operators.merge import (
    DuplicateKeyError,
    insert_missing,
    merge,
    replace_if_changed,
    same_partitions,
)
from tellerlake.operators.narrowing import near_in_time, anti_join_on_key
from tellerlake.schemas import TableSpec, bucketed_spec
from tellerlake.sources.scratch import materialize, scratch_scope, temporary_folder
from tests.building import assert_rows, at, make_df

SPEC = TableSpec(
    "silver",
    "things",
    {"id": "bigint", "ts": "timestamp"},
    "day",
    partition_from="ts",
    cluster_by=("id",),
)
FIRST = at("2025-01-01 23:59:59.999999")
SECOND = at("2025-01-02")
THIRD = at("2025-01-03")


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, SPEC.columns, "id ts", rows)


def test_files_are_partitioned_by_utc_date_and_sorted(warehouse, things):
    written = warehouse.table(SPEC).append(
        things((3, FIRST), (1, FIRST), (2, FIRST), (4, SECOND), (5, None))
    )

    assert written.partitions == {date(2025, 1, 1), date(2025, 1, 2), None}
    assert Path(written.paths[0]).name == "day=2025-01-01"
    assert pq.read_table(written.paths[0])["id"].to_pylist() == [1, 2, 3]


def test_replace_partitions_preserves_other_partitions_and_drops_empty_ones(
    warehouse, things
):
    table = warehouse.table(SPEC)
    table.append(things((1, FIRST), (2, SECOND), (3, None)))
    snapshot_df = table.read()

    table.replace_partitions(things((4, SECOND)), {SECOND.date(), None})

    assert_rows(warehouse.read(SPEC), "id", [(1,), (4,)])
    assert_rows(snapshot_df, "id", [(1,), (2,), (3,)])
    assert table.changed_partitions(since=1) == {SECOND.date(), None}
    expired = [Path(path) for path in table.expired_paths()]
    assert [path.name for path in expired] == [
        "day=2025-01-02",
        "day=__HIVE_DEFAULT_PARTITION__",
        "0000000001.json",
    ]
    assert all(path.exists() for path in expired)
    assert table.expired_paths(keep_versions=2) == []


def test_failed_write_leaves_table_unchanged(warehouse, things):
    table = warehouse.table(SPEC)
    table.append(things((1, FIRST)))
    failing_df = table.read().withColumn("id", raise_error(lit("disk full")))

    with pytest.raises(Exception, match="disk full"):
        table.replace_all(failing_df, {"done": True})

    assert_rows(warehouse.read(SPEC), "id", [(1,)])
    assert warehouse.table(SPEC).marks == {}


def test_stale_writer_fails_without_overwriting_concurrent_commit(warehouse, things):
    stale_writer = warehouse.table(SPEC)
    concurrent_writer = warehouse.table(SPEC)
    concurrent_writer.append(things((1, FIRST)))

    with pytest.raises(FileExistsError):
        stale_writer.replace_all(things((2, FIRST)))

    assert_rows(warehouse.read(SPEC), "id", [(1,)])


def test_merge_does_not_modify_external_files(warehouse, things, tmp_path):
    external_dir = tmp_path / "original"
    things((1, FIRST), (2, SECOND)).write.parquet(str(external_dir))
    contents_before = {path: path.read_bytes() for path in external_dir.iterdir()}
    table = warehouse.table(SPEC)
    table.create(adopt=str(external_dir))

    merge(table, things((2, THIRD)), col("id"))

    assert_rows(table.read(), "id ts", [(1, FIRST), (2, THIRD)])
    assert SECOND.date() in table.changed_partitions(since=1)
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == contents_before


def test_upsert_rewrites_only_partitions_with_updated_rows(warehouse, things):
    table = warehouse.table(SPEC)
    table.append(things((1, FIRST), (2, SECOND), (3, SECOND), (4, None)))

    counts = merge(table, things((2, THIRD), (4, THIRD), (5, THIRD)), col("id"))

    assert counts == (1, 2)
    assert_rows(
        table.read(),
        "id ts",
        [(1, FIRST), (2, THIRD), (3, SECOND), (4, THIRD), (5, THIRD)],
    )
    assert FIRST.date() not in table.changed_partitions(since=1)
    assert table.version == 2


def test_merge_rewrites_only_affected_files_and_expired_files_are_safe_to_delete(
    warehouse, things
):
    spec = TableSpec("silver", "flat", SPEC.columns)
    table = warehouse.table(spec)
    table.append(things(*((i, FIRST) for i in range(30))).repartitionByRange(3, "id"))
    files_before = set(table.read().inputFiles())

    merge(table, things((0, SECOND)), col("id"))

    assert len(files_before - set(table.read().inputFiles())) == 1
    for path in table.expired_paths():
        Path(path).unlink()
    assert not warehouse.table(spec).remembers(1)
    assert_rows(
        warehouse.read(spec),
        "id ts",
        [(0, SECOND), *((i, FIRST) for i in range(1, 30))],
    )


@pytest.mark.parametrize("stored", [[], [(1, FIRST)]])
def test_merge_rejects_duplicate_keys_and_writes_nothing(warehouse, things, stored):
    table = warehouse.table(SPEC)
    table.append(things(*stored))
    paths_before = set(Path(table.path).rglob("*"))

    with pytest.raises(DuplicateKeyError, match="repeat 2 keys"):
        merge(
            table,
            things((1, FIRST), (1, FIRST), (2, FIRST), (2, THIRD), (3, THIRD)),
            col("id"),
        )

    assert set(Path(table.path).rglob("*")) == paths_before


@pytest.mark.parametrize("repeated", [1, 2, None])
def test_staged_bulk_merge_with_duplicate_key_is_not_committed(
    warehouse, things, monkeypatch, repeated
):
    monkeypatch.setattr("tellerlake.operators.merge._BULK_ROWS", 1)
    table = warehouse.table(SPEC)
    table.append(things((1, FIRST)))

    with pytest.raises(DuplicateKeyError, match="repeat 1 keys"):
        merge(
            table, table.stage(things((repeated, SECOND), (repeated, THIRD))), col("id")
        )

    assert_rows(warehouse.read(SPEC), "id ts", [(1, FIRST)])


def test_bulk_merge_handles_key_hash_collisions(warehouse, monkeypatch):
    monkeypatch.setattr("tellerlake.operators.merge._BULK_ROWS", 1)
    table = warehouse.table(
        TableSpec("silver", "pairs", {"a": "bigint", "b": "bigint"})
    )
    df = make_df(warehouse.spark, table.spec.columns, "a b", [(1, None), (None, 1)])
    key = struct("a", "b")
    table.append(df.filter("a = 1"))

    assert df.select(xxhash64(key)).distinct().count() == 1
    assert merge(table, df, key) == (1, 1)
    assert_rows(table.read(), "a b", [(1, None), (None, 1)])


def test_file_ids_map_to_file_names(warehouse, things):
    table = warehouse.table(SPEC)
    table.append(things((1, FIRST), (2, SECOND), (3, None)))

    file_ids_df, file_names = table.numbered(table.located())

    assert_rows(
        table.located(),
        "id _file",
        [(row["id"], file_names[row["_file"]]) for row in file_ids_df.collect()],
    )


@pytest.mark.parametrize(
    ("bystanders", "resolve", "updated"),
    [(1, None, 3), (40, replace_if_changed(["ts"]), 2)],
)
def test_bulk_merge_rewrites_only_affected_rows_and_partitions(
    warehouse, things, monkeypatch, bystanders, resolve, updated
):
    monkeypatch.setattr("tellerlake.operators.merge._BULK_ROWS", 1)
    table = warehouse.table(SPEC)
    unmatched_rows = [
        (3, SECOND),
        (None, SECOND),
        *((100 + i, FIRST) for i in range(bystanders)),
    ]
    source_rows = [(2, THIRD), (4, THIRD), (5, THIRD), (6, SECOND), (None, THIRD)]
    table.append(things((2, SECOND), (4, None), (6, SECOND), *unmatched_rows))

    assert merge(table, things(*source_rows), col("id"), resolve) == (2, updated)

    assert_rows(table.read(), "id ts", [*unmatched_rows, *source_rows])
    assert table.changed_partitions(since=1) == {SECOND.date(), THIRD.date(), None}


def test_anti_join_keeps_key_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr("tellerlake.operators.narrowing._WORD_BITS", 1)

    unmatched_df = anti_join_on_key(spark.range(200), col("id"), spark.range(0, 200, 2))

    assert_rows(unmatched_df, "id", zip(range(1, 200, 2)))


def test_bucketed_merge_rewrites_only_affected_buckets(warehouse, things):
    table = warehouse.table(
        bucketed_spec("silver", "keyed", SPEC.columns, "id", buckets=8)
    )
    table.append(things(*((i, FIRST) for i in range(100))))

    merge(
        table,
        things((7, SECOND)).withColumn("id", col("id").cast("int")),
        col("id"),
        scope=same_partitions,
    )

    assert (table.partitions(), len(table.changed_partitions(since=1))) == (
        set(range(8)),
        1,
    )
    assert_rows(table.read().filter("id = 7"), "ts", [(SECOND,)])


def test_time_range_filter_matches_all_sparse_timestamps(warehouse, things):
    table = warehouse.table(SPEC)
    timestamps = [FIRST + timedelta(minutes=7 * i**2) for i in range(40)]
    table.append(things(*enumerate([*timestamps, None])))

    assert near_in_time(table, table.read()).count() == 41
    assert_rows(
        near_in_time(table, things((0, timestamps[2])), before=21 * 60 * 10**6),
        "id",
        [(1,), (2,)],
    )


def test_insert_missing_scans_only_batch_time_range(warehouse, things):
    table = warehouse.table(SPEC)
    noon = at("2025-01-02 12:00:59")
    table.append(things((1, SECOND), (2, noon), (3, THIRD)))
    batch_df = things((2, noon), (4, at("2025-01-02 12:00:01")))

    assert_rows(near_in_time(table, batch_df), "id", [(2,)])
    insert_missing(table, batch_df, col("id"))
    assert_rows(table.read(), "id", [(1,), (2,), (3,), (4,)])


def test_compaction_rewrites_each_row_once(warehouse, things):
    table = warehouse.table(SPEC)
    for i in range(4):
        table.append(things((i, FIRST)))
        table.compact(max_folders=1)

    assert_rows(table.read(), "id", [(0,), (1,), (2,), (3,)])
    assert_rows(table.written_since(table.version - 1).rows, "id", [(2,), (3,)])
    assert len(table.written_since(0).names) == 2


def test_table_name_does_not_allow_path_traversal(warehouse):
    table = warehouse.table(TableSpec("bronze", "../../outside", SPEC.columns))

    assert Path(table.path).resolve().parent == Path(warehouse.root, "bronze")


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    materialized_df = materialize(session.range(3))

    assert_rows(materialized_df, "id", [(0,), (1,), (2,)])
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        paths = [
            Path(file.removeprefix("file:"))
            for file in materialize(spark.range(1)).inputFiles()
        ]
        assert all(path.exists() for path in paths)

    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 1


def test_temporary_folder_rejects_removing_outside_paths(spark, tmp_path):
    folder = temporary_folder(spark)
    for path in (str(tmp_path), f"{folder.path}/../other", f"{folder.path}-other/file"):
        with pytest.raises(ValueError, match="is not inside"):
            folder.remove_inside([path])
