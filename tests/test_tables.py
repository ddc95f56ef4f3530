"""Tests for table writes: which rows and partitions each operation modifies or preserves."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.session import (
    checkpointed,
    get_shared_dir,
    materialize_to_parquet,
    create_temp_dir,
)
from haulhouse.sources import contents, tables
from haulhouse.sources.files import Folder
from haulhouse.sources.tables import MergeOnReadTable, MergeResult, Table
from tests.support import create_df, settings, collect_tuples

STORED_ROWS = [("a", "jan", 1), ("b", "feb", 1), ("c", "mar", 1)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, "id string, month string, version int", values
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    schema = schemas.columns(id=schemas.TEXT, month=schemas.TEXT, version=schemas.INT)
    partitioned_table = Table(
        Folder(spark, str(tmp_path / "odd [name]")),
        schema,
        lambda: F.col("month"),
        key="id",
    )
    assert partitioned_table.read().isEmpty()
    assert partitioned_table.replace(rows(*STORED_ROWS)) == 3
    return partitioned_table


@pytest.fixture
def scanned(monkeypatch):
    """Record the segments read by Table._scan, with one entry per segment per scan."""
    scanned_segments, original_scan = [], Table._scan

    def spy_scan(table, segments, schema=None):
        scanned_segments.extend(segments)
        return original_scan(table, segments, schema)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    return scanned_segments


def test_replace_overwrites_all_rows(table, rows):
    table.replace(rows(("d", "feb", 2)))
    assert collect_tuples(table.read()) == [("d", "feb", 2)]
    assert table.replace(rows()) == 0
    assert table.read().isEmpty()


def test_replace_overwrites_or_clears_only_specified_partitions(table, rows):
    table.replace(rows(("d", "feb", 2)), partitions=["jan", "feb"])
    assert collect_tuples(table.read()) == [("c", "mar", 1), ("d", "feb", 2)]
    assert collect_tuples(table.read(["mar", "never written"])) == [("c", "mar", 1)]


@pytest.mark.parametrize(("max_footers", "read_back"), [(5, False), (4, True)])
def test_segment_stats_use_parquet_footers_unless_file_count_exceeds_limit(
    spark, table, rows, scanned, monkeypatch, max_footers, read_back
):
    monkeypatch.setattr(tables, "MAX_FOOTERS", max_footers)
    january_rows = [(key, "jan", 1) for key in (None, None, "é\n", "z", "", "z")]
    scanned.clear()
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(rows(*january_rows, (None, "feb", 1), ("null", "mar", 1)))
    assert {segment.partition: segment[2:] for segment in table.contents.read()} == {
        "jan": (6, "", "é\n", 2),
        "feb": (1, None, None, 1),
        "mar": (1, "null", "null", 0),
    }
    assert bool(scanned) == read_back


def test_numeric_key_range_uses_numeric_ordering(spark, tmp_path, scanned):
    table = Table(
        Folder(spark, str(tmp_path)), schemas.columns(id=schemas.LONG), key="id"
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.replace(spark.range(8, 12))
    assert ([segment[2:] for segment in table.contents.read()], scanned) == (
        [(4, "8", "11", 0)],
        [],
    )


def test_merge_matches_key_too_long_for_parquet_statistics(table, rows):
    key = "x" * 5_000
    table.replace(rows((key, "jan", 1), ("a", "jan", 1)))
    assert table.merge(rows((key, "feb", 2))) == MergeResult(inserted=0, updated=1)
    assert collect_tuples(table.read()) == [("a", "jan", 1), (key, "feb", 2)]


def test_merge_moves_key_and_rewrites_only_affected_partitions(table, rows):
    fingerprints_before = table.fingerprints()
    assert table.merge(
        rows(("a", "feb", 2), ("e", "feb", 2), (None, "feb", 2))
    ) == MergeResult(inserted=2, updated=1)
    assert collect_tuples(table.read()) == [
        (None, "feb", 2),
        ("a", "feb", 2),
        *STORED_ROWS[1:],
        ("e", "feb", 2),
    ]
    assert {
        month for month, _ in fingerprints_before.items() ^ table.fingerprints().items()
    } == {"jan", "feb"}


def test_merge_with_empty_source_is_noop(table, rows):
    assert table.merge(rows()) == MergeResult(0, 0)
    assert collect_tuples(table.read()) == STORED_ROWS


def test_merge_write_failure_leaves_table_unchanged(table, rows):
    updates_df = checkpointed(rows(("a", "jan", 2), ("b", "feb", 2)))
    failing_df = updates_df.withColumn(
        "version", F.when(updates_df.id == "b", F.raise_error("lost disk")).otherwise(2)
    )
    with pytest.raises(Exception, match="lost disk"):
        table.merge(failing_df)
    assert collect_tuples(table.read()) == STORED_ROWS


@pytest.mark.parametrize("step", ["write_text", "move_to"])
def test_merge_commit_failure_leaves_table_unchanged(table, rows, monkeypatch, step):
    def raise_os_error(*args):
        raise OSError("lost disk")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost disk"):
        patch.setattr(Folder, step, raise_os_error)
        table.merge(rows(("a", "feb", 2)))
    assert collect_tuples(table.read()) == STORED_ROWS
    assert table.merge(rows(("a", "feb", 2))) == MergeResult(0, 1)
    assert (collect_tuples(table.read()), table.row_count()) == (
        [("a", "feb", 2), *STORED_ROWS[1:]],
        3,
    )


def test_read_planned_before_write_returns_original_snapshot(table, rows):
    snapshot_df = table.read()
    table.replace(rows(("d", "feb", 2)))
    assert collect_tuples(snapshot_df) == STORED_ROWS
    assert len(table.contents.superseded()) == 1


def test_run_expires_only_its_own_versions(table, rows, monkeypatch):
    snapshot_df = table.read()
    monkeypatch.setattr(contents, "_THIS_RUN", "another")
    monkeypatch.setattr(contents, "GRACE_SECONDS", 0)
    for version in (2, 3):
        table.replace(rows(("d", "feb", version)))
    assert (collect_tuples(snapshot_df), len(table.contents.superseded())) == (
        STORED_ROWS,
        1,
    )


def test_merge_prunes_partitions_whose_key_range_contains_no_source_key(table, rows):
    (february_file,) = Path(table.folder.path).glob("*/part=feb/*.parquet")
    february_file.write_text("corrupted on purpose")
    assert table.merge(rows(("a", "jan", 2), ("z", "mar", 2))) == MergeResult(
        inserted=1, updated=1
    )
    assert table.row_count() == 4


def test_merge_on_read_writes_only_updates_until_compaction(table, rows):
    merge_on_read_table = MergeOnReadTable(table, "id", "version", compact_every=4)
    merge_on_read_table.update(rows(("a", "jan", 3), ("a", "jan", 2)))
    assert [segment.rows for segment in table.contents.read()] == [1, 1, 1, 1]
    merge_on_read_table.update(rows(("b", "feb", 0)))
    assert (
        collect_tuples(merge_on_read_table.read())
        == collect_tuples(table.read())
        == [("a", "jan", 3), *STORED_ROWS[1:]]
    )


def test_merge_newest_ignores_stale_versions(table, rows):
    updates_df = rows(
        ("a", "feb", 0), ("b", "mar", 2), ("b", "jan", 3), (None, "jan", 1)
    )
    for _ in range(2):
        table.merge_newest(updates_df, "version")
        assert collect_tuples(table.read()) == [
            (None, "jan", 1),
            ("a", "jan", 1),
            ("b", "jan", 3),
            ("c", "mar", 1),
        ]


def test_merge_newest_skips_key_lookup_in_destination_partitions(table, rows, scanned):
    table.merge_newest(rows((None, "jan", 1)), "version")
    segments = table.contents.read()
    scanned.clear()
    table.merge_newest(
        rows(("a", "jan", 2), ("a", "jan", 2), ("b", "jan", 2), (None, "jan", 2)),
        "version",
    )
    assert {segment.partition: scanned.count(segment) for segment in segments} == {
        "jan": 1,
        "feb": 2,
        "mar": 0,
    }
    assert collect_tuples(table.read()) == [
        (None, "jan", 2),
        ("a", "jan", 2),
        ("b", "jan", 2),
        ("c", "mar", 1),
    ]


def test_merge_newest_handles_empty_table_and_null_or_empty_keys(table, rows):
    table.replace(rows())
    table.merge_newest(rows(), "version")
    assert table.read().isEmpty()
    table.merge_newest(
        rows((None, "jan", 1), (None, "jan", 1), ("", "feb", None), ("", "feb", None)),
        "version",
    )
    table.merge_newest(rows(), "version")
    assert collect_tuples(table.read()) == [(None, "jan", 1), ("", "feb", None)]
    table.merge_newest(rows((None, "mar", 2), ("", "mar", 0)), "version")
    assert (collect_tuples(table.read()), table.row_count()) == (
        [(None, "mar", 2), ("", "mar", 0)],
        2,
    )


@pytest.mark.parametrize("source", ["", "..", "../gold/dim_lanes", "a/b"])
def test_rejects_path_traversal_in_source_name(lake, source):
    with pytest.raises(ValueError, match="not a table name"):
        lake.bronze(source)


def test_rejects_path_traversal_in_partition_name(table, rows):
    with pytest.raises(ValueError, match="not a partition name"):
        table.replace(rows(), partitions=["jan/../.."])
    assert collect_tuples(table.read()) == STORED_ROWS


def test_intermediate_results_are_stored_under_checkpoint_dir(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths = [
        get_shared_dir(spark),
        create_temp_dir(spark, "trial"),
        *materialize_to_parquet(rows(*STORED_ROWS)).inputFiles(),
    ]
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for path in paths
    )
