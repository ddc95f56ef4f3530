"""Tests that feed compaction preserves all rows for batch and streaming readers."""

import shutil
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulhouse.sources.contents import TableSnapshot
from haulhouse.streaming import fleet
from haulhouse.streaming.runner import run_available_now
from tests.samples import DAY, NOON, make_ping
from tests.support import settings, collect_tuples

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def store(lake, deliver):
    return lambda *pings: run_available_now(
        fleet.build_parsed_ping_writer(lake, deliver("raw_pings", pings))
    )


def collect_truck_ids(df):
    return [truck_id for (truck_id,) in collect_tuples(df, "truck_id")]


def test_closed_partitions_are_compacted_once_and_streamed_exactly_once(lake, store):
    store(make_ping("a", temp_c=11.0), make_ping("a", temp_c=11.0))
    assert lake.pings.compact() == []
    run_available_now(fleet.alert_writer(lake, lake.pings.follow()))
    store(
        make_ping("b", temp_c=9.0),
        make_ping("c", MINUTES_PER_DAY),
        make_ping("d", 2 * MINUTES_PER_DAY, carrier_id=None),
    )
    pre_compaction_df = lake.pings.read()
    assert lake.pings.compact() == [str(DAY), "2026-03-11"]
    assert lake.pings.compact() == []
    assert (
        collect_truck_ids(pre_compaction_df)
        == collect_truck_ids(lake.pings.read())
        == list("aabcd")
    )

    original_fingerprint = lake.pings.archive.fingerprints()["2026-03-11"]
    store(make_ping("e", event_type="harsh_brake"))
    assert collect_truck_ids(lake.pings.read()) == list("aabcde")
    assert lake.pings.compact() == [str(DAY)]
    assert lake.pings.archive.fingerprints()["2026-03-11"] == original_fingerprint
    assert len(lake.pings.archive.read([str(DAY)]).inputFiles()) == 1

    run_available_now(fleet.alert_writer(lake, lake.pings.follow()))
    assert collect_truck_ids(lake.alerts.read()) == list("aabe")
    assert len(lake.pings.absorbed()) == 4
    for folder in lake.pings.absorbed():
        shutil.rmtree(folder)
    assert collect_tuples(fleet.carrier_summary(lake)) == [
        (None, 0, 1, 0),
        ("C1", 5, 0, 4),
    ]


def test_compacting_late_pings_rewrites_only_small_files(spark, lake, store):
    incomplete_pings = [
        make_ping(None, carrier_id=None, ts=None),
        make_ping("", received_at=None),
    ]
    store(make_ping("a"), make_ping("open", MINUTES_PER_DAY), *incomplete_pings)
    lake.pings.compact()
    initial_files = set(lake.pings.archive.read().inputFiles())
    store(make_ping("a"), make_ping("b"), *incomplete_pings)
    expected_rows = collect_tuples(lake.pings.read())

    # With a target size this low, no file counts as small.
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        assert lake.pings.compact() == [str(DAY), "undated"]
        assert lake.pings.compact() == []
    assert initial_files < set(lake.pings.archive.read().inputFiles())
    assert collect_tuples(lake.pings.read()) == expected_rows
    assert len(lake.pings.absorbed()) == 4

    store(make_ping("c"))
    assert lake.pings.compact() == [str(DAY)]
    assert len(lake.pings.archive.read([str(DAY)]).inputFiles()) == 1
    assert collect_truck_ids(lake.pings.read()) == [
        None,
        None,
        "",
        "",
        "a",
        "a",
        "b",
        "c",
        "open",
    ]


def test_compaction_does_not_read_open_partition(lake, store):
    store(make_ping("closed"), make_ping("open", MINUTES_PER_DAY))
    (file,) = Path(lake.pings.folder.path).glob("journal/day=2026-03-11/*/*.parquet")
    # Corrupt the file deliberately so that any attempt to read it fails.
    file.write_text("corrupted on purpose")
    assert lake.pings.compact() == [str(DAY)]
    assert collect_truck_ids(lake.pings.archive.read()) == ["closed"]


def test_uncommitted_files_and_undated_pings_do_not_close_partition(lake, store):
    lake.pings.follow()
    assert lake.pings.compact() == []
    store()
    assert lake.pings.compact() == []
    store(
        make_ping("a"),
        make_ping(None, received_at=None),
        make_ping(None, received_at=None),
    )
    journal_dir = Path(lake.pings.folder.path, "journal")
    shutil.copytree(journal_dir / f"day={DAY}", journal_dir / "day=2026-03-11")
    assert lake.pings.compact() == ["undated"]
    assert collect_truck_ids(lake.pings.read()) == [None, None, "a"]


def test_compaction_is_atomic_and_reads_tolerate_device_clock_skew(
    lake, store, monkeypatch
):
    def failing_publish(snapshot, segments):
        raise OSError("lost disk")

    future_ts = NOON + timedelta(days=9)
    reset_ts = NOON.replace(year=2001)
    store(
        make_ping("fast", ts=future_ts),
        make_ping("none", ts=None),
        make_ping("old"),
        make_ping("reset", MINUTES_PER_DAY, ts=reset_ts),
        make_ping("new", MINUTES_PER_DAY),
    )
    expected_rows = collect_tuples(lake.pings.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost disk"):
        patch.setattr(TableSnapshot, "publish", failing_publish)
        lake.pings.compact()

    cutoff_ts = F.lit((NOON + timedelta(hours=20)).replace(tzinfo=UTC))
    assert (
        collect_tuples(lake.pings.read()),
        collect_truck_ids(lake.pings.read(cutoff_ts)),
    ) == (expected_rows, ["fast", "new"])
    assert fleet.compact_feeds(lake) == {
        **dict.fromkeys(lake.feeds(), []),
        "pings": [str(DAY)],
    }
    assert (
        collect_tuples(lake.pings.read()),
        collect_truck_ids(lake.pings.read(cutoff_ts)),
    ) == (expected_rows, ["fast", "new"])
