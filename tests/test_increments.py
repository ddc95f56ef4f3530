"""Tests for incremental loads of a source that receives files throughout the day. The ferry data is synthetic."""

from datetime import datetime, timedelta

import pytest

from haulhouse.cli import main
from haulhouse.plans import control
from haulhouse.plans.control import INCREMENTAL, Source
from haulhouse.plans.increments import load_incremental, build_incremental_load_report
from tests.samples import DAY, write_landing_text
from tests.support import settings, collect_tuples

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture(autouse=True)
def ferries(lake):
    control.register(
        lake,
        Source("ferries", "ferries", "csv", INCREMENTAL, "sailed"),
        "sailed string, fare int",
    )


def write_ferries_csv(landing, name, *lines):
    write_landing_text(
        landing, f"ferries/{name}.csv", "\n".join(["sailed,fare", *lines])
    )


def read_bronze_fares(lake):
    return [fare for (fare,) in collect_tuples(lake.bronze("ferries").read(), "fare")]


def test_loads_only_rows_after_watermark_with_microsecond_precision(
    spark, lake, landing
):
    def run_load():
        with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
            return collect_tuples(
                build_incremental_load_report(
                    spark, load_incremental(lake, landing, "ferries")
                )
            )

    write_ferries_csv(
        landing, "2026/03/10/a", *["2026-03-10 23:00:00.000001,1"] * 2, "unreadable,2"
    )
    write_ferries_csv(landing, "2026/13/45/a", "2026-03-10 23:30:00,9")
    write_landing_text(landing, "ferries/2026/03/12/notes.txt", "")
    assert run_load() == [(DAY, 3, 3, datetime(2026, 3, 10, 23, 0, 0, 1))]

    write_ferries_csv(landing, "2026/03/10/b", "2026-03-10 23:00:00.000002,3")
    write_ferries_csv(landing, "2026/03/11/a", "2026-03-11 09:00:00,4")
    assert run_load() == [
        (DAY, 1, 4, datetime(2026, 3, 10, 23, 0, 0, 2)),
        (NEXT_DAY, 1, 5, datetime(2026, 3, 11, 9)),
    ]
    assert run_load() == [(NEXT_DAY, 0, 5, datetime(2026, 3, 11, 9))]
    assert read_bronze_fares(lake) == [1, 1, 2, 3, 4]
    assert lake.run_log.read().count() == 4


def test_retry_after_failed_watermark_update_does_not_duplicate_rows(
    lake, landing, monkeypatch
):
    def failing_store_watermark(*_):
        raise OSError("lost disk")

    command = [
        "top-up",
        "--lake",
        lake.root.path,
        "--landing",
        landing.root.path,
        "ferries",
    ]
    write_ferries_csv(landing, "2026/03/10/a", "2026-03-10 07:00:00,1")
    assert main(command) == 0
    write_ferries_csv(landing, "2026/03/10/b", "2026-03-10 08:00:00,2")
    write_ferries_csv(landing, "2026/03/11/a", "2026-03-11 09:00:00,3")
    with monkeypatch.context() as patch:
        patch.setattr(control, "store_watermark", failing_store_watermark)
        assert main(command) == 1
    assert collect_tuples(lake.control.read(), "watermark_value") == [
        ("2026-03-10T07:00:00",)
    ]
    assert main(command) == 0
    assert read_bronze_fares(lake) == [1, 2, 3]


@pytest.mark.parametrize("name", ["missing", "shipments"])
def test_incremental_load_rejects_unknown_or_unsupported_source(lake, landing, name):
    control.register(lake, control.DEFAULT_SOURCES[-1])
    with pytest.raises(ValueError, match=name):
        load_incremental(lake, landing, name)
