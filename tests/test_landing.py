"""Tests for reading and writing landing files. The malformed records are synthetic."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulhouse import schemas
from haulhouse.plans import control
from haulhouse.plans.control import Source
from haulhouse.plans.ingest import catch_up, copy_days, build_copy_report, ingest
from haulhouse.plans.runs import LoadContext
from haulhouse.plans.standalone import landing_export
from haulhouse.sources.landing import Landing, NothingLanded
from tests.samples import (
    DAY,
    write_landing_shipments,
    write_landing_text,
    make_shipment,
    write_extracts,
)
from tests.support import create_df, sort_nulls_first, collect_tuples

TWO_COLUMN_SCHEMA = schemas.columns(a=schemas.TEXT, b=schemas.TEXT)


def test_csv_dialect(landing):
    lines = [
        "",
        "x,y",
        ' 1 ,"two, \\"2\\""',
        "",
        "short",
        "too,many,fields",
        ',""',
        "#é,ü",
    ]
    write_landing_text(landing, "pairs/file.csv", "\n".join(lines))
    assert collect_tuples(
        landing.read("pairs", "csv", TWO_COLUMN_SCHEMA).records, "a", "b"
    ) == [
        (None, None),
        (" 1 ", 'two, "2"'),
        ("#é", "ü"),
        ("short", None),
        ("too", "many"),
    ]


def test_files_are_discovered_recursively_by_exact_extension(landing):
    names = [
        "top.csv",
        "2026/03/09/late/a+b 100%.csv",
        "upper.CSV",
        "half.csv.tmp",
        "../Pairs/other.csv",
    ]
    for name in names:
        write_landing_text(landing, f"pairs/{name}", "a,b\n1,2\n")
    write_landing_text(landing, "pairs/header only.csv", "a,b\n")
    batch = landing.read("pairs", "csv", TWO_COLUMN_SCHEMA, DAY)
    assert batch.files == 3
    assert collect_tuples(batch.records, "file_path", "landing_date") == [
        ("pairs/2026/03/09/late/a+b 100%.csv", date(2026, 3, 9)),
        ("pairs/top.csv", DAY),
    ]


@pytest.mark.parametrize("schema", [TWO_COLUMN_SCHEMA, None])
def test_spark_hidden_files_are_read_once_and_counted(landing, schema):
    names = [
        "a.csv",
        "_resend.csv",
        ".b.csv",
        "_late/c.csv",
        "x/.y/_z/x 1%.csv",
        "_k=1/d.csv",
        "_k=1/_e.csv",
    ]
    for name in [*names, "_late/notes.txt"]:
        write_landing_text(landing, f"pairs/{name}", "a,b\n1,2\n")
    batch = landing.read("pairs", "csv", schema, DAY)
    assert batch.files == len(names)
    assert collect_tuples(batch.records, "file_path", "b") == sorted(
        (f"pairs/{name}", "2") for name in names
    )


def test_exports_pickup_in_year_zero(spark, tmp_path):
    extracts = write_extracts(
        tmp_path, raw_shipments=[make_shipment("S1", pickup_ts="0000-01-01 00:00:00")]
    )
    assert collect_tuples(landing_export(spark, extracts), "folder") == [
        ("shipments/0000/01/01",)
    ]


def test_custom_source_gets_schema_date_partitions_and_watermark_from_config(
    lake, landing
):
    next_day = DAY + timedelta(days=1)
    write_landing_text(
        landing, "ferries/2026/03/10/a.csv", "at,fare\n2026-03-10 07:00:00,12.5\n"
    )
    write_landing_text(
        landing,
        "ferries/2026/03/11/a.csv",
        "at,fare\n2026-03-11 09:00:00,7\n2036-03-11 09:00:00,1\n",
    )
    source = Source(
        "ferries", "ferries", "csv", control.INCREMENTAL, "sailed", "2026-03-09"
    )
    control.register(lake, source, "sailed string, fare double")
    assert list(catch_up(lake, landing, next_day, "ferries")) == [DAY, next_day]
    assert catch_up(lake, landing, next_day, "ferries") == {}
    assert collect_tuples(lake.bronze("ferries").read(), "fare") == [
        (1.0,),
        (7.0,),
        (12.5,),
    ]
    assert lake.bronze("ferries").partitions() == {str(DAY), str(next_day)}
    assert collect_tuples(lake.control.read(), "watermark_value") == [
        ("2026-03-11T09:00:00",)
    ]


@pytest.mark.parametrize("schema", [TWO_COLUMN_SCHEMA, None])
@pytest.mark.parametrize("folder", ["missing", "pairs"])
def test_read_raises_when_no_files_match_format(landing, folder, schema):
    write_landing_text(landing, "pairs/notes.txt", "a,b\n")
    with pytest.raises(NothingLanded):
        landing.read(folder, "csv", schema)


def test_copy_distinguishes_missing_day_from_empty_batch(lake, landing):
    populated_day, empty_day, missing_day = (
        DAY + timedelta(days=offset) for offset in range(3)
    )
    write_landing_shipments(
        landing, populated_day, make_shipment("S1", date(2025, 1, 1))
    )
    write_landing_shipments(landing, empty_day)
    copied_df = copy_days(
        lake,
        landing,
        control.DEFAULT_SOURCES[-1],
        [populated_day, empty_day, missing_day],
    )
    assert collect_tuples(copied_df, "load_date", "landed", "shipment_id") == [
        (populated_day, True, "S1"),
        (missing_day, False, None),
    ]


def test_values_round_trip_and_rerun_overwrites_only_affected_partitions(
    spark, tmp_path
):
    landing = Landing(spark, tmp_path, multiline=True)
    next_day = DAY + timedelta(days=1)
    texts = [
        " padded ",
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "line\nbreak",
        "cr\r\nlf",
        "\ufeffé",
        None,
    ]
    schema = "a string, b string, day date"
    initial_rows = [
        *[(text, text, DAY) for text in texts],
        ("old", "old", next_day),
        ("undated", "undated", None),
    ]
    assert landing.write_dated(
        create_df(spark, schema, initial_rows), "pairs", "day"
    ) == [str(DAY), str(next_day)]
    assert landing.write_dated(
        create_df(spark, schema, [("new", "new", next_day)]), "pairs", "day"
    ) == [str(next_day)]
    actual_rows = collect_tuples(
        landing.read("pairs", "csv", TWO_COLUMN_SCHEMA).records,
        "a",
        "b",
        "landing_date",
    )
    assert actual_rows == sort_nulls_first(
        [*initial_rows[: len(texts)], ("new", "new", next_day)]
    )


def test_json_source_is_onboarded_with_one_control_table_row(lake, landing):
    lines = [
        '{"toll_id": "T1", "amount_eur": 4, "gate": 9}',
        '{"toll_id": null}',
        "  ",
        "[{}, {}]",
        '{"toll_id": "T',
    ]
    write_landing_text(
        landing, "tolls/2026/03/10/tolls.json", "\n".join([*lines, lines[0]])
    )
    control.seed_control_table(lake)
    control.register(lake, Source("toll_charges", "tolls", "json", control.INCREMENTAL))
    ingest(lake, landing, LoadContext(DAY), "toll_charges")
    assert (
        collect_tuples(lake.bronze("toll_charges").read(), "toll_id", "amount_eur")
        == [(None, None)] * 3 + [("T1", 4)] * 2
    )
    assert (lake.root / "bronze").names() == ["toll_charges"]
    assert collect_tuples(
        lake.run_log.read(), "table_name", "rows_loaded", "status"
    ) == [("toll_charges", 5, "Succeeded")]


def test_corrupt_source_keeps_existing_table_and_does_not_block_other_sources(
    spark, lake, landing
):
    write_landing_text(landing, "depots/depots.csv", "depot_id,city\nD1,Ash\nD1,Ash\n")
    pq.write_table(
        pa.table({"trailer_id": ["R1"]}),
        write_landing_text(landing, "trailers/pool.parquet", ""),
    )
    control.register(lake, Source("trailer_pool", "trailers", "parquet", priority=1))
    control.register(
        lake, Source("dim_depots", "depots", notebook_name="conform_dimension")
    )
    ingest(lake, landing, LoadContext(DAY))
    assert collect_tuples(lake.silver("dim_depots").read()) == [("D1", "Ash", DAY)]

    write_landing_text(landing, "trailers/pool.parquet", "not a Parquet file")
    assert collect_tuples(
        build_copy_report(
            spark, LoadContext(DAY), ingest(lake, landing, LoadContext(DAY))
        )
    ) == [
        ("dim_depots", "overwrite", 1, 2, "Succeeded", "Failed"),
        ("trailer_pool", "overwrite", 0, None, "Failed", "Failed"),
    ]
    assert collect_tuples(lake.bronze("trailer_pool").read(), "trailer_id") == [("R1",)]
    assert collect_tuples(lake.failure_notices.read(), "subject") == [
        (f"dev: trailer_pool failed for load date {DAY}",)
    ]
