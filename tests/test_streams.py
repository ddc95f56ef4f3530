"""Tests for telematics rules and streaming restarts, batch retries and failures. Malformed messages are synthetic."""

import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.layers import telematics
from haulhouse.reports import fleet as dashboard
from haulhouse.sources.feeds import parse_kafka_records
from haulhouse.streaming import fleet
from haulhouse.streaming.runner import run_available_now
from haulhouse.streaming.shipments import build_shipment_writer
from tests.samples import DAY, NOON, bronze, carrier, message, make_ping, make_shipment
from tests.support import collect_dict, create_df, records, collect_tuples


def simulate_crash_before_commit(lake):
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(lake.root.path).glob("etl/streams/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def test_alert_rules(spark):
    cases = {
        "8.0": ({"temp_c": 8.0}, None),
        "8.1": ({"temp_c": 8.1}, ("reefer_temp_excursion", "temp=8.1C", "warning")),
        "10.0": (
            {"temp_c": 10.0, "event_type": "harsh_brake"},
            ("reefer_temp_excursion", "temp=10.0C", "warning"),
        ),
        "10.25": (
            {"temp_c": 10.25, "event_type": None},
            ("reefer_temp_excursion", "temp=10.25C", "critical"),
        ),
        "brake": (
            {"speed_kph": 30.5, "event_type": "harsh_brake"},
            ("harsh_brake", "speed=30.5kph", "warning"),
        ),
        "astray": (
            {"speed_kph": None, "event_type": "route_deviation"},
            ("route_deviation", "speed=kph", "warning"),
        ),
        "miscased": ({"event_type": "Harsh_Brake"}, None),
    }
    pings = bronze(
        spark,
        "raw_pings",
        [make_ping(name, **reading) for name, (reading, _) in cases.items()],
    )
    alerts = collect_tuples(
        telematics.alerts_from(pings), "truck_id", "alert_type", "detail", "severity"
    )
    assert alerts == sorted(
        (name, *alert) for name, (_, alert) in cases.items() if alert
    )


def test_parsing_nulls_only_invalid_fields_and_rejects_malformed_messages(spark):
    bodies = [
        ' {"lon": 5, "lat": "n/a", "ts": "2026-02-30T00:00:00Z", "Temp_C": 9, "truck_id": "T\\u00e9", "x": {"lat": 1}}',
        "{}",
        '{"truck_id": "T1", "lat": 5',
        "{'truck_id': 'T1'}",
        '[{"truck_id": "T1"}]',
        "null",
        " ",
        None,
    ]
    messages = bronze(
        spark,
        "ping_messages",
        [message(message_id, body) for message_id, body in enumerate(bodies)],
    )
    pings = records(telematics.parse_messages(messages).drop("received_at"))
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in pings
    ] == [
        {"message_id": 0, "truck_id": "Té", "lon": 5.0},
        {"message_id": 1},
    ]
    reasons = collect_dict(
        telematics.rejected_messages(messages), "message_id", "reject_reason"
    )
    assert (
        list(reasons.values())
        == ["broken_json"] * 2 + ["not_an_object"] * 2 + ["empty"] * 2
    )


def test_kafka_message_ids_are_unique_across_partitions(spark):
    rows = [(0, 7, NOON, b"{}"), (1, 7, NOON, b"\xff"), (1, 8, NOON, None)]
    messages = parse_kafka_records(
        create_df(
            spark, "partition int, offset long, timestamp timestamp, value binary", rows
        )
    )
    assert collect_tuples(messages, "message_id", "body") == [
        (7, "{}"),
        (2**48 + 7, "\ufffd"),
        (2**48 + 8, None),
    ]


def test_escalation_requires_six_alerts_within_ten_minutes(spark):
    def make_harsh_brakes(carrier_id, *minutes):
        return [
            make_ping(minute=minute, carrier_id=carrier_id, event_type="harsh_brake")
            for minute in minutes
        ]

    pings = bronze(
        spark,
        "raw_pings",
        make_harsh_brakes("five", 0, 1, 2, 3, 4, 10)
        + make_harsh_brakes(None, 0, 1, 2, 3, 4, 9.99),
    )
    minute_counts = telematics.count_alerts(telematics.alerts_from(pings), minutes=1)
    assert collect_tuples(telematics.detect_escalations(minute_counts)) == [
        (None, NOON, NOON + timedelta(minutes=10), 6)
    ]


def test_streaming_matches_batch_with_late_data_restarts_and_replays(
    spark, lake, deliver
):
    on_time_pings = [
        make_ping(minute=minute, temp_c=11.0, lat=float(minute))
        for minute in (-3, -2, -1, 300)
    ]
    late_pings = [make_ping(minute=minute, temp_c=9.0) for minute in (0, 1, 1)] + [
        make_ping(None, ts=None, temp_c=12.0)
    ]
    messages = [
        message(message_id, payload)
        for message_id, payload in enumerate([*on_time_pings, "{", *late_pings])
    ]
    for batch in (messages[:5], messages[5:]):
        stream = deliver("ping_messages", batch)
        fleet.run_telematics_available_now(lake, stream)
    simulate_crash_before_commit(lake)
    fleet.run_telematics_available_now(lake, stream)

    alerts = telematics.alerts_from(
        bronze(spark, "raw_pings", on_time_pings + late_pings)
    )
    escalations = collect_tuples(
        telematics.detect_escalations(telematics.count_alerts(alerts, minutes=1))
    )
    assert collect_tuples(lake.alerts.read()) == collect_tuples(alerts)
    assert collect_tuples(lake.alert_rate.read().drop("batch_id")) == collect_tuples(
        telematics.count_alerts(alerts)
    )
    assert collect_tuples(lake.escalations.read()) == escalations != []
    assert collect_tuples(lake.rejects.read(), "message_id") == [(4,)]
    assert collect_tuples(
        fleet.truck_summary(lake), "truck_id", "pings", "alerts", "notifications", "lat"
    ) == [
        (None, 1, 1, 1, 52.0),
        ("T1", 7, 7, 4, 300.0),
    ]
    assert collect_tuples(dashboard.active_excursions(spark, lake.root.path)) == [
        ("C1", 7, 11.0, 1)
    ]


def test_alerting_failure_does_not_block_pings_or_positions(lake, deliver, monkeypatch):
    def failing_alerts_from(pings):
        return pings.to(schemas.ALERT).withColumn(
            "detail", F.raise_error("broken rule").cast("string")
        )

    stream = deliver("ping_messages", [message(1, make_ping(temp_c=11.0))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="broken rule"
    ):
        patch.setattr(telematics, "alerts_from", failing_alerts_from)
        fleet.run_telematics_available_now(lake, stream)
    assert [
        table.read().count() for table in (lake.pings, lake.positions, lake.alerts)
    ] == [1, 1, 0]
    fleet.run_telematics_available_now(lake, stream)
    assert [
        table.read().count() for table in (lake.pings, lake.alerts, lake.notifications)
    ] == [1, 1, 1]


def test_running_streams_notify_within_a_minute(lake, deliver):
    queries = fleet.start_telematics(
        lake, deliver("ping_messages", []), every="1 second"
    )
    try:
        deliver("ping_messages", [message(1, make_ping(temp_c=11.0))])
        sent_at = time.monotonic()
        for query in queries:
            query.processAllAvailable()
        assert collect_tuples(lake.notifications.read(), "truck_id", "detail") == [
            ("T1", "temp=11.0C")
        ]
        assert time.monotonic() - sent_at < 60
    finally:
        for query in queries:
            query.stop()


def test_live_shipments_keep_latest_valid_version_regardless_of_arrival_order(
    spark, lake, deliver
):
    carriers = bronze(spark, "raw_carriers", [carrier()])
    later_date = DAY + timedelta(days=40)
    first_batch = [
        make_shipment("corrected", later_date, weight_kg="2"),
        make_shipment("spoiled"),
        make_shipment("moved"),
        make_shipment(None),
    ]
    second_batch = [
        make_shipment("corrected"),
        make_shipment("spoiled", later_date, weight_kg="0"),
        make_shipment("moved", later_date),
    ]
    for batch in (first_batch, [*second_batch, make_shipment(None)]):
        stream = deliver("raw_shipments", batch)
        run_available_now(build_shipment_writer(lake, stream, carriers))
    simulate_crash_before_commit(lake)
    run_available_now(build_shipment_writer(lake, stream, carriers))

    assert collect_tuples(
        lake.live_shipments.read(), "shipment_id", "weight_kg", "landing_date"
    ) == [
        (None, 500, DAY),
        ("corrected", 2, later_date),
        ("moved", 500, later_date),
        ("spoiled", 500, DAY),
    ]
    assert collect_tuples(
        lake.quarantine.read(), "shipment_id", "quarantine_reason"
    ) == [("spoiled", "invalid_weight")]
