"""Builders for synthetic bronze rows. Each returns a valid row whose fields tests can override."""

import csv
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from haulhouse import schemas
from haulhouse.sources.extracts import EXTRACT_SCHEMAS
from haulhouse.sources.landing import Landing, get_dated_folder

DAY = date(2026, 3, 10)
NOON = datetime(2026, 3, 10, 12)


def make_shipment(shipment_id: str | None, day: date = DAY, **changes) -> dict:
    """Build a shipment picked up and landed on ``day``, with a 90-minute transit, EUR 110 cost and EUR 150 revenue."""
    return {
        "shipment_id": shipment_id,
        "lane_id": "L1",
        "carrier_id": "C1",
        "service_type": "FTL",
        "pickup_ts": f"{day} 08:00:00",
        "delivery_ts": f"{day} 09:30:00",
        "weight_kg": "500",
        "linehaul_cost_eur": "100.00",
        "fuel_surcharge_pct": "0.100",
        "customer_revenue_eur": "150.00",
        "on_time_flag": "True",
        "status": "Delivered",
        "landing_date": day,
    } | changes


def carrier(carrier_id: str | None = "C1", **changes) -> dict:
    return {
        "carrier_id": carrier_id,
        "carrier_name": f"Haulier {carrier_id}",
        "home_country": "NL",
        "fleet_size": "12",
        "safety_rating": "4.1",
        "contracted_rate_per_km_eur": "0.50",
        "landing_date": DAY,
    } | changes


def lane(lane_id: str | None = "L1", **changes) -> dict:
    return {
        "lane_id": lane_id,
        "origin_city": "Ash",
        "dest_city": "Birch",
        "distance_km": "200",
        "std_transit_hours": "4.0",
        "landing_date": DAY,
    } | changes


def make_purchase(purchase_id: str | None = "F1", **changes) -> dict:
    return {
        "purchase_id": purchase_id,
        "carrier_id": "C1",
        "purchase_date": str(DAY),
        "litres": "300",
        "price_per_litre_eur": "1.750",
        "country": "NL",
    } | changes


def make_ping(truck_id: str | None = "T1", minute: float = 0, **changes) -> dict:
    """Build a normal telemetry reading timestamped ``minute`` minutes after noon."""
    event_time = NOON + timedelta(minutes=minute)
    return {
        "truck_id": truck_id,
        "carrier_id": "C1",
        "shipment_id": "S1",
        "ts": event_time,
        "lat": 52.0,
        "lon": 5.0,
        "speed_kph": 80.0,
        "temp_c": None,
        "fuel_pct": 50.0,
        "event_type": "ping",
        "received_at": event_time,
    } | changes


def message(message_id: int, payload: dict | str | None) -> dict:
    """Build a broker message whose body is either a ping serialized as JSON or the raw payload."""
    if isinstance(payload, dict):
        fields = {name: payload[name] for name in schemas.READING.names}
        payload = json.dumps(
            fields, default=lambda timestamp: f"{timestamp.isoformat()}Z"
        )
    return {"message_id": message_id, "received_at": NOON, "body": payload}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(EXTRACT_SCHEMAS[table_name])
    )


def bronze(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), EXTRACT_SCHEMAS[table_name]
    )


def write_extracts(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all extracts to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in EXTRACT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_text(landing: Landing, relative_path: str, text: str) -> Path:
    path = Path(landing.root.path, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def write_landing_csv(
    landing: Landing, relative_path: str, source: str, rows: Iterable[dict]
) -> None:
    with write_landing_text(landing, relative_path, "").open(
        "w", encoding="utf-8"
    ) as file:
        writer = csv.DictWriter(
            file,
            schemas.LANDING_SCHEMAS[source].names,
            extrasaction="ignore",
            lineterminator="\n",
        )
        writer.writeheader()
        writer.writerows(rows)


def write_landing_shipments(landing: Landing, day: date, *rows: dict) -> None:
    write_landing_csv(
        landing,
        f"{get_dated_folder('shipments', day)}/shipments.csv",
        "shipments",
        rows,
    )


def write_landing_master_data(landing: Landing) -> None:
    write_landing_csv(
        landing, "carriers/carriers.csv", "dim_carriers", [carrier("C1"), carrier("C2")]
    )
    write_landing_csv(
        landing,
        "lanes/lanes.csv",
        "dim_lanes",
        [lane("L1"), lane("L2", origin_city="Cedar")],
    )
    write_landing_csv(
        landing, "fuel/fuel.csv", "fuel_purchases", [make_purchase(), make_purchase()]
    )
