"""Synthetic extracts with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates and nulls are common, and a third of the rows
share one hot key. Malformed numbers, timestamps and messages are intentional.
"""

import random
from datetime import date, datetime, timedelta

from tests.samples import NOON, message

CARRIERS = [
    "CAR001",
    "car001",
    "Ç2",
    "ｚ",
    "\U0001f69a",
    "",
    *[f"C{i}" for i in range(12)],
]
LANES = ["", "l1", *[f"L{i}" for i in range(14)]]
CITIES = ["Brakkemond", "BRAKKEMOND", "Kessemeer", "Öresk", "Ash", "Birch"]
DAYS = [
    *[date(2025, month, day) for month, day in ((1, 1), (3, 14), (6, 30), (12, 31))],
    *[
        date(2026, month, day)
        for month, day in ((1, 15), (3, 14), (3, 31), (4, 1), (6, 26), (6, 28), (6, 30))
    ],
]
UNPARSEABLE_VALUES = [None, "", "  ", "n/a", "12,5"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every extract, keyed by extract name."""
    rng = random.Random(seed)

    def sample_rows(num_rows: int, **column_values: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 10)

    pings = sample_rows(
        600,
        truck_id=["T1", "T1", "T2", "t2", "", None],
        carrier_id=["CAR001", "CAR001", "C1", "stranger", None],
        shipment_id=["hot", "S1", "S2", "S3", "stranger", None],
        ts=[
            *[NOON + timedelta(seconds=150 * step) for step in range(-30, 6)],
            datetime(1969, 12, 31, 23, 58),
            None,
        ],
        lat=[52.0, -0.5, None],
        lon=[5.0, 5.5, None],
        speed_kph=[0.0, 30.5, 88.25, None],
        temp_c=[-18.0, 8.0, 8.1, 9.0, 10.0, 10.25, None],
        fuel_pct=[50.0, None],
        event_type=["ping", "harsh_brake", "HARSH_BRAKE", "route_deviation", None],
        received_at=[NOON, NOON - timedelta(hours=1)],
    )
    payloads = [
        *pings[:200],
        None,
        "",
        "  ",
        "{}",
        "[]",
        "7",
        '"text"',
        '{"truck_id": "T1", "lat": ',
        '{"lat": "north"}',
    ]
    return {
        "raw_shipments": _generate_shipments(rng, sample_rows),
        "raw_carriers": sample_rows(
            70,
            carrier_id=[*CARRIERS, "CAR001", None],
            carrier_name=["Twin", "Twin", ' "Quoted", Ltd ', "Żubr", None],
            home_country=["NL", "DE", "nl", None],
            fleet_size=["5", " 5 ", "2147483648", *UNPARSEABLE_VALUES],
            safety_rating=["4.0", "4.00", "2.5", *UNPARSEABLE_VALUES],
            contracted_rate_per_km_eur=["1.1", "0.5", "0.07", "n/a"],
            landing_date=DAYS[:2],
        ),
        "raw_lanes": sample_rows(
            60,
            lane_id=[*LANES, None],
            origin_city=[*CITIES, None],
            dest_city=[*CITIES, None],
            distance_km=["200", "100", "16", "400", "0", "-8", "2147483647", "n/a"],
            std_transit_hours=["4.2", "0.1", "-7", "4.2", "n/a"],
            landing_date=DAYS[:2],
        ),
        "raw_fuel": sample_rows(
            120,
            purchase_id=["F1", "F2", "F3", None],
            carrier_id=[*CARRIERS[:4], "stranger", None],
            purchase_date=[
                "2026-03-14",
                " 2026-03-14 ",
                "2025-12-31",
                "2026-02-30",
                "14/03/2026",
                None,
            ],
            litres=["300", "-300", "0", "7", "n/a"],
            price_per_litre_eur=["1.1", "1.759", "n/a"],
            country=["NL", None],
        ),
        "raw_pings": pings,
        "ping_messages": [message(i, payload) for i, payload in enumerate(payloads)],
        "cities": [
            {"city": city, "country": "NL", "lat": lat, "lon": lon, "is_port": lat > 51}
            for city, lat, lon in zip(
                CITIES, (52.0, 52.1, -52.0, 90.0), (5.0, 5.1, -175.0, 0.0)
            )
        ],
        "user_regions": sample_rows(
            16,
            upn=[
                "manager001@freight.example",
                "Manager001@Freight.example",
                " other",
                "ÉVA",
                None,
            ],
            origin_city=[*CITIES, "Nowhere", None],
        ),
        "ingestion_control": sample_rows(
            12,
            table_name=["shipments", "Shipments", "dim_lanes"],
            source_folder=["shipments"],
            source_format=["csv"],
            load_type=["incremental", "full"],
            watermark_column=["pickup_ts", None],
            watermark_value=["2026-03-14", "2026-03-14T00:00:00", "soon", None],
            is_active=[True, True, False],
            priority=[5, 5, 50],
            notebook_name=["copy_only"],
        ),
        "run_log": sample_rows(
            30,
            run_id=[*"abcdefghijklmno", None],
            job_name=["ingest"],
            table_name=["shipments", None],
            load_date=[*DAYS[:2], None],
            rows_loaded=[0, 2**31 - 1, None],
            status=["Succeeded"] * 6 + ["Failed", "DQFailed", "failed", None],
            started_utc=[NOON, None],
            ended_utc=[NOON, None],
            error_message=[None],
        ),
    }


def _generate_shipments(rng: random.Random, sample_rows) -> list[dict]:
    rows = sample_rows(
        2_000,
        shipment_id=["hot"] * 500 + [None] * 30 + [f"S{i}" for i in range(1_000)],
        lane_id=[*LANES, "stranger", None],
        carrier_id=[*CARRIERS, *["CAR001"] * 8, "stranger", None],
        service_type=[
            "FTL",
            "FTL",
            " ftl ",
            'a, "b" \\ c',
            "two\nlines",
            "cr\r\nlf",
            "ends\\",
            '\\"',
            "#é",
            "",
            None,
        ],
        weight_kg=["500", " 500", "+7", "2147483647"] * 5
        + ["0", "-1", *UNPARSEABLE_VALUES],
        linehaul_cost_eur=["100.00", "110", "1.005", "0.35", "14.00", "-2.675", "0"] * 3
        + UNPARSEABLE_VALUES,
        fuel_surcharge_pct=["0.100", "0", "0.5", " 0.125 ", "-1"] * 4
        + UNPARSEABLE_VALUES,
        customer_revenue_eur=["150.00", "-150.00", "0.1", "0.2", "110.005", "0"] * 12
        + ["5000000000000"]
        + UNPARSEABLE_VALUES,
        on_time_flag=["True", "FALSE", " true ", "1", "0", "maybe", None],
        status=["Delivered"] * 12 + ["delivered", "Delivered ", "Cancelled", None],
    )
    for row in rows:
        day = rng.choice(
            [
                *DAYS * 6,
                date(2016, 2, 29),
                date(2027, 6, 30),
                date(2027, 7, 1),
                date(1969, 12, 31),
            ]
        )
        pickup = datetime.fromisoformat(
            f"{day} {rng.choice(['00:00:00', '08:00:00', '23:59:59.999999'])}"
        )
        delivery = pickup + timedelta(
            seconds=rng.choice([-60, 0, 5_400.5, 21_600, 21_960, 36_720, 36_721])
        )
        row["pickup_ts"] = rng.choice(
            [str(pickup), f" {pickup.isoformat()} "] * 12 + ["31/02/2026 08:00", None]
        )
        row["delivery_ts"] = rng.choice([str(delivery)] * 12 + ["2026-02-30 08:00:00"])
        row["landing_date"] = min(
            max(day + timedelta(days=rng.choice([0, 0, 0, 1, 40])), DAYS[0]), DAYS[-1]
        )
    return rows
