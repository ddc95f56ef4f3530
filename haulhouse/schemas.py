"""Explicit schemas for every table. The jobs do not rely on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
MONEY = DecimalType(14, 2)
SHARE = DecimalType(6, 3)
UNIT_COST = DecimalType(8, 3)


def columns(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``extra_fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns typed as strings, as they arrive in a CSV file."""
    return columns(**dict.fromkeys(schema.names, TEXT))


# Source record schemas, with their silver-layer types.
SHIPMENT = columns(
    shipment_id=TEXT,
    lane_id=TEXT,
    carrier_id=TEXT,
    service_type=TEXT,
    pickup_ts=TIME,
    delivery_ts=TIME,
    weight_kg=INT,
    linehaul_cost_eur=DOUBLE,
    fuel_surcharge_pct=DOUBLE,
    customer_revenue_eur=DOUBLE,
    on_time_flag=FLAG,
    status=TEXT,
)
CARRIER = columns(
    carrier_id=TEXT,
    carrier_name=TEXT,
    home_country=TEXT,
    fleet_size=INT,
    safety_rating=DOUBLE,
    contracted_rate_per_km_eur=DOUBLE,
)
LANE = columns(
    lane_id=TEXT,
    origin_city=TEXT,
    dest_city=TEXT,
    distance_km=INT,
    std_transit_hours=DOUBLE,
)
FUEL_PURCHASE = columns(
    purchase_id=TEXT,
    carrier_id=TEXT,
    purchase_date=DATE,
    litres=INT,
    price_per_litre_eur=DOUBLE,
    country=TEXT,
)
TOLL_CHARGE = columns(toll_id=TEXT, carrier_id=TEXT, passed_ts=TEXT, amount_eur=DOUBLE)

# Landing file schemas, keyed by the source's name in the control table.
LANDING_SCHEMAS = {
    "shipments": to_string_schema(SHIPMENT),
    "dim_carriers": to_string_schema(CARRIER),
    "dim_lanes": to_string_schema(LANE),
    "fuel_purchases": to_string_schema(FUEL_PURCHASE),
    "toll_charges": TOLL_CHARGE,
}
LANDING_METADATA = columns(landing_date=DATE)
PROVENANCE = columns(LANDING_METADATA, file_path=TEXT)

SILVER_SHIPMENT = columns(SHIPMENT, transit_hours=DOUBLE)
SHIPMENT_VERSION = columns(SILVER_SHIPMENT, LANDING_METADATA)
LOADED_SHIPMENT = columns(SILVER_SHIPMENT, run_id=TEXT)
QUARANTINED_SHIPMENT = columns(
    LOADED_SHIPMENT,
    quarantine_reason=TEXT,
    quarantined_at=TIME,
    load_date=DATE,
    load_id=TEXT,
)

FACT = columns(
    shipment_id=TEXT,
    date_key=INT,
    lane_id=TEXT,
    carrier_id=TEXT,
    service_type=TEXT,
    pickup_ts=TIME,
    delivery_ts=TIME,
    transit_hours=DOUBLE,
    weight_kg=INT,
    distance_km=INT,
    total_cost_eur=DOUBLE,
    customer_revenue_eur=DOUBLE,
    margin_eur=DOUBLE,
    cost_per_km_eur=DOUBLE,
    on_time_flag=FLAG,
)
# Denormalize standard transit hours and linehaul cost so that reports can read them without a join or a silver scan.
STORED_FACT = columns(FACT, std_transit_hours=DOUBLE, linehaul_cost_eur=DOUBLE)
CALENDAR = columns(
    date=DATE,
    date_key=INT,
    year=INT,
    month_num=INT,
    month=TEXT,
    quarter=TEXT,
    week_of_year=INT,
    day_name=TEXT,
    is_weekend=FLAG,
)
SCORECARD = columns(
    year_month=TEXT,
    carrier_id=TEXT,
    carrier_name=TEXT,
    shipments=LONG,
    total_km=LONG,
    total_cost_eur=MONEY,
    total_revenue_eur=MONEY,
    margin_eur=MONEY,
    margin_pct=SHARE,
    cost_per_km_eur=UNIT_COST,
    otd_pct=SHARE,
    snapshot_utc=TIME,
)

CITY = columns(city=TEXT, country=TEXT, lat=DOUBLE, lon=DOUBLE, is_port=FLAG)
USER_REGION = columns(upn=TEXT, origin_city=TEXT)

CONTROL = columns(
    table_name=TEXT,
    source_folder=TEXT,
    source_format=TEXT,
    load_type=TEXT,
    watermark_column=TEXT,
    watermark_value=TEXT,
    is_active=FLAG,
    priority=INT,
    notebook_name=TEXT,
)
SOURCE_COLUMNS = columns(table_name=TEXT, columns=TEXT)
RUN_LOG = columns(
    run_id=TEXT,
    job_name=TEXT,
    table_name=TEXT,
    load_date=DATE,
    rows_loaded=LONG,
    status=TEXT,
    started_utc=TIME,
    ended_utc=TIME,
    error_message=TEXT,
)
FAILURE_NOTICE = columns(
    run_id=TEXT,
    table_name=TEXT,
    load_date=DATE,
    subject=TEXT,
    detail=TEXT,
    raised_utc=TIME,
)
CHECK_RESULT = columns(check_name=TEXT, observed=LONG, passed=FLAG, gate_passed=FLAG)
RECORDED_CHECK = columns(
    CHECK_RESULT,
    load_id=TEXT,
    load_date=DATE,
    checked_utc=TIME,
    run_id=TEXT,
    rows_in_scope=LONG,
)
LINEAGE = columns(table_name=TEXT, partition=TEXT, fingerprint=TEXT)
COPY_REPORT = columns(
    table_name=TEXT,
    write_mode=TEXT,
    files_read=LONG,
    rows_loaded=LONG,
    status=TEXT,
    run_status=TEXT,
)
STAGE_REPORT = columns(stage=TEXT, status=TEXT, row_count=LONG, watermark_value=TEXT)
CATCH_UP_REPORT = columns(
    load_date=DATE,
    rows_inserted=LONG,
    rows_updated=LONG,
    rows_quarantined=LONG,
    silver_rows=LONG,
    watermark_value=TEXT,
)
INCREMENTAL_LOAD_REPORT = columns(
    load_date=DATE, rows_added=LONG, bronze_rows=LONG, watermark=TEXT
)

READING = columns(
    truck_id=TEXT,
    carrier_id=TEXT,
    shipment_id=TEXT,
    ts=TIME,
    lat=DOUBLE,
    lon=DOUBLE,
    speed_kph=DOUBLE,
    temp_c=DOUBLE,
    fuel_pct=DOUBLE,
    event_type=TEXT,
)
MESSAGE = columns(message_id=LONG, received_at=TIME, body=TEXT)
REJECTED_MESSAGE = columns(MESSAGE, reject_reason=TEXT)
PING = columns(columns(message_id=LONG), READING, received_at=TIME)
ALERT = columns(
    truck_id=TEXT,
    carrier_id=TEXT,
    shipment_id=TEXT,
    ts=TIME,
    alert_type=TEXT,
    detail=TEXT,
    severity=TEXT,
)
POSITION = columns(
    truck_id=TEXT,
    ts=TIME,
    lat=DOUBLE,
    lon=DOUBLE,
    speed_kph=DOUBLE,
    fuel_pct=DOUBLE,
    temp_c=DOUBLE,
)
ARRIVAL = columns(received_at=TIME)
NOTIFICATION = columns(
    truck_id=TEXT, shipment_id=TEXT, ts=TIME, detail=TEXT, notified_at=TIME
)
ALERT_COUNT = columns(carrier_id=TEXT, bin_start=TIME, alerts=LONG, batch_id=LONG)
ESCALATION = columns(carrier_id=TEXT, window_start=TIME, window_end=TIME, alerts=LONG)
