"""Parsing and alerting rules for truck pings, shared by streaming and batch jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.parsing import parse_double, parse_instant
from haulhouse.functions.times import MINUTE, floor_timestamp

# Warning and critical thresholds (exclusive) for cargo temperature excursions, in Celsius.
WARM_ABOVE_C, CRITICAL_ABOVE_C = 8.0, 10.0

# Alert types: a temperature excursion, and the two driving events, named as trucks report them.
EXCURSION = "reefer_temp_excursion"
HARSH_BRAKE = "harsh_brake"
ROUTE_DEVIATION = "route_deviation"

# Alert rates use five-minute bins; more than five alerts in ten minutes trigger an escalation.
RATE_BIN_MINUTES = 5
ESCALATION_MINUTES, ESCALATE_ABOVE = 10, 5

_CORRUPT_RECORD_COL = "_malformed"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_FIELD_PARSERS = {
    schemas.TEXT: lambda text: text,
    schemas.DOUBLE: parse_double,
    schemas.TIME: parse_instant,
}


def _parse_json_bodies(messages: DataFrame) -> tuple[DataFrame, Column]:
    """Return the messages with a ``fields`` struct of strings, and a condition that the body is a valid JSON object.

    Parsing every field as a string keeps a malformed sensor value from affecting other fields. The
    single-element explode blocks predicate pushdown, which would make Spark parse each body again.
    """
    schema = schemas.columns(
        schemas.to_string_schema(schemas.READING), **{_CORRUPT_RECORD_COL: schemas.TEXT}
    )
    parsed = messages.withColumn(
        "fields", F.explode(F.array(F.from_json("body", schema, _STRICT_JSON_OPTIONS)))
    )
    return parsed, F.coalesce(F.col("body").rlike(r"\A\s*\{"), F.lit(False)) & F.isnull(
        f"fields.{_CORRUPT_RECORD_COL}"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message that is a valid JSON object into a typed ping. Missing or unparseable fields are null."""
    parsed, is_json_object = _parse_json_bodies(messages)
    fields = [
        _FIELD_PARSERS[field.dataType](F.col(f"fields.{field.name}")).alias(field.name)
        for field in schemas.READING
    ]
    return parsed.filter(is_json_object).select("message_id", *fields, "received_at")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`parse_messages` drops, each with a ``reject_reason``."""
    parsed, is_json_object = _parse_json_bodies(messages)
    body = F.col("body")
    reason = (
        F.when(body.rlike(r"\A\s*\{"), "broken_json")
        .when(body.rlike(r"\S"), "not_an_object")
        .otherwise("empty")
    )
    return parsed.filter(~is_json_object).select(
        *schemas.MESSAGE.names, reason.alias("reject_reason")
    )


def is_temperature_excursion() -> Column:
    """Return a condition that is true when a ping's cargo temperature exceeds the warning threshold."""
    return F.col("temp_c") > WARM_ABOVE_C


def severity(temperature: str) -> Column:
    """Return ``critical`` above the critical threshold and ``warning`` otherwise, including for a null temperature."""
    return F.when(F.col(temperature) > CRITICAL_ABOVE_C, "critical").otherwise(
        "warning"
    )


def alerts_from(pings: DataFrame) -> DataFrame:
    """Return one alert per ping with a temperature excursion or a driving event. Excursions take precedence."""

    def build_alert(
        alert_type: Column, label: str, reading_col: str, unit: str
    ) -> Column:
        detail = F.concat_ws(
            "", F.lit(f"{label}="), F.col(reading_col).cast("string"), F.lit(unit)
        )
        return F.struct(
            alert_type.alias("alert_type"),
            detail.alias("detail"),
            severity("temp_c").alias("severity"),
        )

    event_type = F.col("event_type")
    excursion_alert = F.when(
        is_temperature_excursion(), build_alert(F.lit(EXCURSION), "temp", "temp_c", "C")
    )
    with_alert = pings.withColumn(
        "alert",
        excursion_alert.otherwise(build_alert(event_type, "speed", "speed_kph", "kph")),
    )
    alerts = with_alert.filter(
        is_temperature_excursion() | event_type.isin(HARSH_BRAKE, ROUTE_DEVIATION)
    )
    return alerts.select("truck_id", "carrier_id", "shipment_id", "ts", "alert.*")


def extract_alert_temperature() -> Column:
    """Extract the temperature from an excursion alert's ``detail``."""
    return F.rtrim(F.substring_index("detail", "=", -1), F.lit("C")).try_cast("double")


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Build one dispatcher notification per critical alert, without suppression or deduplication."""
    critical_alerts = alerts.filter(F.col("severity") == "critical")
    return critical_alerts.withColumn("notified_at", F.current_timestamp()).select(
        *schemas.NOTIFICATION.names
    )


def count_alerts(alerts: DataFrame, minutes: int = RATE_BIN_MINUTES) -> DataFrame:
    """Count alerts per carrier and time bin, aligned to the UTC hour. Alerts with a null ``ts`` are excluded."""
    bin_start = floor_timestamp("ts", minutes * MINUTE).alias("bin_start")
    return (
        alerts.filter(F.isnotnull("ts"))
        .groupBy("carrier_id", bin_start)
        .agg(F.count("*").alias("alerts"))
    )


def detect_escalations(minute_counts: DataFrame) -> DataFrame:
    """Return the sliding windows (one-minute slide) in which a carrier exceeds the escalation threshold.

    The input is pre-aggregated by minute, so only the counts, not individual alerts, are replicated into ten windows.
    """
    window = F.window("bin_start", f"{ESCALATION_MINUTES} minutes", "1 minute")
    return (
        minute_counts.groupBy("carrier_id", window)
        .agg(F.sum("alerts").alias("alerts"))
        .filter(F.col("alerts") > ESCALATE_ABOVE)
        .selectExpr(
            "carrier_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "alerts",
        )
    )
