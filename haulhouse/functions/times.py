"""UTC date and time helpers. They use epoch arithmetic, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400


def floor_timestamp(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its time bucket of width ``seconds``."""
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(DAY)) / HOUR).cast("int")


def format_utc_date(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp's UTC date using ``pattern``."""
    return F.date_format(utc_date(ts), pattern)


def format_iso_seconds(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return _format_iso("SECOND", F.unix_seconds(ts))


def format_iso_fractional(ts: Column | str) -> Column:
    """Like :func:`format_iso_seconds`, but include fractional seconds if present."""
    return _format_iso("MICROSECOND", F.unix_micros(ts))


def _format_iso(unit: str, epoch_offset: Column) -> Column:
    ts_ntz = F.timestamp_add(
        unit, epoch_offset, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.translate(ts_ntz.cast("string"), " ", "T")


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def date_key(day: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


def within_days(ts_col: str, start: date, end: date) -> Column:
    """Build a range predicate for the UTC days ``start`` to ``end`` inclusive, suitable for Parquet pushdown."""
    return (F.col(ts_col) >= utc_midnight(start)) & (
        F.col(ts_col) < utc_midnight(end + timedelta(days=1))
    )


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, truncating both to whole seconds first."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / HOUR
