"""Parse bronze strings into typed values. Malformed input becomes null; it never raises or drops a row.

Spark's built-in casts are too lenient (``2d`` parses as a number, ``12:30`` as a time today), so each
parser validates the format first. Leading and trailing spaces are ignored. The checks on shipment
columns avoid regular expressions, which would cost more than the casts themselves.
"""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from haulhouse import schemas


def parse_int(text: Column) -> Column:
    """Parse an optional sign and digits as a 32-bit integer."""
    return text.try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a number with an optional sign and fraction. Strings ending in a letter, such as ``NaN``, become null."""
    number = F.when(F.substring(F.rtrim(text), -1, 1) <= "9", text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN, avoiding a second cast.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(r"\A *\d{4}-\d\d-\d\d *\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date, a space or ``T``, ``HH:mm:ss`` and an optional fraction as UTC, in any session time zone.

    Appending a zone suffix doubles the cost, so UTC sessions skip it. Spark resolves the branch at planning time.
    """
    trimmed = F.trim(text)
    utc_text = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(trimmed, F.lit("Z"))
    )
    well_formed = (F.instr(trimmed, "-") == len("yyyy-")) & (
        F.instr(trimmed, ":") == len("yyyy-MM-dd HH:")
    )
    return F.when(well_formed, F.try_to_timestamp(utc_text))


def parse_instant(text: Column) -> Column:
    """Parse a device timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return F.when(
        text.endswith("Z") & text.contains("T"),
        parse_timestamp(F.left(text, F.length(text) - 1)),
    )


def parse_moment(text: Column) -> Column:
    """Parse a timestamp, treating a date-only string as midnight UTC."""
    return F.coalesce(
        parse_timestamp(text),
        parse_timestamp(F.concat(F.trim(text), F.lit("T00:00:00"))),
    )


def coerce_timestamp(field: StructField) -> Column:
    """Return a timestamp column unchanged, or parse any other type with :func:`parse_moment`."""
    value = F.col(field.name)
    return (
        value if field.dataType == schemas.TIME else parse_moment(value.cast("string"))
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true``/``false``, ``1``/``0`` or ``yes``/``no`` as a boolean, ignoring case."""
    return text.try_cast("boolean")


_PARSERS = {
    schemas.INT: parse_int,
    schemas.DOUBLE: parse_double,
    schemas.DATE: parse_date,
    schemas.TIME: parse_timestamp,
    schemas.FLAG: parse_flag,
}


@cache
def conversions(schema: StructType) -> dict[str, Column]:
    """Map each non-string field in ``schema`` to an expression that parses the string column of the same name."""
    return {
        field.name: _PARSERS[field.dataType](F.col(field.name))
        for field in schema
        if field.dataType != schemas.TEXT
    }
