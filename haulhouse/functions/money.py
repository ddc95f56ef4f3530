"""Exact arithmetic on decimal amounts that are stored as doubles.

Floating-point sums depend on row order, and a half cent can round either way depending on its
binary representation. Neither is acceptable for financial reporting. Decimals are exact but about
15x slower, so these functions use them only for totals and the few rows where doubles are too imprecise.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double has up to 17 significant digits. These types preserve all of them for amounts >= 0.01 and rates >= 1e-6.
_AMOUNT_SCALE = 18
_AMOUNT_TYPE = f"decimal(34,{_AMOUNT_SCALE})"
_RATE_TYPE = "decimal(29,24)"

# In an amount computed with doubles, digits below a millionth of a cent are floating-point noise.
_SUM_SCALE = 8
_INTEGRAL_TYPE = "decimal(22,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_decimal_amount(amount: Column | str) -> Column:
    """Cast an amount back to its original decimal value."""
    return _to_column(amount).try_cast(_AMOUNT_TYPE)


def to_decimal_rate(rate: Column | str) -> Column:
    """Cast a surcharge rate back to its original decimal value."""
    return _to_column(rate).try_cast(_RATE_TYPE)


def apply_surcharge(amount: Column | str, rate: Column | str) -> Column:
    """Return ``amount * (1 + rate)`` as a decimal, rounded once to cents (half away from zero); null at or above 10^14.

    Spark would reduce the scale of such a wide product to six, so the amount is scaled to an integer first.
    """
    scale_factor = Decimal(10**_AMOUNT_SCALE)
    scaled = F.try_multiply(
        F.try_multiply(to_decimal_amount(amount), F.lit(scale_factor)),
        1 + to_decimal_rate(rate),
    )
    return F.round(scaled, 2 - _AMOUNT_SCALE) * F.lit(1 / scale_factor)


def whole_cents(amount: Column | str) -> Column:
    """Convert an amount to the nearest whole number of cents.

    Together with :func:`remainder_microcents`, this splits an amount into two integers. Doubles sum
    integers exactly up to 2^53 (90 trillion currency units); above that, only the last digits are lost.
    """
    return F.rint(_to_column(amount) * 100)


def remainder_microcents(amount: Column | str) -> Column:
    """Return the remainder after :func:`whole_cents`, in millionths of a cent."""
    return F.rint((_to_column(amount) - whole_cents(amount) / 100) * 10**_SUM_SCALE)


def cents_to_decimal(cents: Column, microcents: Column) -> Column:
    """Combine sums of :func:`whole_cents` and :func:`remainder_microcents` into a decimal amount."""
    return cents.try_cast(_INTEGRAL_TYPE) * F.expr("0.01") + microcents.try_cast(
        _INTEGRAL_TYPE
    ) * F.expr("0.00000001")


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts to a decimal with eight places, independent of row order."""
    return cents_to_decimal(
        F.sum(whole_cents(amount)), F.sum(remainder_microcents(amount))
    )


def full_precision_sum(amount: Column | str) -> Column:
    """Like :func:`exact_sum`, but preserve the full input precision, for totals that will be rounded to cents.

    The extra digits are summed as a third integer. Only amounts with fractional cents need decimals to compute it.
    """
    scale_factor = 10**_AMOUNT_SCALE
    cents = whole_cents(amount)
    residual = to_decimal_amount(amount) - to_decimal_amount(
        cents_to_decimal(cents, remainder_microcents(amount))
    )
    scaled_residual = F.when(
        cents / 100 != _to_column(amount),
        F.rint(residual.cast("double") * float(scale_factor)),
    )
    return exact_sum(amount).try_cast("decimal(27,8)") + to_decimal_amount(
        zero_if_null(F.sum(scaled_residual)) / float(scale_factor)
    )


def exact_sum_sql(amount: str) -> str:
    """Return :func:`exact_sum` as a SQL expression, for use in view definitions."""
    cents = f"rint({amount} * 100)"
    microcents = f"rint(({amount} - {cents} / 100) * {10**_SUM_SCALE})"
    return f"try_cast(sum({cents}) AS {_INTEGRAL_TYPE}) * 0.01 + try_cast(sum({microcents}) AS {_INTEGRAL_TYPE}) * 0.00000001"


def round_half_away(estimate: Column, exact_value: Column, scale: int) -> Column:
    """Round ``exact_value`` to ``scale`` decimal places, half away from zero, and return a double.

    ``estimate`` is the same value computed with doubles. It is accurate enough unless it is very large or
    close to a rounding tie, so the slow decimal expression runs for only a few rows per thousand.
    """
    scaled = estimate * 10**scale
    rounded = F.rint(scaled)
    needs_decimal = (F.abs(scaled - rounded) > 0.499) | (F.abs(scaled) > 1e11)
    exact_result = F.when(needs_decimal, F.round(exact_value, scale).cast("double"))
    return F.coalesce(exact_result, rounded / 10**scale + 0.0)


def rounded_ratio(numerator: Column, divisor: Column, scale: int) -> Column:
    """Divide exact numbers and return a decimal rounded to ``scale`` places, half away from zero.

    Returns null if the divisor is 0 or the quotient's magnitude reaches 10^14. Integer division yields
    one extra unrounded digit, which avoids the double rounding that decimal division would cause.
    """
    scaled_quotient = F.call_function(
        "div", numerator.try_cast("decimal(32,8)") * 10 ** (scale + 1), divisor
    )
    in_range = F.abs(ratio(numerator, divisor)) < 1e14
    return F.when(
        in_range, F.round(scaled_quotient * F.lit(Decimal(1).scaleb(-scale - 1)), scale)
    )


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null if either operand is null or the divisor is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(divisor).cast("double")
    )


def comparable_ratio(numerator: Column, divisor: Column) -> Column:
    """Like :func:`ratio` for exact amounts, but equal fractions (0.1/0.3, 0.7/2.1) give the same double."""
    return ratio(numerator * 10**_SUM_SCALE, divisor * 10**_SUM_SCALE)


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(_to_column(value), F.lit(0))


def relative_change(current: Column | str, prior: Column | str) -> Column:
    """Return ``(current - prior) / prior``. A null ``current`` is treated as 0; a null ``prior`` returns null."""
    return ratio(zero_if_null(current) - _to_column(prior), prior)
