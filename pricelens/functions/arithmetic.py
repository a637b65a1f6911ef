"""Decimal arithmetic on amounts.

When a decimal result needs more than 38 digits, Spark reduces its scale: the difference of two
``decimal(38,9)`` values has scale 8 and their quotient scale 6. These helpers preserve all 9
decimal places, regardless of operand size.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.casts import AMOUNT_TYPE

ZERO_TOLERANCE = 1e-9
_SUM_LIMIT = Decimal(10**28)


def evaluate_exact(formula: Callable[..., Column], *amounts: Column) -> Column:
    """Evaluate sums, differences and small multiples of amounts. Fails at magnitudes >= 1e28."""
    integer_part, fractional_part = _evaluate_in_parts(formula, amounts)
    overflow_check = F.when(
        F.abs(integer_part) >= _SUM_LIMIT, F.raise_error("sum of amounts out of range")
    )
    return (
        overflow_check.otherwise(integer_part).cast("decimal(28,0)") + fractional_part
    ).cast(AMOUNT_TYPE)


def is_positive(formula: Callable[..., Column], *amounts: Column) -> Column:
    """Return whether a linear formula is positive, even if it would overflow ``AMOUNT_TYPE``."""
    integer_part, fractional_part = _evaluate_in_parts(formula, amounts)
    return integer_part > F.floor(-fractional_part)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the quotient rounded once to 9 decimal places, with ties away from zero.

    Returns null if the divisor is zero or the result overflows ``AMOUNT_TYPE``.
    """
    # decimal(29,9) / decimal(38,9) has exactly the type decimal(38,9).
    quotient = F.try_divide(
        dividend.try_cast("decimal(29,9)"), divisor.cast(AMOUNT_TYPE)
    )
    # A wider dividend yields scale 6, so compute 1000 times the quotient to retain 9 places.
    scaled_quotient = F.try_divide(
        dividend.cast(AMOUNT_TYPE), _divide_by_thousand(divisor, "decimal(38,12)")
    )
    return F.coalesce(
        quotient.try_cast(AMOUNT_TYPE),
        _divide_by_thousand(scaled_quotient, AMOUNT_TYPE),
    )


def per_dollar(amount_per_100g: Column, price_per_100g: Column) -> Column:
    """Return the nutrient amount per dollar, or null if the price is zero."""
    return ratio(amount_per_100g, price_per_100g)


def implied_unit_value(dollars: Column, grams: Column) -> Column:
    """Return the price per 100 g implied by purchase totals, to 4 decimal places."""
    return (F.round(ratio(dollars, grams), 6) * 100).try_cast(AMOUNT_TYPE)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return 100 * F.try_divide(value - base, base)


def percent_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute percentage error, or null if ``actual`` is zero."""
    return F.abs(percent_change(predicted, actual))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0.0 to remove floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _evaluate_in_parts(
    formula: Callable[..., Column], amounts: Sequence[Column]
) -> tuple[Column, Column]:
    """Evaluate a linear formula separately on the amounts' integer and fractional parts."""
    decimals = [amount.cast(AMOUNT_TYPE) for amount in amounts]
    fractional_parts = (
        F.pmod(amount, F.lit(1)).cast("decimal(10,9)") for amount in decimals
    )
    return formula(*map(F.floor, decimals)), formula(*fractional_parts)


def _divide_by_thousand(number: Column, data_type: str) -> Column:
    """Divide by 1000 by appending an exponent to the string form, since multiplying would round."""
    formatted = F.call_function("format_number", number, F.lit("0.#########"))
    return F.concat(formatted, F.lit("e-3")).try_cast(data_type)
