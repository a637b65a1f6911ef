"""Strict casts from untrusted text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"

# Spark's casts also accept control characters and non-ASCII digits, so validate the text first.
_INTEGER = r"^\s*+[+-]?+\d++\s*+\z"
_PLAIN_DECIMAL = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)\s*+\z"
_SCIENTIFIC_DECIMAL = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)[eE][+-]?+\d++\s*+\z"


def safe_integer(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a bigint: ``07`` gives 7, ``7.0`` gives null."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint) END"
    )


def safe_decimal(text: str) -> Column:
    """Parse plain or scientific notation as ``AMOUNT_TYPE``, rounding ties away from zero."""
    # Rescaling a number like 1e-999999999 as a decimal would stall the task.
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({text} AS {AMOUNT_TYPE})
            WHEN {text} RLIKE r'{_SCIENTIFIC_DECIMAL}'
                THEN try_cast(if(try_cast({text} AS double) = 0, '0', {text}) AS {AMOUNT_TYPE})
        END""")


def safe_float(text: str) -> Column:
    """Parse plain or scientific notation as an unrounded double, never NaN or infinite."""
    double_sql = f"try_cast({text} AS double)"
    return F.expr(
        f"""CASE WHEN ({text} RLIKE r'{_PLAIN_DECIMAL}' OR {text} RLIKE r'{_SCIENTIFIC_DECIMAL}')
            AND abs({double_sql}) < double('Infinity') THEN {double_sql}
        END"""
    )


def safe_boolean(text: str) -> Column:
    """Return true for ``true`` (case-insensitive) and false for anything else, including null."""
    return F.expr(rf"coalesce({text} RLIKE r'^(?i)true\z', false)")
