"""Calendar month helpers. A month is always keyed by its first day."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Series periods that are calendar months; M13 is the annual average.
MONTHLY_PERIODS = tuple(f"M{month:02d}" for month in range(1, 13))

_SECONDS_PER_DAY = 86_400


def is_monthly_period(period: str) -> Column:
    """Return true for exactly ``M01`` to ``M12`` and false for anything else, including null."""
    return F.expr(f"{period} IS NOT NULL AND {period} IN {MONTHLY_PERIODS}")


def period_month(period: str) -> Column:
    """Extract the month number from a monthly period code."""
    return F.expr(f"try_cast(substring({period}, 2) AS bigint)")


def month_key(year: str, month: str) -> Column:
    """First day of a month, or null when a part is missing. An impossible month fails the job."""
    return F.expr(f"""CASE
            WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12
                THEN make_date(int({year}), int({month}), 1)
            WHEN {year} IS NOT NULL AND {month} IS NOT NULL
                THEN raise_error(concat('impossible month: year ', {year}, ', month ', {month}))
        END""")


def next_month(date_col: Column) -> Column:
    """Return the first day of the month after ``date_col``."""
    return F.add_months(F.trunc(date_col, "month"), 1)


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by exactly 1."""
    return F.year(date_col).cast("long") * 12 + F.month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` back to the first day of that month."""
    return F.make_date(
        F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)
    )


def consecutive_month_group(*partition_cols: str) -> Column:
    """Return a group id shared by consecutive ``month_date`` values within a partition."""
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_num = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("month_date")
    )
    return month_index(F.col("month_date")) - row_num


def month_label(date_col: Column) -> Column:
    """Format a date as a month label, such as ``Jan 2018``."""
    return F.date_format(date_col, "MMM yyyy")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
