"""Scalar expressions with the store's rounding, naming and calendar rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money in reports: sums of decimal(10,2) amounts, two places.
MONEY = "decimal(20,2)"


def to_money(c: Column) -> Column:
    return c.cast(MONEY)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def round_half_up(c: Column, places: int, as_type: str = MONEY) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, places).cast(as_type)


def exact_mean(total: Column, count: Column, places: int, as_type: str = MONEY) -> Column:
    """``total / count`` in decimal arithmetic, rounded half away from zero.

    Dividing decimals keeps at least 14 fractional digits here, far more than
    the distance between a rational mean and a rounding boundary, so the
    result equals rounding the exact quotient. Null when count is 0 or null.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), places).cast(as_type)


def percent(part: Column, whole: Column, places: int = 2, as_type: str = MONEY) -> Column:
    """100 * part / whole rounded half away from zero; null for a zero whole."""
    # decimal(20,2) operands leave 14 fractional digits in the quotient.
    return F.round(F.try_divide(part.cast(MONEY) * 100, whole.cast(MONEY)), places).cast(as_type)


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def months_before(ts: Column, months: int) -> Column:
    """Go back calendar months, clamping to the month end and keeping the time."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, computed on the wall-clock value
    so that the session time zone plays no part."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def _micro_of_day(ts: Column) -> Column:
    return (F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock values, no time zone)."""
    return (F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 86_400_000_000
            + _micro_of_day(end) - _micro_of_day(start))
