"""Column expressions with the business rules of the analyses.

Money is stored as whole cents; every amount shown is cents / 100 as an exact
decimal.  Ratios are computed in decimal arithmetic with generous scale and
rounded half away from zero only as the last step, so results do not depend
on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order status of a completed sale; compared exactly (case and blanks matter).
DELIVERED = "delivered"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(cents) -> Column:
    """Whole cents as an exact DECIMAL(12,2) currency amount."""
    return (_col(cents).cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def money(cents, precision: int = 18) -> Column:
    """A sum of whole cents as an exact DECIMAL(precision, 2) amount."""
    return (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def money_per(cents, den) -> Column:
    """cents / den in currency units, rounded half away from zero, DECIMAL(18,2)."""
    return dec2(divide(_col(cents).cast("decimal(20,0)"), to_dec(den) * F.lit(100)))


def to_dec(c) -> Column:
    """Counts and other integers as decimals, for exact division."""
    return _col(c).cast("decimal(20,0)")


def divide(num, den) -> Column:
    """num / den in decimal arithmetic; null when den is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den)  # one projection, so that a sort below a limit stays a top-n per task


def dec2(c, precision: int = 18) -> Column:
    """Round half away from zero to 2 places and type as DECIMAL(precision, 2)."""
    return F.round(_col(c), 2).cast(f"decimal({precision},2)")


def pct(num, den) -> Column:
    """100 * num / den rounded to 2 places as DECIMAL(10,2); null if den is 0."""
    return dec2(divide(to_dec(num) * F.lit(100), den), 10)


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def calendar_days(start, end) -> Column:
    """Calendar-day boundaries crossed from start to end (time of day ignored)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_index(d) -> Column:
    """Months since year 0 of a date, so that differences count calendar months."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def readable_category(english, original) -> Column:
    """English category name if translated, else the original, else 'Unknown'."""
    return F.coalesce(_col(english), _col(original), F.lit("Unknown"))
