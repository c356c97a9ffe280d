"""Date rules of the bank data.

Dates in the raw export are six-digit ``YYMMDD`` text of the 1900s, and birth numbers
carry the holder's gender in the month (women have 50 added). Ages are completed
years computed on ``yyyymmdd`` integers, so a 29 February birthday completes on
1 March in common years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month offset that marks a woman's birth number.
FEMALE_MONTH_OFFSET = 50


def yymmdd_to_date(text: Column) -> Column:
    """First six characters as ``YYMMDD`` of a 19xx date; NULL when not a valid date."""
    six = F.substring(F.trim(text), 1, 6)
    return F.when(
        six.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("19"), six), "yyyyMMdd")
    )


def birth_number_parts(birth_number: Column) -> tuple[Column, Column]:
    """``(birth_date, gender)`` decoded from a ``YYMMDD`` birth number."""
    bn = F.trim(birth_number)
    valid = bn.rlike("^[0-9]{6}")
    yy = F.substring(bn, 1, 2)
    mm = F.substring(bn, 3, 2).cast("int")
    dd = F.substring(bn, 5, 2)
    female = mm > FEMALE_MONTH_OFFSET
    month = F.when(female, mm - FEMALE_MONTH_OFFSET).otherwise(mm)
    text = F.concat(F.lit("19"), yy, F.lpad(month.cast("string"), 2, "0"), dd)
    birth_date = F.when(valid, F.try_to_date(text, "yyyyMMdd"))
    gender = F.when(valid, F.when(female, F.lit("F")).otherwise(F.lit("M")))
    return birth_date, gender


def yyyymmdd(date: Column) -> Column:
    """A date as the integer ``yyyymmdd``."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end`` (birthday rule on ``yyyymmdd``)."""
    return F.floor((yyyymmdd(end) - yyyymmdd(start)) / F.lit(10000)).cast("int")


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def month_index(date: Column) -> Column:
    """``year * 12 + month``, the x axis of monthly trends."""
    return F.year(date) * 12 + F.month(date)
