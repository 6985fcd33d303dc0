"""Expressions for date ids (``yyyymmdd``) and calendar attributes that avoid a dimension join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from taktline.functions.columns import as_column
from taktline.functions.exact import integer_divide
from taktline.settings import CalendarSettings

MONTH = ("year", "month", "month_name")
MONTH_ID = "month_id"

_DATE_ATTRIBUTES = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "week": F.weekofyear,
    "day_of_week": lambda day: F.date_format(day, "EEEE"),
    "is_weekend": lambda day: (F.weekday(day) >= 5).cast("int"),
}


def date_attributes(day: Column | str, *names: str) -> dict[str, Column]:
    """Return the named calendar attributes of a date (default: all). ``week`` is the ISO week."""
    return {name: _DATE_ATTRIBUTES[name](day) for name in names or _DATE_ATTRIBUTES}


def to_date_id(day: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def to_month_id(date_id: Column | str) -> Column:
    """Convert a date id to ``yyyymm``, or 0 if the month is invalid or outside 1900-2199."""
    month_id = integer_divide(date_id, 100).cast("int")
    is_valid_month = month_id.between(190_001, 219_912) & (month_id % 100).between(
        1, 12
    )
    return F.when(is_valid_month, month_id).otherwise(0)


def to_calendar_date(date_id: Column | str, calendar: CalendarSettings) -> Column:
    """Convert a date id to a date, or null if it is invalid or outside the calendar range."""
    date_id = as_column(date_id)
    year = integer_divide(date_id, 10_000).cast("int")
    month = integer_divide(date_id % 10_000, 100).cast("int")
    day_of_month = date_id % 100
    # Unlike make_date, this arithmetic cannot fail: an invalid day rolls over into another month.
    month_start = F.add_months(F.lit(date(2000, 1, 1)), (year - 2000) * 12 + month - 1)
    day = F.date_add(month_start, day_of_month - 1)
    min_id, max_id = (
        int(bound.strftime("%Y%m%d"))
        for bound in (calendar.first_day, calendar.last_day)
    )
    is_valid_date = month.between(1, 12) & (F.dayofmonth(day) == day_of_month)
    return F.when(date_id.between(min_id, max_id) & is_valid_date, day)


def explode_calendar_dates(calendar: CalendarSettings) -> Column:
    """Return a generator expression that produces one row per calendar date."""
    return F.explode(F.sequence(F.lit(calendar.first_day), F.lit(calendar.last_day)))
