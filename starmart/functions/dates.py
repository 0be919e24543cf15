"""Date expressions: sale-date parsing, integer date keys and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-date forms, each matching the whole text:
# ISO date, ISO date with a time of day (the time is dropped), US month/day/year
# with one- or two-digit month and day, and compact yyyyMMdd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
COMPACT_DATE = r"^[0-9]{8}$"


def parse_sale_date(text: Column) -> Column:
    """The date a sale-date text names, or NULL when it is not a valid date.

    Each form is guarded by a whole-text pattern and then parsed with a
    ``try_`` function, so an impossible day (2024-02-30) gives NULL instead
    of an error under ANSI mode.
    """
    return (
        F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(ISO_DATE_TIME),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(COMPACT_DATE), F.try_to_date(text, "yyyyMMdd"))
    )


def date_key(day: Column) -> Column:
    """Integer key yyyyMMdd of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def key_year(key: Column) -> Column:
    """Year of a yyyyMMdd key, by arithmetic (keys outside any calendar included)."""
    return F.floor(key / 10000).cast("int")


def key_month(key: Column) -> Column:
    """Month of a yyyyMMdd key, by arithmetic."""
    return F.pmod(F.floor(key / 100), F.lit(100)).cast("int")


def key_to_date(key: Column) -> Column:
    """The date a yyyyMMdd key names, NULL when it names no day."""
    return F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")


def day_of_week(day: Column) -> Column:
    """Day of the week, Monday = 1 to Sunday = 7."""
    return (F.weekday(day) + 1).cast("int")


def day_name(day: Column) -> Column:
    """Full English day name."""
    return F.date_format(day, "EEEE")


def month_name(day: Column) -> Column:
    """Full English month name."""
    return F.date_format(day, "MMMM")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(day) >= 5


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.to_date(wall)


def utc_year_month(ts: Column) -> tuple[Column, Column]:
    """UTC year and month of a timestamp."""
    day = utc_date(ts)
    return F.year(day).cast("int"), F.month(day).cast("int")
