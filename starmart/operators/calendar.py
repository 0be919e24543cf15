"""The calendar dimension: one row per day with its integer key and fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)

# A calendar is broadcast to joins only up to this many days (about 2,700 years).
BROADCAST_DAYS = 1_000_000


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def build_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive; a reversed range gives no rows.

    Columns: date_key, full_date, year, quarter, month, week (ISO week),
    day_of_week (Monday = 1), day_name, month_name, is_weekend.
    """
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(max(days, 0))
        .select(day.alias("full_date"))
        .select(
            dates.date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.weekofyear("full_date").alias("week"),
            dates.day_of_week(F.col("full_date")).alias("day_of_week"),
            dates.day_name(F.col("full_date")).alias("day_name"),
            dates.month_name(F.col("full_date")).alias("month_name"),
            dates.is_weekend(F.col("full_date")).alias("is_weekend"),
        )
    )


def calendar_days(start=DEFAULT_START, end=DEFAULT_END) -> int:
    """Number of days in a calendar range (0 when reversed)."""
    return max((_as_date(end) - _as_date(start)).days + 1, 0)


def in_calendar(key, start=DEFAULT_START, end=DEFAULT_END):
    """Whether a yyyyMMdd key names a day from ``start`` to ``end``."""
    day = dates.key_to_date(key)
    return day.isNotNull() & day.between(F.lit(_as_date(start)), F.lit(_as_date(end)))
