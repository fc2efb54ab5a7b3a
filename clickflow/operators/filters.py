"""Row filters and projections of the batch layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import timefuncs, weblog


def lookback(df: DataFrame, as_of_ms: int, lookback_ms: int = timefuncs.LOOKBACK_MS) -> DataFrame:
    """Keep rows whose hour bucket started at most ``lookback_ms`` before
    ``as_of``; future buckets pass.

    The predicate compares the raw partition column with a literal, so on a
    partitioned archive it becomes a partition filter and prunes folders."""
    return df.where(F.col("timestamp_hour") >= F.lit(as_of_ms - lookback_ms))


def floor_to_hour(ts_ms: int) -> int:
    """Epoch milliseconds floored to the hour."""
    return ts_ms - ts_ms % weblog.HOUR_MS


def month_shifted(df: DataFrame, months: int = 1) -> DataFrame:
    """Replace the hour bucket by the UTC date ``months`` later (the daily,
    month-shifted grain); columns are otherwise kept."""
    shifted = timefuncs.shift_months(timefuncs.epoch_ms_to_utc_date(F.col("timestamp_hour")), months)
    return df.withColumn("timestamp_hour", shifted)


def above_threshold(df: DataFrame, column: str = "page_view_count", threshold: int = 2) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``."""
    return df.where(F.col(column) > F.lit(threshold))
