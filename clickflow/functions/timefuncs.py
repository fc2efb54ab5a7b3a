"""Time expressions: bucket age, epoch conversion and the monthly shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_MS = 6 * 3_600_000


def bucket_age_seconds(timestamp_hour: Column, as_of_ms: int) -> Column:
    """Seconds from a bucket start to ``as_of`` (negative for future buckets)."""
    return F.call_function("div", F.lit(as_of_ms) - timestamp_hour, F.lit(1000))


def clamped_timestamp(ts_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; times outside the years 1 to 9999 become the nearest one inside."""
    return F.timestamp_millis(F.greatest(F.least(ts_ms, F.lit(253402300799999)), F.lit(-62135596800000)))


def epoch_ms_to_utc_date(ts_ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session zone; null beyond the range of dates."""
    day_ms = F.lit(86_400_000)
    days = F.call_function("div", F.try_subtract(ts_ms, F.pmod(ts_ms, day_ms)), day_ms)
    return F.date_from_unix_date(days.try_cast("int"))


def epoch_ms_to_text(ts_ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text in the session zone
    (whole seconds, like ``from_unixtime``)."""
    return F.from_unixtime(F.call_function("div", ts_ms, F.lit(1000)))


def shift_months(date: Column, months: int = 1) -> Column:
    """Calendar months added to a date; a day past the target month's end
    becomes that month's last day."""
    return F.add_months(date, months)


def as_of_ms(as_of) -> int:
    """A datetime, ISO text (UTC) or epoch milliseconds to epoch milliseconds."""
    import datetime as dt

    if isinstance(as_of, (int, float)):
        return int(as_of)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(round(as_of.timestamp() * 1000))
