"""Date and time expressions for TIMESTAMP_NTZ columns, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.names import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
PERIODS = ("day", "week", "month", "quarter", "year")

# Maximum timestamp offset from the epoch in milliseconds (about 292,000 years in either direction).
MAX_MILLIS = (2**63 - 1) // 1000


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def timestamp(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would interpret the value in the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, clamped to the supported range."""
    clamped_millis = (
        F.when(millis > MAX_MILLIS, MAX_MILLIS)
        .when(millis < -MAX_MILLIS, -MAX_MILLIS)
        .otherwise(millis)
    )
    return timestamp(EPOCH) + F.lit(MILLISECOND) * clamped_millis


def to_date(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def in_date_range(ts: Column | str, start_date: date, end_date: date) -> Column:
    """Check that `ts` is between `start_date` and `end_date` inclusive, with a predicate that allows file skipping."""
    ts = as_column(ts)
    return (ts >= timestamp(start_of_day(start_date))) & (
        ts <= timestamp(datetime.combine(end_date, datetime.max.time()))
    )


def period_start(ts: Column | str, period: str) -> Column:
    """Truncate `ts` to the start date of its day, week, month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"{period!r} is none of {', '.join(PERIODS)}")
    return to_date(ts) if period == "day" else F.trunc(to_date(ts), period)


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before `ts`."""
    return period_start(ts, "week")


def month_start(ts: Column | str) -> Column:
    return period_start(ts, "month")


def day_key(ts: Column | str) -> Column:
    """Format `ts` as yyyyMMdd."""
    return F.date_format(to_date(ts), "yyyyMMdd")


def month_key(ts: Column | str) -> Column:
    """Format `ts` as yyyyMM."""
    return F.date_format(to_date(ts), "yyyyMM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function("div", as_column(end) - as_column(start), F.lit(MICROSECOND))


def epoch_micros(ts: Column | str) -> Column:
    return micros_between(timestamp(EPOCH), ts)


def intervals_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Count the whole intervals from `start` to `end`, rounding toward negative infinity."""
    elapsed_micros = micros_between(start, end)
    interval_micros = F.lit(interval // MICROSECOND)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, interval_micros), interval_micros
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return intervals_between(start, end, timedelta(seconds=1))


def time_bucket(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing `ts`."""
    return intervals_between(timestamp(EPOCH), ts, interval)
