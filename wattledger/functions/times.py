"""Timestamp, date and local time helpers. All results are independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, to_column, case_when
from wattledger.settings import LOCAL_TIME_ZONE

MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Class periods in local time, numbered from 1. Both bounds are inclusive.
CLASS_PERIODS = (
    ("08:10", "09:00"),
    ("09:10", "10:00"),
    ("10:10", "11:00"),
    ("11:10", "12:00"),
    ("13:25", "14:15"),
    ("14:20", "15:10"),
    ("15:20", "16:10"),
    ("16:15", "17:05"),
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)"


def to_instant(value: str | datetime) -> datetime:
    """Convert a job parameter to a UTC datetime. Values without an offset are assumed to be UTC."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value)
        except ValueError:
            raise ValueError(
                f"{value!r} is no ISO 8601 time like 2025-03-01T00:00:00Z"
            ) from None
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def instant_of_micros(micros: int) -> datetime:
    """Convert epoch microseconds, which Spark collects without time zone conversion, to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (timestamp - EPOCH) // MICROSECOND


def floor_instant(value: str | datetime, step_minutes: int = 1) -> datetime:
    """Convert a job parameter to a UTC datetime, rounded down to the start of its time step."""
    timestamp = to_instant(value)
    return timestamp - (timestamp - EPOCH) % timedelta(minutes=step_minutes)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval ``[start, end)``. Either side may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "TimeRange":
        return cls(to_instant(start), to_instant(end))

    @classmethod
    def lookback(cls, now: str | datetime, minutes: int) -> "TimeRange":
        """Return the lookback window ``(now - minutes, now]``."""
        end = to_instant(now) + MICROSECOND
        return cls(end - timedelta(minutes=minutes), end)

    @classmethod
    def trailing(cls, now: str | datetime, days: int) -> "TimeRange":
        """Return the range starting ``days`` before ``now``, with no upper bound to allow for clock skew."""
        return cls(to_instant(now) - timedelta(days=days))

    def contains(self, timestamp: ColumnOrName) -> Column:
        in_range = to_column(timestamp).isNotNull()
        if self.start:
            in_range &= to_column(timestamp) >= F.lit(self.start)
        if self.end:
            in_range &= to_column(timestamp) < F.lit(self.end)
        return in_range


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a full ISO 8601 timestamp with ``Z`` or an offset; null for any other input."""
    return F.when(
        to_column(text).rlike(rf"^{_INSTANT_PATTERN}\z"),
        to_column(text).try_cast("timestamp"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format; null for any other input."""
    return F.when(
        to_column(text).rlike(rf"^{_DATE_PATTERN}\z"), to_column(text).try_cast("date")
    )


def step_number(timestamp: ColumnOrName, step_minutes: int | Column = 1) -> Column:
    """Return the index of the time step containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / (60 * step_minutes))


def ceil_step_number(timestamp: ColumnOrName, step_minutes: int = 1) -> Column:
    """Return the index of the first time step that starts at or after a timestamp."""
    return (
        step_number(F.timestamp_micros(F.unix_micros(timestamp) - 1), step_minutes) + 1
    )


def step_start(step_index: ColumnOrName, step_minutes: int | Column = 1) -> Column:
    """Return the start timestamp of the time step with the given index."""
    return F.timestamp_seconds(to_column(step_index) * (60 * step_minutes))


def floor_to_step(timestamp: ColumnOrName, step_minutes: int = 1) -> Column:
    """Round a timestamp down to the start of its time step."""
    return step_start(step_number(timestamp, step_minutes), step_minutes)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp in UTC."""
    return F.date_from_unix_date(step_number(timestamp, MINUTES_PER_DAY).cast("int"))


def local_date(timestamp: ColumnOrName, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def format_iso_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as agents do, e.g. ``2025-03-01T08:00:00.123Z``, truncated to milliseconds."""
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(
        F.translate(_format_utc(timestamp), " ", "T"), F.lit("."), millis, F.lit("Z")
    )


def format_local_time(text: ColumnOrName, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Format a timestamp string as local ``YYYY-MM-DD HH:MM:SS``; unchanged if unparseable, null if empty."""
    local_time = _format_utc(F.from_utc_timestamp(parse_instant(text), time_zone))
    return F.coalesce(local_time, F.nullif(to_column(text), F.lit("")))


def class_period(timestamp: ColumnOrName, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Return the class period number for a timestamp, ignoring the day of the week; 0 outside class."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    time_of_day = F.pmod(local_micros, F.lit(timedelta(days=1) // MICROSECOND))
    rules = [
        (time_of_day.between(_micros_of_day(start), _micros_of_day(end)), period_number)
        for period_number, (start, end) in enumerate(CLASS_PERIODS, start=1)
    ]
    return case_when(rules, otherwise=0)


def explode_calendar_periods(date: ColumnOrName) -> Column:
    """Explode a date into three rows: its day, its week (starting Monday) and its month.

    The output columns are ``period_type``, ``period_start`` and ``period_end`` (exclusive).
    """
    day = to_column(date)
    week = F.trunc(date, "week")
    month = F.trunc(date, "month")
    periods = [
        F.struct(
            F.lit(period_type).alias("period_type"),
            start.alias("period_start"),
            end.alias("period_end"),
        )
        for period_type, start, end in (
            ("daily", day, F.date_add(day, 1)),
            ("weekly", week, F.date_add(week, 7)),
            ("monthly", month, F.add_months(month, 1)),
        )
    ]
    return F.inline(F.array(*periods))


def _format_utc(timestamp: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def _micros_of_day(text: str) -> int:
    time_of_day = time.fromisoformat(text)
    return timedelta(hours=time_of_day.hour, minutes=time_of_day.minute) // MICROSECOND
