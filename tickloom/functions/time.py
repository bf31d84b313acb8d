"""UTC time arithmetic on epoch microseconds, independent of the session time zone and daylight saving time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Every time zone's UTC offset is a multiple of this step.
_ZONE_OFFSET_STEP = 15 * MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Accepted ISO timestamp formats. A plain cast would also accept "2025" or "10:00".
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_NAIVE_DATETIME_PATTERN = _DATETIME_PATTERN + r"\z"
_ZONED_DATETIME_PATTERN = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_WHOLE_SECONDS_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def micros(span: timedelta) -> int:
    """Convert ``span`` to microseconds."""
    return span // MICROSECOND


def to_interval_string(span: timedelta) -> str:
    """Format ``span`` as an interval string for Spark time windows and watermarks."""
    return f"{micros(span)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(as_utc(dt) - _EPOCH)))


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with a space or ``T`` separator and optional fractional seconds and offset (default UTC).

    Returns null for any other format and for invalid dates or times.
    """
    zoned = F.when(
        text.rlike(_NAIVE_DATETIME_PATTERN), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_ZONED_DATETIME_PATTERN), text)

    # Fast path: nearly all timestamps are naive with whole seconds, so they can skip the expensive time zone lookup.
    seconds = (text.try_cast("timestamp_ntz") - F.expr(_NTZ_EPOCH)).cast("long")
    return F.when(
        text.rlike(_WHOLE_SECONDS_PATTERN), F.timestamp_seconds(seconds)
    ).otherwise(zoned.try_cast("timestamp"))


def since_pushdown_filter(text: Column, since: datetime) -> Column:
    """Build a cheap prefilter for Parquet pushdown that keeps every timestamp string at or after ``since``.

    Naive ISO strings sort chronologically. Longer strings may have a UTC offset, which is always less than a day.
    """
    naive_since = as_utc(since).replace(tzinfo=None).isoformat(" ", "seconds")
    day_before = (as_utc(since) - DAY).date().isoformat()
    return (text >= day_before) & (
        (text >= naive_since) | (F.octet_length(text) > len(naive_since))
    )


def format_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr(_NTZ_EPOCH)
    ).cast("string")


def floor_micros(epoch_micros: Column, interval: timedelta) -> Column:
    """Round ``epoch_micros`` down to the start of its ``interval`` bucket, in epoch microseconds."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its ``interval`` bucket, aligned to UTC midnight."""
    return F.timestamp_micros(floor_micros(F.unix_micros(timestamp), interval))


def shift_time(timestamp: Column | str, span: timedelta) -> Column:
    """Add the exact duration ``span`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(span))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(DAY // HOUR)
    ).cast("int")


def nearest_zone_offset(diff_micros: Column) -> Column:
    """Round a clock difference to the nearest time zone offset, both in microseconds. Ties round up."""
    return floor_micros(diff_micros + micros(_ZONE_OFFSET_STEP / 2), _ZONE_OFFSET_STEP)
