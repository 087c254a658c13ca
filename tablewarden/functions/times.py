"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Minimum and maximum epoch seconds for years 1 through 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Epoch values above this threshold are interpreted as milliseconds.
_EPOCH_MILLIS_THRESHOLD = 10**12

# Groups: year, month, day, hour, minute, second, fraction, offset sign, hours and minutes.
_ISO_8601 = (
    r"\A(?!0000)(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    if isinstance(value, datetime):
        value = as_utc(value)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch(epoch: Column) -> Column:
    """Convert decimal epoch seconds or milliseconds to a timestamp, or null if out of range."""
    micros = F.when(epoch > _EPOCH_MILLIS_THRESHOLD, epoch * 1000).otherwise(
        epoch * 1_000_000
    )
    min_micros, max_micros = (seconds * 1_000_000 for seconds in _EPOCH_RANGE)
    timestamp = F.timestamp_add(
        "MICROSECOND", F.bround(micros).cast("bigint"), F.expr(_EPOCH)
    )
    return F.when(micros.between(min_micros, max_micros), timestamp)


def from_iso_8601(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, returning null if it is invalid.

    A plain cast is too permissive (it accepts "2025", "12:30" and zone names) and would interpret
    strings without an offset in the session time zone.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract(text, _ISO_8601, group)

    def extract_padded(group: int) -> Column:
        return F.lpad(extract_group(group), 2, "0")

    local_time = F.format_string(
        "%s-%s-%s %s:%s:%s.%s",
        extract_group(1),
        *map(extract_padded, range(2, 7)),
        F.rpad(extract_group(7), 6, "0"),
    ).try_cast("timestamp_ntz")
    sign = F.when(extract_group(8) == "-", -1).otherwise(1)
    offset = sign * (
        extract_padded(9).cast("int") * 60 + extract_padded(10).cast("int")
    )
    return F.when(text.rlike(_ISO_8601), local_time - F.make_dt_interval(mins=offset))
