"""UTC date arithmetic and parsing of RFC 822 and ISO 8601 feed timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# English abbreviations as defined in RFC 822.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}:[0-5]\d:[0-5]\d"
_RFC_822 = rf"\A(?:{'|'.join(WEEKDAYS)}), \d\d (?:{'|'.join(MONTHS)}) (?!0000)\d{{4}} {_TIME_PATTERN} (?:GMT|[+-]{_HOUR_PATTERN}[0-5]\d)\z"
_ISO_8601 = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}(?:Z|[+-]{_HOUR_PATTERN}:[0-5]\d)\z"
)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_seconds`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * MICROS_PER_SECOND))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_feed_time(text: Column) -> Column:
    """The instant in ``Tue, 03 Mar 2026 10:15:00 +0530`` or ``2026-03-03T10:15:00+05:30``; otherwise null.

    The fields are read by position because Spark's date patterns raise on a weekday and on near misses.
    The weekday is not checked against the date, since feeds often get it wrong.
    """

    def parse_int(start: int, width: int = 2) -> Column:
        return F.substring(text, start, width).try_cast("int")

    def build_timestamp(
        year: Column, month: Column, day: Column, time_pos: int, zone_pos: int
    ) -> Column:
        time_parts = [parse_int(time_pos + delta) for delta in (0, 3, 6)]
        local_time = F.try_make_timestamp(year, month, day, *time_parts, F.lit("UTC"))
        sign = F.substring(text, zone_pos, 1)
        offset = parse_int(zone_pos + 1) * SECONDS_PER_HOUR + parse_int(-2) * 60
        signed_offset = (
            F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
        )
        return F.timestamp_seconds(F.unix_seconds(local_time) - signed_offset)

    rfc_month = F.find_in_set(F.substring(text, 9, 3), F.lit(",".join(MONTHS)))
    return F.when(
        text.rlike(_RFC_822),
        build_timestamp(parse_int(13, 4), rfc_month, parse_int(6), 18, 27),
    ).when(
        text.rlike(_ISO_8601),
        build_timestamp(parse_int(1, 4), parse_int(6), parse_int(9), 12, 20),
    )
