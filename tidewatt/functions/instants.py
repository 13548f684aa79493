"""Instants and local calendar expressions.

Every expression here gives the same answer whatever the session time zone
is: instants are parsed from their own offset (text without one means UTC),
and local dates and hours are taken through ``timestamp_ntz`` values that
carry no session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_instant(text: Column | str) -> Column:
    """ISO-8601 text as a timestamp, null when it does not parse; zone-less text is UTC.

    Whether the text names an offset ('Z', '+13:00', '-05:00') is decided from
    the part after the date with plain character tests, which stay cheap
    inside generated code.
    """
    text = _col(text)
    after_date = F.substring(text, 11, 64)
    zoned = (
        after_date.contains("Z") | after_date.contains("z") | after_date.contains("+") | after_date.contains("-")
    )
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def require_parsed(text: Column | str, parsed: Column | str, label: str = "instant") -> Column:
    """``parsed``, failing the job where non-null ``text`` did not parse."""
    text, parsed = _col(text), _col(parsed)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {label}: "), text)),
    ).otherwise(parsed)


def parse_instant(text: Column | str, label: str = "instant") -> Column:
    """Parse ISO-8601 text to a timestamp; zone-less text is read as UTC.

    Null text gives null. Text that is not an instant fails the job rather
    than silently becoming null.
    """
    return require_parsed(text, try_parse_instant(text), label)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """The wall-clock reading of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``, daylight saving aware."""
    # Unlike convert_timezone, this looks the zone up once. Its result, read in UTC, is the local wall clock.
    local_seconds = F.unix_seconds(F.from_utc_timestamp(_col(ts), F.lit(zone)))
    return F.date_from_unix_date(F.floor(local_seconds / F.lit(86_400)).cast("int"))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Hour of day (0-23) of an instant in ``zone``."""
    return F.hour(local_wall_clock(ts, zone))


def half_hours_in_local_day(day: Column | str, zone: str) -> Column:
    """Number of half-hours in a local calendar day: 48, or 46/50 on DST days."""
    day = _col(day)
    start = F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
    end = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.date_add(day, 1).cast("timestamp_ntz"))
    return (F.timestamp_diff("MINUTE", start, end) / F.lit(30)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down; null if either is null."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("long")
