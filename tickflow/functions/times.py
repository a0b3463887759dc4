"""Event-time parsing and calendar arithmetic on wall-clock timestamps.

Event times carry no zone. Everything here works on ``timestamp_ntz`` values
without consulting the session time zone, so results do not change with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, and an optional fraction of 1 to 6
# digits. No zone, no offset, no surrounding blanks, no line break at the end.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Text that would be a valid event time but for a zone suffix (Z or +hh:mm).
ZONED_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)



def parse_event_time(text: Column) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]`` to ``timestamp_ntz``.

    Null for any other form or for an impossible date or time; each row is
    parsed on its own, so one bad value never affects another. A shorter
    fraction is padded on the right (``.123`` is 123,000 microseconds).
    """
    cast = text.try_cast("timestamp_ntz")
    return F.when(text.rlike(EVENT_TIME_PATTERN) & (F.year(cast) >= 1), cast)


# An event time with a final Z, or an offset of hours and minutes.
OFFSET_TIME_PATTERN = r"^(.*?)(?:Z|([+-])([0-9]{2}):([0-9]{2}))\z"
MAX_OFFSET_MINUTES = 14 * 60


def utc_event_time(text: Column) -> Column:
    """As ``parse_event_time``, and the UTC wall time of text that would be an
    event time but for a final ``Z`` or an offset of up to 14:00 hours."""
    def part(n: int) -> Column:
        return F.regexp_extract(text, OFFSET_TIME_PATTERN, n)

    hours, minutes = (F.coalesce(part(n).try_cast("int"), F.lit(0)) for n in (3, 4))
    shift = F.when(part(2) == "-", -1).otherwise(1) * (hours * 60 + minutes)
    shifted = parse_event_time(part(1)) - F.make_dt_interval(F.lit(0), F.lit(0), shift)
    fits = (minutes < 60) & (F.abs(shift) <= MAX_OFFSET_MINUTES) & F.year(shifted).between(1, 9999)
    return F.coalesce(parse_event_time(text), F.when(text.rlike(OFFSET_TIME_PATTERN) & fits, shifted))


def has_zone(text: Column) -> Column:
    """True when the text is an event time with a zone or offset suffix."""
    return text.rlike(ZONED_TIME_PATTERN)


def _seconds(ts_ntz: Column) -> Column:
    """Seconds of the minute with the microsecond fraction (decimal)."""
    return F.date_part(F.lit("SECOND"), ts_ntz)


def utc_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a wall time read as UTC.

    Built from the time's fields with an explicit UTC zone; arithmetic that
    goes through the session zone would move wall times that fall in a
    daylight-saving gap of that zone.
    """
    instant = F.make_timestamp(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.minute(ts_ntz),
        _seconds(ts_ntz), F.lit("UTC"),
    )
    return F.unix_micros(instant)


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant (``timestamp``)."""
    return F.unix_micros(ts)


def hour_start(ts_ntz: Column) -> Column:
    """Start of the wall-clock hour holding the time."""
    return F.make_timestamp_ntz(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.lit(0), F.lit(0)
    )


def day_start(ts_ntz: Column) -> Column:
    """Midnight of the wall-clock day holding the time."""
    return F.make_timestamp_ntz(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.lit(0), F.lit(0), F.lit(0)
    )


def month_start(ts_ntz: Column) -> Column:
    """Midnight of the first day of the month holding the time."""
    return F.make_timestamp_ntz(
        F.year(ts_ntz), F.month(ts_ntz), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


# Grains of time partitioning: start of the period, its length, and the
# number of fields (year, month, day, hour) in its label.
GRAINS = {
    "hour": (hour_start, "INTERVAL 1 HOUR", 4),
    "day": (day_start, "INTERVAL 1 DAY", 3),
    "month": (month_start, "INTERVAL 1 MONTH", 2),
}


def period_start(ts_ntz: Column, grain: str) -> Column:
    """Start of the hour, day or month holding the time."""
    return GRAINS[grain][0](ts_ntz)


def period_end(start: Column, grain: str) -> Column:
    """End (exclusive) of a period that begins at ``start``."""
    return start + F.expr(GRAINS[grain][1])


def partition_label(table: str, start: Column, grain: str) -> Column:
    """Partition name ``<table>_YYYY_MM_DD_HH`` (or the day or month form),
    built from the time's fields with zero padding."""
    fields = [F.year(start), F.month(start), F.dayofmonth(start), F.hour(start)][: GRAINS[grain][2]]
    pattern = "_".join(["%04d"] + ["%02d"] * (len(fields) - 1))
    return F.concat(F.lit(f"{table}_"), F.format_string(pattern, *fields))


def iso_text(ts_ntz: Column) -> Column:
    """Wall time as ``YYYY-MM-DDTHH:MM:SS.ffffff``, keeping microseconds.

    Built from the time's fields, so no zone is consulted."""
    micros = (_seconds(ts_ntz) * 1_000_000).cast("long")
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.minute(ts_ntz),
        (micros / 1_000_000).cast("int"), (micros % 1_000_000).cast("int"),
    )
