"""Date and TIMESTAMP_NTZ helpers. Results are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match

# Datetime format token -> (regex, default when omitted), ordered from year to second.
_FORMAT_TOKENS = {
    "yyyy": ("(?!0000)[0-9]{4}", 1970),
    "MM": ("[0-9]{2}", 1),
    "dd": ("[0-9]{2}", 1),
    "HH": ("[0-9]{2}", 0),
    "mm": ("[0-5][0-9]", 0),
    "ss": ("[0-5][0-9]", 0),
}

# Epochs (day 0) of the 1900 and 1904 spreadsheet date systems.
_SERIAL_EPOCH_1900 = datetime(1899, 12, 30)
_SERIAL_EPOCH_1904 = datetime(1904, 1, 1)

_SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column, time_format: str) -> Column:
    """Parse a valid date or time that exactly matches ``time_format``; otherwise return null.

    The format may contain ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, plus a literal
    ``T`` and non-letter separators.
    """
    token_pattern = "|".join(_FORMAT_TOKENS)
    if re.search("[A-SU-Za-z]", re.sub(token_pattern, "", time_format)):
        raise ValueError(
            f"time layout {time_format!r} may only use {', '.join(_FORMAT_TOKENS)}"
        )
    pattern = re.sub(
        token_pattern, lambda match: _FORMAT_TOKENS[match[0]][0], re.escape(time_format)
    )
    components = [
        (
            F.substring(text, time_format.index(token) + 1, len(token)).try_cast("int")
            if token in time_format
            else F.lit(default)
        )
        for token, (_, default) in _FORMAT_TOKENS.items()
    ]
    return F.when(is_full_match(text, pattern), F.try_make_timestamp_ntz(*components))


def from_day_serial(days: Column, date1904: Column) -> Column:
    """Convert a spreadsheet serial date to a whole-second timestamp; null outside years 1-9999."""
    offset_1904, min_seconds, max_seconds = (
        int((bound - _SERIAL_EPOCH_1900).total_seconds())
        for bound in (
            _SERIAL_EPOCH_1904,
            datetime.min,
            datetime.max.replace(microsecond=0),
        )
    )
    seconds = F.rint(days * _SECONDS_PER_DAY) + F.when(date1904, offset_1904).otherwise(
        0
    )
    valid_seconds = F.when(seconds.between(min_seconds, max_seconds), seconds).cast(
        "bigint"
    )
    return timestamp_ntz_literal(_SERIAL_EPOCH_1900) + valid_seconds.cast(
        "interval second"
    )


def service_seconds(text: Column) -> Column:
    """Convert a GTFS time (``H:MM:SS`` or ``HH:MM:SS``) to seconds since 00:00:00.

    Hours may exceed 23 for trips that run into the next day. Invalid values become null.
    """
    digits = F.replace(text, F.lit(":"), F.lit("")).try_cast("int")
    seconds = (
        F.floor(digits / 10_000) * 3600
        + F.floor(digits % 10_000 / 100) * 60
        + digits % 100
    )
    return F.when(
        is_full_match(text, "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"), seconds
    ).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. ``timestampdiff`` would apply daylight saving."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
