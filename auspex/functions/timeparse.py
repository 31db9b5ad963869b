"""Parsing landed timestamp text into local wall-clock time.

Feeds send the venue's local time as text, usually with the venue's UTC offset on that
date. Analysis is done on the written local calendar, so the offset is reported but never
applied: ``2024-03-08 00:00:00-05:00`` is midnight of 8 March, whatever the instant.

Accepted text, after trimming white space: ``YYYY-MM-DD``, optionally followed by a space
or ``T`` and ``HH:MM:SS``, optionally followed by ``+hh:mm`` or ``-hh:mm``. The date and
time must exist on the calendar (no 30 February, no hour 24, no second 60).

One regular-expression test validates the layout; the fields are then cut out by position,
which keeps parsing a cheap, code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time after a space or T, optional signed hh:mm offset.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?(?:[+-]\d{2}:\d{2})?$"

REASON_EMPTY = "empty"
REASON_FORMAT = "bad_format"
REASON_CALENDAR = "bad_calendar"


# The white-space characters trimmed from landed text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A character-set trim rather than a regular expression: parsing repeats it in several
    places of one expression, and it must stay small enough for generated code."""
    return F.trim(text, F.lit(WHITE_SPACE))


def _field(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _local_timestamp_of_trimmed(text: Column) -> Column:
    has_time = F.length(text) >= 19
    hour = F.when(has_time, _field(text, 12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, _field(text, 15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, _field(text, 18, 2)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(
        _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2), hour, minute, second
    )
    return F.when(text.rlike(WALLCLOCK_PATTERN) & (second < 60), made)


def local_timestamp(ts_text: Column) -> Column:
    """Local wall-clock ``timestamp_ntz`` of a landed text; NULL when the text is unreadable."""
    return _local_timestamp_of_trimmed(trim_space(ts_text))


def offset_minutes(ts_text: Column) -> Column:
    """Written UTC offset in minutes (negative west of UTC); NULL when absent or unreadable."""
    text = trim_space(ts_text)
    has_offset = F.length(text).isin(16, 25)
    tail = F.substring(text, -6, 6)
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (_field(tail, 2, 2) * 60 + _field(tail, 5, 2))
    valid = _local_timestamp_of_trimmed(text).isNotNull()
    return F.when(valid & has_offset, minutes).cast("int")


def unreadable_reason(ts_text: Column) -> Column:
    """Why a landed text is not a valid local time; NULL when it is valid."""
    text = trim_space(ts_text)
    return (
        F.when(text == "", F.lit(REASON_EMPTY))
        .when(~text.rlike(WALLCLOCK_PATTERN), F.lit(REASON_FORMAT))
        .when(_local_timestamp_of_trimmed(text).isNull(), F.lit(REASON_CALENDAR))
    )
