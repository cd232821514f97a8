"""Parse weekly opening hours from schedules such as 'L-S 9-21 | D 10:00-14:30'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    instr,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gondola.functions.binding import let
from gondola.functions.text import strip

# Spanish one-letter day codes, Monday to Sunday.
DAY_CODES = "LMXJVSD"

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = len(DAY_CODES) * _MINUTES_PER_DAY
_TIME_PATTERN = r"((?:[01]?[0-9]|2[0-3])(?::[0-5][0-9])?|24(?::00)?)"
_SEGMENT_PATTERN = (
    rf"^[{DAY_CODES}](?:-[{DAY_CODES}])? {_TIME_PATTERN}-{_TIME_PATTERN}\z"
)


def split_segments(schedule: Column | str) -> Column:
    """Split a schedule on '|' into stripped, non-blank segments."""
    stripped = transform(
        split(coalesce(schedule, lit("")), r"\|"), lambda piece: strip(piece)
    )
    return array_remove(stripped, "")


def is_understood(piece: Column) -> Column:
    """Check whether a segment is valid: a day or day range, one space, and a time range."""
    return piece.rlike(_SEGMENT_PATTERN)


def _minute_of_day(time: Column) -> Column:
    parts = split(time, ":").cast("array<int>")
    return parts[0] * 60 + coalesce(get(parts, 1), lit(0))


def _parse_intervals(piece: Column) -> Column:
    """Parse a valid segment into ``(start, end)`` minute-of-week intervals, some of which may be empty."""
    days = substring_index(piece, " ", 1)
    first_day, last_day = (
        instr(lit(DAY_CODES), side(days, lit(1))) - 1 for side in (left, right)
    )
    times = array(
        *(
            _minute_of_day(regexp_extract(piece, _SEGMENT_PATTERN, group))
            for group in (1, 2)
        )
    )

    def build_day_intervals(day: Column, opens_at: Column, closes_at: Column) -> Column:
        midnight = day % len(DAY_CODES) * _MINUTES_PER_DAY
        start = midnight + opens_at
        end = (
            midnight
            + closes_at
            + when(closes_at > opens_at, 0).otherwise(_MINUTES_PER_DAY)
        )
        # Intervals that extend past the end of Sunday wrap around to Monday morning.
        return array(
            *(
                struct(
                    greatest(start - shift, lit(0)).alias("start"),
                    least(end - shift, lit(_MINUTES_PER_WEEK)).alias("end"),
                )
                for shift in (0, _MINUTES_PER_WEEK)
            )
        )

    day_range = sequence(
        first_day, first_day + pmod(last_day - first_day, lit(len(DAY_CODES)))
    )
    return let(
        times,
        lambda time: flatten(
            transform(day_range, lambda day: build_day_intervals(day, time[0], time[1]))
        ),
    )


def parse_open_intervals(valid_segments: Column) -> Column:
    """Parse an array of valid segments into sorted, non-empty ``(start, end)`` minute-of-week intervals."""
    return sort_array(
        F.filter(
            flatten(transform(valid_segments, _parse_intervals)),
            lambda x: x["start"] < x["end"],
        )
    )


def weekly_minutes(intervals: Column) -> Column:
    """Return the total minutes covered by sorted intervals, counting overlaps once."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = greatest(acc["reach"], interval["end"])
        minutes = acc["minutes"] + max_end - greatest(acc["reach"], interval["start"])
        return struct(minutes.alias("minutes"), max_end.alias("reach"))

    return aggregate(
        intervals,
        struct(lit(0).alias("minutes"), lit(0).alias("reach")),
        merge_interval,
    )["minutes"]


def opens_on_sunday(intervals: Column) -> Column:
    """Check whether any opening interval overlaps Sunday."""
    return exists(
        intervals,
        lambda interval: interval["end"] > _MINUTES_PER_WEEK - _MINUTES_PER_DAY,
    )
