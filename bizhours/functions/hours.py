"""Column expressions for opening hours.

`parse_week` converts an `hours` map to a *week*: a seven-element array, Monday first. An element
is null if the day is missing or malformed. Otherwise it holds `opens` and `closes` in minutes since
the start of that day, so `18:0-2:0` closes at 1560 and `0:0-0:0` at 1440. A day's open duration is
`closes - opens`, and it extends past a given time if `closes` is greater than that time.

The functions take column names.
"""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DAY_MINUTES = 24 * 60
WEEK_MINUTES = len(DAYS) * DAY_MINUTES
WEEK_SECONDS = 60 * WEEK_MINUTES
LATE_CLOSING_TIME = time(21, 0)

# H:M-H:M, where each number may have leading zeros, a plus sign and surrounding whitespace.
_TIME_PATTERN = r"\s*\+?0*(?:1?\d|2[0-3])\s*:\s*\+?0*[1-5]?\d\s*"
_INTERVAL_PATTERN = rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z"

_DAY_NAMES = f"array({', '.join(repr(day) for day in DAYS)})"


def day_names() -> Column:
    """Return the seven day names as an array, Monday first."""
    return F.expr(_DAY_NAMES)


def is_interval(raw_value: Column) -> Column:
    """Return whether a day's raw value is a valid opening interval; null for null input."""
    return raw_value.rlike(_INTERVAL_PATTERN)


def is_day_missing(day: str, hours_col: str = "hours") -> Column:
    """Return whether a non-null hours map has no value for `day`. 'closed' counts as a value."""
    if day not in DAYS:
        raise ValueError(f"day must be one of {DAYS}, got {day!r}")
    return F.expr(f"{hours_col} IS NOT NULL AND {hours_col}['{day}'] IS NULL")


def days_without_hours(hours_col: str = "hours") -> Column:
    """Return the names of the days that are missing or null in the hours map."""
    return F.expr(f"filter({_DAY_NAMES}, day -> {hours_col}[day] IS NULL)")


def _minutes_sql(time_sql: str) -> str:
    return f"60 * int(substring_index({time_sql}, ':', 1)) + int(substring_index({time_sql}, ':', -1))"


def parse_week(hours_col: str = "hours") -> Column:
    """Parse an hours map into a week array. A malformed day does not affect the other days."""
    raw_days_sql = ", ".join(f"{hours_col}['{day}']" for day in DAYS)
    intervals_sql = f"""
        transform(array({raw_days_sql}), raw -> CASE WHEN raw RLIKE r'{_INTERVAL_PATTERN}' THEN struct(
            {_minutes_sql("substring_index(raw, '-', 1)")} AS opens,
            {_minutes_sql("substring_index(raw, '-', -1)")} AS closes) END)"""
    return F.expr(f"""
        transform({intervals_sql}, day -> IF(
            day.closes = 0 OR day.closes < day.opens,
            struct(day.opens AS opens, day.closes + {DAY_MINUTES} AS closes),
            day))""")


def daily_seconds(week_col: str = "week") -> Column:
    """Return the seconds open per day. Overnight hours count toward the day they start on."""
    return F.expr(
        f"transform({week_col}, day -> 60L * coalesce(day.closes - day.opens, 0))"
    )


def weekly_seconds(week_col: str = "week") -> Column:
    """Sum the seconds open over the week. Overnight overlap with the next day is counted twice."""
    return F.expr(
        f"60L * aggregate({week_col}, 0, (total, day) -> total + coalesce(day.closes - day.opens, 0))"
    )


def count_late_days(cutoff: time = LATE_CLOSING_TIME, week_col: str = "week") -> Column:
    """Count the days that close strictly after `cutoff`, including at or after midnight."""
    return F.expr(
        f"size(filter({week_col}, day -> day.closes > {60 * cutoff.hour + cutoff.minute}))"
    )


def open_spans(week_col: str = "week") -> Column:
    """Return the non-empty opening spans `[start, stop)` in minutes of the week, sorted by start.

    Sunday hours that run into Monday wrap around to a separate span starting at minute 0.
    """
    return F.expr(f"""
        filter(
            concat(
                array(struct(0 AS start, {week_col}[6].closes - {DAY_MINUTES} AS stop)),
                transform({week_col}, (day, i) -> struct(
                    i * {DAY_MINUTES} + day.opens AS start,
                    least(i * {DAY_MINUTES} + day.closes, {WEEK_MINUTES}) AS stop))),
            span -> span.start < span.stop)""")


def closed_minutes(spans_col: str = "spans") -> Column:
    """Return the `total` and `longest` closure in minutes for a repeating week of opening spans.

    The scan starts at the previous week's last closing time, so a closure that runs from
    Sunday into Monday counts as a single gap.
    """
    return F.expr(f"""
        IF(size({spans_col}) = 0,
           struct({WEEK_MINUTES} AS total, {WEEK_MINUTES} AS longest),
           aggregate(
               {spans_col},
               struct(array_max({spans_col}.stop) - {WEEK_MINUTES} AS stop, 0 AS total, 0 AS longest),
               (seen, span) -> struct(
                   greatest(seen.stop, span.stop) AS stop,
                   seen.total + greatest(span.start - seen.stop, 0) AS total,
                   greatest(seen.longest, span.start - seen.stop) AS longest),
               seen -> struct(seen.total AS total, seen.longest AS longest)))""")


def full_hour_masks(week_col: str = "week") -> Column:
    """Return a bitmask per day, with bit h (0 to 47) set if open exactly h hours after midnight."""
    return F.expr(f"""
        transform({week_col}, day -> coalesce(
            shiftleft(1L, int(ceil(day.closes / 60))) - shiftleft(1L, int(ceil(day.opens / 60))),
            0L))""")
