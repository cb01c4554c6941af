"""Column expressions for the timezone-naive timestamps (TIMESTAMP_NTZ) that all feeds share.

Results do not depend on the session time zone. The functions take column names.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Matches yyyy-MM-dd HH:mm:ss from year 1 onward; the cast then rejects invalid dates and times.
_REVIEW_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The earliest valid timestamp, which falls on a Monday at midnight.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal for a `datetime`, or for the start of a `date`."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_review_time(text_col: str = "review_date") -> Column:
    """Parse a review date as a timestamp, or null unless it exactly matches the feed's format."""
    return F.expr(
        f"IF({text_col} RLIKE r'{_REVIEW_DATE_PATTERN}', try_cast({text_col} AS timestamp_ntz), NULL)"
    )


def to_clock_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 00:00:00, a Monday."""
    return F.expr(f"bigint({timestamp_col} - {_EPOCH})")


def period_index(timestamp_col: str, period_seconds: int) -> Column:
    """Return the index of the tumbling window of `period_seconds` that contains the timestamp."""
    return F.expr(f"bigint({timestamp_col} - {_EPOCH}) div {period_seconds}")


def from_clock_seconds(seconds_col: str) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of `to_clock_seconds`."""
    return F.expr(f"{_EPOCH} + {seconds_col} * INTERVAL 1 SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col`, rounded down to whole seconds."""
    return F.expr(f"bigint(floor(CAST({end_col} - {start_col} AS decimal(20, 6))))")
