"""Server days: whole days since 2000-01-01, in UTC. Nothing here depends on time zone or locale."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime.date(2000, 1, 1)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH_LITERAL = f"DATE '{EPOCH}'"


def server_day_to_date(day: int) -> datetime.date:
    """The calendar date of one server day."""
    return EPOCH + datetime.timedelta(days=day)


def to_calendar_date(day: Column | str) -> Column:
    """The calendar date of a server day."""
    return F.date_add(F.expr(_EPOCH_LITERAL), day)


def to_server_day(moment: Column | str) -> Column:
    """The server day of a date, or of a timestamp without time zone."""
    return F.datediff(moment, F.expr(_EPOCH_LITERAL))


def to_weekday_name(day: Column | str) -> Column:
    """The full English name of a server day's weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(to_calendar_date(day)))


def to_week_start(day: Column | str) -> Column:
    """The date of the Monday on or before a server day."""
    date = to_calendar_date(day)
    return F.date_sub(date, F.weekday(date))


def day_in_range(day: str, days: range) -> Column:
    """Whether a server-day column lies in ``days``."""
    return F.expr(f"{day} >= {days.start} AND {day} < {days.stop}")


def timestamp_in_range(moment: str, days: range) -> Column:
    """Whether a timestamp column lies in ``days``, as a plain comparison that reaches the file scan."""
    start = server_day_to_date(days.start)
    stop = server_day_to_date(days.stop)
    return F.expr(
        f"{moment} >= TIMESTAMP_NTZ '{start}' AND {moment} < TIMESTAMP_NTZ '{stop}'"
    )
