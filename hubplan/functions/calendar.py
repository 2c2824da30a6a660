"""Date and time expressions: time parts, weekday labels, holidays, year shifts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday names, Monday first (index = Spark's weekday(): Monday 0 .. Sunday 6).
WEEKDAY_NAMES = ["월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일"]

# Public holidays of January to June 2021 used by the calendar features.
HOLIDAYS_2021 = [
    "2021-01-01",
    "2021-02-10", "2021-02-11", "2021-02-12", "2021-02-13",
    "2021-03-01",
    "2021-05-05",
    "2021-05-19",
    "2021-06-06",
]


def weekday_num(date_col: Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(date_col)


def weekday_name(date_col: Column, names: list[str] = WEEKDAY_NAMES) -> Column:
    """Korean weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(date_col) + 1)


def is_holiday(date_col: Column, holidays: list[str] = HOLIDAYS_2021) -> Column:
    days = [_dt.date.fromisoformat(d) for d in holidays]
    return date_col.isin(days).cast("int")


def hour_end(date_col: Column, hour_col: Column) -> Column:
    """Timestamp (zone-less) at which the given hour of the date ends."""
    return F.timestamp_add("HOUR", hour_col + 1, date_col.cast("timestamp_ntz"))


def shift_year_text(text: Column, old_year: Column, new_year: Column) -> Column:
    """Replace the year digits inside a date string, keeping the rest as is."""
    return F.replace(text, old_year.cast("string"), new_year.cast("string"))
