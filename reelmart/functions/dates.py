"""Visit dates and calendar periods."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import trim_space

# The layout in which the access logs write the day of a visit.
LOG_DATE_PATTERN = "MM-dd-yyyy"

# Months of the seasons. Everything else is Fall, an unknown day included.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
DEFAULT_SEASON = "Fall"

SECONDS_PER_DAY = 86_400


def parse_date(text: Column, pattern: str = LOG_DATE_PATTERN) -> Column:
    """The date if the text is a real date written exactly in ``pattern``, else null.

    The pattern consists of ``yyyy``, ``MM``, ``dd`` and separators.
    """
    shape = re.sub("[yMd]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy"))
    # Casting the reordered parts takes a fraction of the time that a date formatter does.
    parts = [
        F.substring(text, pattern.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    return F.when(
        text.rlike(rf"\A{shape}\z"), F.concat_ws("-", *parts).try_cast("date")
    )


def guess_date(text: Column) -> Column:
    """The date that text in one of the usual wrong layouts most likely means, else null.

    These are yyyy-MM-dd, and month, day and year with dashes or slashes, without leading zeros or
    with a time. The day is taken to come first only where the month cannot.
    """
    text = trim_space(text)
    year_last = r"\A([0-9][0-9]?)[-/]([0-9][0-9]?)[-/]((?!0000)[0-9]{4})(?: [0-9:]+)?\z"
    month_first, day_first = (
        F.regexp_replace(text, year_last, iso).try_cast("date")
        for iso in ("$3-$1-$2", "$3-$2-$1")
    )
    return F.when(text.rlike(year_last), F.coalesce(month_first, day_first)).otherwise(
        parse_date(text, "yyyy-MM-dd")
    )


def season(day: Column) -> Column:
    """The season that the day's month belongs to."""
    matches = [
        F.when(F.month(day).isin(*months), name)
        for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_SEASON))


def period_start(day: Column, unit: str) -> Column:
    """The first day of the day, week (Monday), month or year that contains ``day``."""
    if unit not in ("day", "week", "month", "year"):
        raise ValueError(f"unknown calendar unit {unit!r}")
    day = day.cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def is_one_of(day: str, days: Iterable[date]) -> Column:
    """Whether a date column holds one of the days. As text, they pass through no time zone."""
    return F.col(day).isin([F.lit(each.isoformat()).cast("date") for each in days])


def event_time(day: Column) -> Column:
    """Midnight UTC of the day, so that days are equally long in every session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def event_day(time: Column) -> Column:
    """The inverse of ``event_time``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )
