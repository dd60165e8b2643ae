"""Calendar periods and the string keys that identify them in reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    datediff,
    dayofyear,
    floor,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract,
    struct,
    substring,
    to_date,
    trunc,
    weekday,
)

from playtally.game import LAUNCH_DATE, SEASON_DAYS

# Month labels for charts, in English regardless of the system locale.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def day_key(moment: Column | str) -> Column:
    """Format `moment` as `YYYY-MM-DD`."""
    return to_date(moment).cast("string")


def week_key(moment: Column | str) -> Column:
    """Format `moment` as `YYYY-WW`, where week 01 starts on the year's first Monday and earlier days are week 00.

    This is not the ISO week: a week that spans a year boundary is split in two.
    """
    day = to_date(moment)
    week_number = floor((dayofyear(day) + 6 - weekday(day)) / 7)
    return concat(
        substring(day_key(day), 1, 5), lpad(week_number.cast("string"), 2, "0")
    )


def month_key(moment: Column | str) -> Column:
    """Format `moment` as `YYYY-MM`."""
    return substring(day_key(moment), 1, 7)


def monday_of_week(moment: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_date(moment), "week")


def week_start(moment: Column | str) -> Column:
    """Return the first date with the same `week_key`: the Monday, or January 1 if that is later."""
    return greatest(monday_of_week(moment), trunc(to_date(moment), "year"))


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(moment), "month")


def month_name(key: Column | str) -> Column:
    """Map a `YYYY-MM` key to its month abbreviation, `Jan` to `Dec`. Other values are returned unchanged."""
    month_number = regexp_extract(key, r"\A[^-]*-([0-9]+)\z", 1).try_cast("int")
    return coalesce(get(lit(list(MONTH_NAMES)), month_number - 1), key)


def season_of(
    moment: Column | str, launch: date = LAUNCH_DATE, season_days: int = SEASON_DAYS
) -> Column:
    """Return the season number, starting at 1 on `launch`. Earlier dates give 0 or less."""
    return floor(datediff(to_date(moment), lit(launch)) / season_days) + 1


@dataclass(frozen=True)
class Grain:
    """A time granularity. Rows are grouped by the cheaper `start` date; only results get the string `key`."""

    name: str
    metric: str
    start: Callable[[Column | str], Column]
    key: Callable[[Column | str], Column]


DAY = Grain("day", "dau", to_date, day_key)
WEEK = Grain("week", "wau", week_start, week_key)
MONTH = Grain("month", "mau", month_start, month_key)
GRAINS = (DAY, WEEK, MONTH)


def enclosing_periods(moment: Column | str) -> Column:
    """Return the day, week and month that contain `moment`, as an array of (`grain`, `period`) structs."""
    periods = [
        struct(lit(grain.name).alias("grain"), grain.key(moment).alias("period"))
        for grain in GRAINS
    ]
    return array(*periods)
