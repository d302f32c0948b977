"""Date and time arithmetic. Timestamps are naive (NTZ), so results ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofyear,
    explode,
    expr,
    hour,
    lit,
    make_date,
    sequence,
    unix_date,
    when,
)

from airshed.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24

_EPOCH = dt.date(1970, 1, 1)
_FIRST_DAY = (dt.date.min - _EPOCH).days
_LAST_DAY = (dt.date.max - _EPOCH).days


def ordinal_date(year: Column, day_of_year: Column) -> Column:
    """Convert a year and day of year to a date. Days like 0 or 500 roll over into adjacent years.

    Returns null unless both the year and the result fall within years 1 to 9999.
    """
    year_start = make_date(
        when(year.between(dt.MINYEAR, dt.MAXYEAR), year), lit(1), lit(1)
    )
    epoch_day = unix_date(year_start) + day_of_year.cast("long") - 1
    return date_from_unix_date(
        when(epoch_day.between(_FIRST_DAY, _LAST_DAY), epoch_day).cast("int")
    )


def next_ordinal_date(start: ColumnOrName, day_of_year: Column) -> Column:
    """Return the first date on or after `start` with this day of year, which must be 1 to 366."""
    valid_day = when(day_of_year.between(1, 366), day_of_year)
    return ordinal_date(
        F.year(start) + (valid_day < dayofyear(start)).cast("int"), valid_day
    )


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Create a `timestamp_ntz` literal, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Convert an hourly NTZ timestamp to hours since the epoch, for gaps and window frames."""
    epoch_day = unix_date(as_column(timestamp).cast("date")).cast("long")
    return epoch_day * HOURS_PER_DAY + hour(timestamp)


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add hours to an NTZ timestamp, or to a date taken as midnight."""
    return as_column(timestamp).cast("timestamp_ntz") + expr("interval 1 hour") * hours


def explode_offsets(first: int, last: int) -> Column:
    """Generate one row per offset, so a date range join can be written as an equi-join."""
    return explode(sequence(lit(first), lit(last)))
