"""Report times such as ``08/25/2015 08:00:00 PM`` as clock times, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import REPORT_TIME_FORMAT, trim_chars

DAY = 86400


def clock_seconds(text: Column) -> Column:
    """Seconds from the start of 1970 by the clock; NULL if the text is no such time.

    Read as UTC, where no clock is ever changed.
    """
    return F.unix_seconds(F.try_to_timestamp(F.concat(trim_chars(text), F.lit(" Z")), F.lit(f"{REPORT_TIME_FORMAT} X")))


def clock_time(text: Column) -> Column:
    """The time as a ``timestamp_ntz``."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=clock_seconds(text))


def clock_day(text: Column) -> Column:
    """The calendar day."""
    return F.date_from_unix_date(F.floor(clock_seconds(text) / DAY).cast("int"))


def seconds(time: Column) -> Column:
    """Whole seconds from the start of 1970 of a ``timestamp_ntz``."""
    return F.unix_date(time.cast("date")).cast("long") * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.floor(F.second(time))
