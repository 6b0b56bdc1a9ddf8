"""Strict parsing and formatting of the feed's dates, independent of the session's time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FILE_PREFIX = "events_"

_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{8}"
_DATE_PATTERN = r"^[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{12}[0-5][0-9]\z"
_PATH_DATE_PATTERN = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def _format_iso_date(digits: Column | str) -> Column:
    year, month, day = (F.substring(digits, *span) for span in ((1, 4), (5, 2), (7, 2)))
    return F.concat_ws("-", year, month, day)


def event_day(stamp: Column | str) -> Column:
    """Parse the first eight characters as a ``yyyyMMdd`` date."""
    return F.when(
        F.rlike(stamp, F.lit(_DATE_PREFIX_PATTERN)),
        _format_iso_date(stamp).try_cast("date"),
    )


def event_time(stamp: Column | str) -> Column:
    """Parse the entire string as a ``yyyyMMddHHmmss`` timestamp without time zone."""
    time_of_day = F.concat_ws(
        ":", *(F.substring(stamp, start, 2) for start in (9, 11, 13))
    )
    timestamp = F.concat_ws(" ", _format_iso_date(stamp), time_of_day).try_cast(
        "timestamp_ntz"
    )
    return F.when(F.rlike(stamp, F.lit(_TIMESTAMP_PATTERN)), timestamp)


def parse_day(text: Column | str) -> Column:
    """Parse the entire string as a ``yyyyMMdd`` or ``yyyy-MM-dd`` date."""
    return F.when(
        F.rlike(text, F.lit(_DATE_PATTERN)), event_day(F.replace(text, F.lit("-")))
    )


def article_day(url: Column | str) -> Column:
    """Extract the date from the first ``/yyyy/MM/dd/`` in a URL."""
    return event_day(
        F.replace(F.regexp_extract(url, _PATH_DATE_PATTERN, 1), F.lit("/"))
    )


def format_day(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.date_format(day, "yyyyMMdd")


def subtract_days(day: Column | str, num_days: Column) -> Column:
    """Subtract ``num_days`` whole days from a date. Unlike ``date_sub``, this accepts a bigint."""
    return F.date_sub(day, num_days.cast("int"))


def delivery_day() -> Column:
    """Return a feed row's file date, taken from the timestamp of its source segment."""
    return F.to_date("segment_ts")


def quarter_hour(timestamp: Column | str) -> Column:
    """Return the index of the 15-minute interval within the day, from 0 to 95."""
    return F.hour(timestamp) * 4 + F.floor(F.minute(timestamp) / 15)


def daily_file_name(day: Column | str, prefix: str = DAY_FILE_PREFIX) -> Column:
    """The name of a day's CSV file, such as ``events_20200530.csv``."""
    return F.concat(F.lit(prefix), format_day(day), F.lit(".csv"))


def day_of_file_name(name: Column | str, prefix: str = DAY_FILE_PREFIX) -> Column:
    """Parse the date from a name built by :func:`daily_file_name`; null for any other name."""
    return event_day(
        F.regexp_extract(name, rf"^{re.escape(prefix)}([0-9]{{8}})\.csv\z", 1)
    )
