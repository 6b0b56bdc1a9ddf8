"""Identify articles and news outlets from an event's source URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def article(url: Column) -> Column:
    """Return the URL unchanged if it is an HTTP(S) URL, otherwise null."""
    return F.when(url.startswith("https://") | url.startswith("http://"), url)


def origin(url: Column | str) -> Column:
    """Return the URL up to its path. This is cheap to extract and preserves the :func:`host`."""
    return F.substring_index(url, "/", 3)


def host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port; null if there is no host."""
    return F.nullif(
        F.lower(F.regexp_extract(url, r"^https?://([^/:?#]+)", 1)), F.lit("")
    )
