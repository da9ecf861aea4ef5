"""Parse and build archive file names and URLs.

Hourly files are named ``yyyy-MM-dd-H.json`` and daily files ``yyyy-MM-dd.json``. Hours are parsed
with or without a leading zero, and formatted without one. Unparseable names return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from sproutline.functions.times import (
    DATE_PATTERN,
    hour_of_day,
    make_hour_timestamp,
    utc_date,
)

_DAY_PATTERN = rf"({DATE_PATTERN})"
_HOUR_PATTERN = r"([01]?\d|2[0-3])"


def trim_line(line: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(line, lit(" \t"))


def path_basename(path: Column | str) -> Column:
    """Return the segment after the last slash of a trimmed URL or path."""
    return substring_index(trim_line(path), "/", -1)


def file_day(file_name: Column | str) -> Column:
    """Parse the date prefix of a file name."""
    return _extract_date(file_name, rf"\A{_DAY_PATTERN}")


def file_hour(file_name: Column | str) -> Column:
    """Parse the hour timestamp from a file name that exactly matches ``yyyy-MM-dd-H.json``."""
    return _extract_hour(file_name, rf"\A{_DAY_PATTERN}-{_HOUR_PATTERN}\.json\z")


def parse_daily_file_date(file_name: Column | str) -> Column:
    """Parse the date from a file name that exactly matches ``yyyy-MM-dd.json``."""
    return _extract_date(file_name, rf"\A{_DAY_PATTERN}\.json\z")


def parse_url_hour(url: Column | str) -> Column:
    """Parse the hour timestamp from a URL ending in ``yyyy-MM-dd-H.json.gz``."""
    return _extract_hour(trim_line(url), rf"{_DAY_PATTERN}-{_HOUR_PATTERN}\.json\.gz\z")


def parse_daily_url_date(url: Column | str) -> Column:
    """Parse the date from a URL ending in ``yyyy-MM-dd.json``."""
    return _extract_date(trim_line(url), rf"{_DAY_PATTERN}\.json\z")


def first_hour_named(name: Column | str) -> Column:
    """Parse the start timestamp from an hourly or daily file name or URL, with optional ``.gz``."""
    return _extract_hour(
        trim_line(name), rf"{_DAY_PATTERN}(?:-{_HOUR_PATTERN})?\.json(?:\.gz)?\z"
    )


def hour_object_name(hour: Column | str) -> Column:
    """Build the archive file name for an hour."""
    return concat(
        utc_date(hour).cast("string"),
        lit("-"),
        hour_of_day(hour).cast("string"),
        lit(".json"),
    )


def url_object_name(url: Column | str) -> Column:
    """Return the object name used to store a URL's decompressed file."""
    return regexp_replace(path_basename(url), r"\.gz\z", "")


def object_url(object_name: Column | str, base_url: str) -> Column:
    """Build the download URL for a stored file."""
    return concat(lit(base_url.rstrip("/") + "/"), object_name, lit(".gz"))


def hour_url(hour: Column | str, base_url: str) -> Column:
    """Build the download URL for an hourly file."""
    return object_url(hour_object_name(hour), base_url)


def day_glob(day: Column, folder: str) -> Column:
    """Build a glob pattern that matches all files for a day."""
    return concat(lit(folder.rstrip("/") + "/"), day.cast("string"), lit("*"))


def _extract_date(text: Column | str, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("date")


def _extract_hour(text: Column | str, pattern: str) -> Column:
    hour = coalesce(regexp_extract(text, pattern, 2).try_cast("int"), lit(0))
    return make_hour_timestamp(_extract_date(text, pattern), hour)
