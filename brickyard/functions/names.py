"""File-name and key rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.cells import col_of

# Weekly vendor file names: letters-letters-YYYY-W at the start of the name.
WEEKLY_NAME = r"^([A-Za-z]+)-([A-Za-z]+)-(\d{4})-(\d+)"

# Characters that are unsafe in a path segment.
UNSAFE_KEY_CHARS = r'[<>:"/\\|?*;=]'

REDACTED = "Authorization: Basic ***REDACTED***"
BASIC_CREDENTIAL = r"Authorization: Basic [A-Za-z0-9+/=]+"


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``; null for a week the year lacks."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1 = F.trunc(jan4, "week")
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    ok = (week >= 1) & (week <= weeks_in_year)
    return F.when(ok, F.date_add(week1, (week - 1) * 7))


def file_week(name: str | Column) -> Column:
    """The Monday of the ISO week that a weekly file's name states; null for other names and weeks that do not exist."""
    name = col_of(name)
    year = F.regexp_extract(name, WEEKLY_NAME, 3)
    week_text = F.regexp_replace(F.regexp_extract(name, WEEKLY_NAME, 4), r"^0+(?=\d)", "")
    week = F.when(F.length(week_text) <= 3, week_text.try_cast("int")).otherwise(F.lit(999))
    return iso_week_monday(year.try_cast("int"), week)


def canonical_name(name: str | Column, extension: str = "") -> Column:
    """``acme-wk-2024-46.csv`` -> ``cm_orig_2024_11_11`` (+ extension).

    The name must start with letters-letters-YYYY-W, where W is an ISO week
    of ISO year YYYY; the rest of the name is ignored.  Other names are
    returned unchanged; a week the year does not have gives null.
    """
    name = col_of(name)
    mapped = F.concat(F.lit("cm_orig_"), F.date_format(file_week(name), "yyyy_MM_dd"), F.lit(extension))
    return F.when(name.rlike(WEEKLY_NAME), mapped).otherwise(name)


def file_date(key: str | Column) -> Column:
    """The date a file key stands for.

    A ``yyyy_MM_dd`` anywhere in the key gives that date (null when it is not
    a real date, with no fallback).  Otherwise ``yyyy_WW`` gives the Monday
    of week WW, where week 1 starts on the year's first Monday and week 0 is
    the Monday on or before 1 January; weeks above 53 give null.
    """
    key = col_of(key)
    full = F.regexp_extract(key, r"(\d{4}_\d{2}_\d{2})", 1)
    year = F.regexp_extract(key, r"(\d{4})_(\d{2})", 1).try_cast("int")
    week = F.regexp_extract(key, r"(\d{4})_(\d{2})", 2).try_cast("int")
    first_monday = F.next_day(F.make_date(year - 1, F.lit(12), F.lit(31)), "Mon")
    by_week = (F.when(week == 0, F.trunc(F.make_date(year, F.lit(1), F.lit(1)), "week"))
               .when(week <= 53, F.date_add(first_monday, (week - 1) * 7)))
    return (F.when(full != "", F.to_date(F.try_to_timestamp(full, F.lit("yyyy_MM_dd"))))
            .when(key.rlike(r"\d{4}_\d{2}"), by_week))


def sanitize_key(name: str | Column, max_length: int = 255) -> Column:
    """Make a key safe as a path segment: unsafe characters and whitespace
    runs become '_', outer spaces, dots and underscores are removed, and the
    result is cut to ``max_length`` characters."""
    s = F.regexp_replace(col_of(name), UNSAFE_KEY_CHARS, "_")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"^[ ._]+|[ ._]+$", "")
    return F.substring(s, 1, max_length)


def redact_credentials(text: str | Column) -> Column:
    """Mask HTTP Basic credentials; null or empty text gives 'No output'."""
    text = col_of(text)
    return (F.when(text.isNull() | (text == ""), F.lit("No output"))
            .otherwise(F.regexp_replace(text, BASIC_CREDENTIAL, REDACTED)))


def py_slice(s: Column, start: int, end: int | None) -> Column:
    """``s[start:end]`` with Python slice rules; an end of 0 or None means to the end."""
    n = F.length(s)

    def bound(i: int) -> Column:
        return F.greatest(n + F.lit(i), F.lit(0)) if i < 0 else F.least(F.lit(i), n)

    lo = bound(start)
    hi = n if not end else bound(end)
    return s.substr(lo + 1, F.greatest(hi - lo, F.lit(0)))


def parse_filename(name: str | Column, fields: list[tuple[str, int, int | None]],
                   extension: str = ".txt") -> list[Column]:
    """Cut a file name into named fields by Python slice rules after removing
    every case-sensitive occurrence of ``extension``."""
    s = F.replace(col_of(name), F.lit(extension), F.lit(""))
    return [py_slice(s, start, end).alias(field) for field, start, end in fields]


# Survey release names such as so9508c.txt: region, period, kind.
SURVEY_NAME_FIELDS = [("region", 0, 2), ("period", 2, -1), ("kind", -1, None)]
