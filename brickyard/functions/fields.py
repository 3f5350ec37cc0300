"""Derived permit fields, version v0.0.2.

Each rule is a ``Column -> Column`` expression so that Catalyst fuses all of
them into one projection over the scan; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.cells import col_of, na_to_empty

# Accepted permit-date layouts: (guard regex, Spark datetime pattern).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]

UNIT_GROUPS = ["0", "1_unit", "2_units", "3_4_units", "5+_units", "unknown"]

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INFINITY = r"(?i)^[+-]?(inf|infinity)$"


def parse_permit_date(c: str | Column) -> Column:
    """The date a permit-date cell names, or null when no layout fits."""
    c = na_to_empty(c)
    parsed = [F.when(c.rlike(rx), F.try_to_timestamp(c, F.lit(fmt))) for rx, fmt in DATE_LAYOUTS]
    return F.to_date(F.coalesce(*parsed))


def permit_month(c: str | Column = "PMT_DATE", mode: str = "coerce") -> Column:
    """``yyyyMM`` of the permit date.

    ``coerce`` gives null for a nonblank cell that does not parse; ``strict``
    fails the job on such a cell instead.  An empty cell is null either way.
    """
    if mode not in ("coerce", "strict"):
        raise ValueError("mode must be 'coerce' or 'strict'")
    cell = na_to_empty(c)
    month = F.date_format(parse_permit_date(cell), "yyyyMM")
    if mode == "strict":
        bad = (cell != "") & month.isNull()
        month = F.when(bad, F.raise_error(F.concat(F.lit("unparseable permit date: "), cell))).otherwise(month)
    return month


def unit_count(c: str | Column = "PMT_UNITS") -> Column:
    """Numeric value of a unit-count cell, or null when it is not a number.

    A number is a decimal literal (sign, fraction and exponent allowed) or an
    infinity word, after trimming spaces.
    """
    t = F.trim(na_to_empty(c))
    neg_inf = F.lit(float("-inf"))
    pos_inf = F.lit(float("inf"))
    return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
            .when(t.rlike(_INFINITY), F.when(t.startswith("-"), neg_inf).otherwise(pos_inf)))


def unit_group_of(x: Column) -> Column:
    """Bucket a numeric unit count."""
    return (F.when(x.isNull() | F.isnan(x), F.lit("unknown"))
            .when(x == 0, F.lit("0"))
            .when(x == 1, F.lit("1_unit"))
            .when(x == 2, F.lit("2_units"))
            .when((x >= 3) & (x <= 4), F.lit("3_4_units"))
            .when(x >= 5, F.lit("5+_units"))
            .otherwise(F.lit("unknown")))


def unit_group(c: str | Column = "PMT_UNITS") -> Column:
    return unit_group_of(unit_count(c))


def fips_code(c: str | Column) -> Column:
    """A FIPS cell as written; empty when missing or when the file lacks it."""
    c = na_to_empty(c)
    return F.coalesce(c, F.lit(""))


def jurisdiction_columns(columns: list[str] | None = None) -> dict[str, Column]:
    """jurisdiction, state, state_fips, county_fips.

    Upper-casing follows Unicode rules and nothing is trimmed.  A FIPS column
    that the input lacks altogether gives the empty string.
    """
    have = set(columns) if columns is not None else {"SITE_STATE_FIPS", "SITE_CNTY_FIPS"}
    state_fips = fips_code("SITE_STATE_FIPS") if "SITE_STATE_FIPS" in have else F.lit("")
    county_fips = fips_code("SITE_CNTY_FIPS") if "SITE_CNTY_FIPS" in have else F.lit("")
    return {
        "jurisdiction": F.upper(na_to_empty("SITE_JURIS")),
        "state": F.upper(na_to_empty("SITE_STATE")),
        "state_fips": state_fips,
        "county_fips": county_fips,
    }


def permit_dwellings(c: str | Column = "PMT_UNITS") -> Column:
    """Unit text as written; an NA token becomes empty, a null becomes '0'."""
    return F.coalesce(na_to_empty(col_of(c)), F.lit("0"))
