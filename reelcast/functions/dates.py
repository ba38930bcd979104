"""Parsing of spreadsheet-style dates. Invalid dates and unexpected formats return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years up to the pivot belong to the 2000s, later ones to the 1900s.
CENTURY_PIVOT = 19

# Date part functions keyed by feature suffix. Monday is weekday 0, and weeks are ISO weeks.
DATE_PARTS = {
    "year": F.year,
    "weekday": F.weekday,
    "month": F.month,
    "weekofyear": F.weekofyear,
    "day": F.dayofmonth,
    "quarter": F.quarter,
}

_YEAR_ABOVE_1000 = r"(?!0|1000)[0-9]{4}"
_MONTH_FIRST = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/(?:[0-9]{{2}}|{_YEAR_ABOVE_1000})\z"
_YEAR_FIRST = rf"\A{_YEAR_ABOVE_1000}/[0-9]{{1,2}}/[0-9]{{1,2}}\z"
_SECONDS_PER_DAY = 86_400


def extract_raw_year(text: Column | str) -> Column:
    """Return the year of a month-first date as a string, so '15' and '2015' remain distinct."""
    return F.substring_index(text, "/", -1)


def month_first_date(text: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse `M/D/YY` or `M/D/YYYY`."""
    year = extract_raw_year(text)
    century = (
        F.when(F.length(year) == 4, "")
        .when(year <= f"{pivot:02d}", "20")
        .otherwise("19")
    )
    reordered = F.concat(century, year, F.lit("/"), F.substring_index(text, "/", 2))
    return F.when(F.rlike(text, F.lit(_MONTH_FIRST)), _to_date(reordered))


def parse_year_first_date(text: Column | str) -> Column:
    """Parse `YYYY/M/D`."""
    return F.when(F.rlike(text, F.lit(_YEAR_FIRST)), _to_date(text))


def mixed_date(text: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a month-first or year-first date. The two formats are mutually exclusive."""
    return F.coalesce(month_first_date(text, pivot), parse_year_first_date(text))


def date_layout(text: Column | str) -> Column:
    """Classify the date format as 'month_first', 'year_first', 'invalid' or 'null'."""
    return (
        F.when(F.isnull(text), "null")
        .when(F.isnotnull(month_first_date(text)), "month_first")
        .when(F.isnotnull(parse_year_first_date(text)), "year_first")
        .otherwise("invalid")
    )


def extract_date_parts(date: Column | str, prefix: str) -> dict[str, Column]:
    """Return the six date part columns, keyed by `<prefix>_<part>`."""
    return {f"{prefix}_{name}": part_fn(date) for name, part_fn in DATE_PARTS.items()}


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _to_date(year_first: Column | str) -> Column:
    return F.replace(year_first, F.lit("/"), F.lit("-")).try_cast("date")
