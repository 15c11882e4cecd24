"""Text helpers: dates, display names, numbers as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_partial_date(month: Column, day: Column, year: Column) -> Column:
    """Unpadded 'month-day-year'; an absent month or day drops out together
    with its hyphen and an absent year leaves the trailing hyphen:
    (2,4,2004) '2-4-2004', (6,NULL,2009) '6-2009', (3,9,NULL) '3-9-',
    all NULL ''."""
    return F.concat(
        F.coalesce(F.concat(month.cast("string"), F.lit("-")), F.lit("")),
        F.coalesce(F.concat(day.cast("string"), F.lit("-")), F.lit("")),
        F.coalesce(year.cast("string"), F.lit("")),
    )


def count_text(n: Column) -> Column:
    """A head count as report text: its decimal digits, '' when NULL."""
    return F.coalesce(n.cast("string"), F.lit(""))


def display_name(org_name: Column, first: Column, last: Column) -> Column:
    """Organization name, else 'first last' (NULL if either part is NULL)."""
    return F.coalesce(org_name, F.concat(first, F.lit(" "), last))


def trimmed(text: Column) -> Column:
    """Without the white space around it, tabs and newlines included."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def fold_key(key: Column) -> Column:
    """Case- and white-space-blind form of a key."""
    return F.lower(trimmed(key))


def is_blank(text: Column) -> Column:
    """Empty or only white space, tabs and newlines included (NULL is not
    blank)."""
    return text.rlike(r"^\s*$")
