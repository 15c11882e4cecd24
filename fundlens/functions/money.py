"""Money: truncation to whole units, display text and profile-total parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.text import trimmed

# Currency signs a profile total may start with, longest first so that
# 'C$' is not read as '$'.
CURRENCY_SIGNS = ["C$", "$", "€", "£", "¥"]

# Magnitude suffixes of a profile total (either case): thousand, million, billion.
MAGNITUDES = {"k": 10**3, "m": 10**6, "b": 10**9}

_NUMBER = r"(\d+(?:\.\d+)?)"
_SUFFIX = r"([kKmMbB]?)"
DOLLAR_TOTAL_PATTERN = r"^\$" + _NUMBER + _SUFFIX + r"$"
CURRENCY_TOTAL_PATTERN = r"^(C\$|\$|€|£|¥)" + _NUMBER + _SUFFIX + r"$"


def whole_units(amount: Column) -> Column:
    """Truncate a decimal amount toward zero to a whole-unit BIGINT."""
    return amount.try_cast("bigint")


def format_money(amount: Column) -> Column:
    """'$' + thousands separators + two decimals; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def _scaled(number_text: Column, suffix: Column) -> Column:
    mult = (
        F.when(F.lower(suffix) == "k", F.lit(MAGNITUDES["k"]))
        .when(F.lower(suffix) == "m", F.lit(MAGNITUDES["m"]))
        .when(F.lower(suffix) == "b", F.lit(MAGNITUDES["b"]))
        .otherwise(F.lit(1))
    )
    # decimal(24,8) x decimal(10,0) stays within precision 38, so the
    # product is exact before it is truncated to whole units.
    value = number_text.try_cast("decimal(24,8)") * mult.cast("decimal(10,0)")
    return value.try_cast("bigint")


def parse_money_text(text: Column) -> Column:
    """Profile total such as '$1.5B', '$50M', '$750k' or '$0' to whole units.

    White space around the text is ignored; anything else (another currency,
    free text, NULL) gives NULL.
    """
    t = trimmed(text)
    ok = t.rlike(DOLLAR_TOTAL_PATTERN)
    number = F.regexp_extract(t, DOLLAR_TOTAL_PATTERN, 1)
    suffix = F.regexp_extract(t, DOLLAR_TOTAL_PATTERN, 2)
    return F.when(ok, _scaled(number, suffix))


def parse_currency_total(text: Column) -> tuple[Column, Column]:
    """(currency sign, whole-unit amount) of a profile total with any of the
    known currency signs; both NULL when the text does not parse."""
    t = trimmed(text)
    ok = t.rlike(CURRENCY_TOTAL_PATTERN)
    sign = F.regexp_extract(t, CURRENCY_TOTAL_PATTERN, 1)
    number = F.regexp_extract(t, CURRENCY_TOTAL_PATTERN, 2)
    suffix = F.regexp_extract(t, CURRENCY_TOTAL_PATTERN, 3)
    return F.when(ok, sign), F.when(ok, _scaled(number, suffix))


def has_billion_suffix(text: Column) -> Column:
    """Last character is 'b' or 'B'."""
    return F.lower(F.substring(text, -1, 1)) == F.lit("b")
