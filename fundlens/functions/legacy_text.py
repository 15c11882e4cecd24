"""The legacy loader's text rules, as column functions.

The jobs decode legacy cells as JSON (``json_cells``), which gives typed
values directly.  These helpers reproduce the older text-level rules for
auditing outputs that were produced with them: removing literal tokens,
taking the first or last characters, turning sentinels into empty strings
or NULL, and the lenient text-to-number casts of the old database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_tokens(text: Column, tokens: Sequence[str]) -> Column:
    """Remove every occurrence of each literal token, in the given order."""
    out = text
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def left_right(text: Column, n: int) -> tuple[Column, Column]:
    """The first and the last ``n`` characters."""
    return F.left(text, F.lit(n)), F.right(text, F.lit(n))


def sentinel_to_empty(text: Column, sentinel: str) -> Column:
    """The sentinel (such as '[null]' or 'false') becomes ''."""
    return F.when(text == F.lit(sentinel), F.lit("")).otherwise(text)


def sentinel_to_null(text: Column, sentinel: str) -> Column:
    """The sentinel becomes NULL; NULL stays NULL."""
    return F.nullif(text, F.lit(sentinel))


def cast_unsigned(text: Column) -> Column:
    """Leading digits as a BIGINT (after leading white space); text without
    leading digits is 0; NULL stays NULL."""
    digits = F.regexp_extract(text, r"^\s*(\d+)", 1)
    return F.when(text.isNotNull(), F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))


def coerce_numeric_text(text: Column, type_name: str = "decimal(38,10)") -> Column:
    """Text used as a number: the trimmed text as ``type_name`` when it is a
    number, 0 when it is not; NULL stays NULL."""
    value = F.trim(text).try_cast("decimal(38,10)")
    return F.when(text.isNotNull(), F.coalesce(value, F.lit(0)).try_cast(type_name))
