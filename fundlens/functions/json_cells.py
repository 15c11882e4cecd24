"""JSON-wrapped text cells of the legacy loader.

The legacy loader stored every value as the JSON text of a one-element list:
a string as '["Alpha"]', a number as '[2012]' or '[1500000.0]', JSON null as
'[null]', and a path that was not found as 'false'.  Unwrapping parses the
cell as a JSON array with ``from_json`` (escapes decoded, invalid text NULL);
wrapping builds the same text with non-ASCII characters escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers are read as decimals first: an integer parse of '[1500000.0]'
# would fail, and a double would print large amounts as '1.5E7'.
_NUMBER_ARRAY = "array<decimal(38,10)>"
_STRING_ARRAY = "array<string>"

# Nearly all cells are one of these two, a string of plain ASCII without escapes, or
# a short number. No JSON parser has to be set up for them; it reads all others.
_ABSENT = ["[null]", "false"]
_PLAIN_STRING = r'^\["[ !#-\[\]-~]*"\]\z'
_PLAIN_NUMBER = r"^\[-?(0|[1-9][0-9]{0,17})(\.[0-9]{1,10})?\]\z"


def is_one_json_value(text: Column) -> Column:
    """Whether the text is a single JSON value and nothing else.

    Spark's JSON functions stop reading after the first value. What follows it
    shows when the text is put inside an array and inside an object: no text
    can go on, or end early, in a way that fits both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.get_json_object(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "$.end") == "1"
    return F.coalesce(in_array & in_object, F.lit(False))


def _single(cell: Column, array_type: str) -> Column:
    arr = F.from_json(cell, array_type)
    return F.when((F.size(arr) == 1) & is_one_json_value(cell), F.get(arr, 0))


def unwrap_string(cell: Column) -> Column:
    """'["Caf\\u00e9"]' -> 'Café'; '[null]', 'false', NULL, other text -> NULL."""
    plain = F.when(cell.rlike(_PLAIN_STRING), F.substring(cell, 3, F.length(cell) - 4))
    return F.when(~cell.isin(_ABSENT), plain.otherwise(_single(cell, _STRING_ARRAY)))


def unwrap_decimal(cell: Column) -> Column:
    number = F.substring(cell, 2, F.length(cell) - 2).try_cast("decimal(38,10)")
    plain = F.when(cell.rlike(_PLAIN_NUMBER), number)
    return F.when(~cell.isin(_ABSENT), plain.otherwise(_single(cell, _NUMBER_ARRAY)))


def unwrap_long(cell: Column) -> Column:
    """'[1500000.0]' -> 1500000 (truncated); non-numbers -> NULL."""
    return unwrap_decimal(cell).try_cast("bigint")


def unwrap_int(cell: Column) -> Column:
    return unwrap_decimal(cell).try_cast("int")


def ascii_json_escape(text: Column) -> Column:
    """Replace every non-ASCII character of already JSON-encoded text with
    '\\uXXXX' (lower-case hex; a surrogate pair above U+FFFF).

    Only values that hold a non-ASCII character are split into characters;
    the per-character work is a SQL higher-order function, so it stays in
    generated JVM code.
    """

    def per_char(ch: Column) -> Column:
        cp = F.ascii(ch)
        bmp = F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(cp), 4, "0")))
        off = cp - F.lit(65536)
        hi = F.lower(F.hex(F.lit(55296) + F.shiftright(off, 10)))
        lo = F.lower(F.hex(F.lit(56320) + off.bitwiseAND(F.lit(1023))))
        astral = F.concat(F.lit("\\u"), hi, F.lit("\\u"), lo)
        return F.when(cp < 128, ch).when(cp < 65536, bmp).otherwise(astral)

    escaped = F.array_join(F.transform(F.split(text, ""), per_char), "")
    return F.when(text.rlike("[^\\x00-\\x7F]"), escaped).otherwise(text)


def wrap_string(value: Column) -> Column:
    """'["..."]' with JSON escapes and non-ASCII as \\uXXXX; NULL -> '[null]'."""
    return F.coalesce(ascii_json_escape(F.to_json(F.array(value))), F.lit("[null]"))


def wrap_key_or_false(value: Column, present: Column | None = None) -> Column:
    """A key whose entry is present is wrapped (a NULL key as '[null]'); an
    absent entry gives 'false'.  Without ``present`` a NULL key is absent."""
    if present is None:
        present = value.isNotNull()
    return F.when(present, wrap_string(value)).otherwise(F.lit("false"))


def wrap_number(value: Column) -> Column:
    """'[1500000]' for whole values, '[1500000.25]' otherwise, '[null]' for NULL."""
    # Precision 30 keeps the comparison exact: at precision 38 Spark widens
    # both sides to a common type that drops the cents.
    dec = value.cast("decimal(30,2)")
    whole = dec == F.floor(dec).cast("decimal(30,2)")
    text = F.when(whole, dec.cast("decimal(30,0)").cast("string")).otherwise(dec.cast("string"))
    return F.coalesce(F.concat(F.lit("["), text, F.lit("]")), F.lit("[null]"))
