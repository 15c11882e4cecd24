"""Column-level helpers.  Every function maps Columns to a Column built from
native Spark expressions (no Python UDFs)."""

from fundlens.functions.arrays import array_length0
from fundlens.functions.money import (
    format_money,
    has_billion_suffix,
    parse_currency_total,
    parse_money_text,
    whole_units,
)
from fundlens.functions.text import count_text, display_name, fold_key, format_partial_date, is_blank
from fundlens.functions.json_cells import (
    ascii_json_escape,
    unwrap_decimal,
    unwrap_int,
    unwrap_long,
    unwrap_string,
    wrap_key_or_false,
    wrap_number,
    wrap_string,
)

__all__ = [
    "array_length0",
    "format_money",
    "has_billion_suffix",
    "parse_currency_total",
    "parse_money_text",
    "whole_units",
    "count_text",
    "display_name",
    "fold_key",
    "format_partial_date",
    "is_blank",
    "ascii_json_escape",
    "unwrap_decimal",
    "unwrap_int",
    "unwrap_long",
    "unwrap_string",
    "wrap_key_or_false",
    "wrap_number",
    "wrap_string",
]
