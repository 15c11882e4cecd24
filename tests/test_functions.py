"""Column helpers: money, dates, JSON cells (including a wrap/unwrap round
trip over generated text)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions import (
    count_text,
    display_name,
    format_money,
    format_partial_date,
    has_billion_suffix,
    parse_currency_total,
    parse_money_text,
    unwrap_decimal,
    unwrap_int,
    unwrap_long,
    unwrap_string,
    wrap_key_or_false,
    wrap_number,
    wrap_string,
)
from fundlens.functions.json_cells import _single


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_format_money(spark):
    got = one_col(spark, [1500000, 0, None, 1234], "bigint", format_money)
    assert got == ["$1,500,000.00", "$0.00", None, "$1,234.00"]


def test_parse_money_text(spark):
    texts = ["$1.5B", "$50M", "$750k", "$0", " $12M ", "€12M", "$1,500", "about $3M", None, "$17.89b", "$2.5m"]
    got = one_col(spark, texts, "string", parse_money_text)
    assert got == [1500000000, 50000000, 750000, 0, 12000000, None, None, None, None, 17890000000, 2500000]


def test_parse_currency_total(spark):
    texts = ["$1.5B", "€12M", "$750k", "$0", "C$3.5k", "£2M", "¥100", "USD 5", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    sign, amount = parse_currency_total(F.col("x"))
    got = [tuple(r) for r in df.select(sign, amount).collect()]
    assert got == [
        ("$", 1500000000),
        ("€", 12000000),
        ("$", 750000),
        ("$", 0),
        ("C$", 3500),
        ("£", 2000000),
        ("¥", 100),
        (None, None),
        (None, None),
    ]


def test_billion_suffix(spark):
    got = one_col(spark, ["$1.5B", "$2b", "$3M", "", None], "string", has_billion_suffix)
    assert got == [True, True, False, False, None]


def test_format_partial_date(spark):
    df = spark.createDataFrame(
        [(2, 4, 2004), (6, None, 2009), (None, None, 2001), (3, 9, None), (None, None, None)],
        "m int, d int, y int",
    )
    got = [r[0] for r in df.select(format_partial_date(F.col("m"), F.col("d"), F.col("y"))).collect()]
    assert got == ["2-4-2004", "6-2009", "2001", "3-9-", ""]


def test_count_text_and_display_name(spark):
    assert one_col(spark, [5, None], "int", count_text) == ["5", ""]
    df = spark.createDataFrame(
        [("Fund", None, None), (None, "Pat", "Lee"), (None, "Pat", None)], "o string, f string, l string"
    )
    got = [r[0] for r in df.select(display_name(F.col("o"), F.col("f"), F.col("l"))).collect()]
    assert got == ["Fund", "Pat Lee", None]


def test_unwrap_cells(spark):
    cells = ['["Caf\\u00e9"]', '["Café"]', "[null]", "false", None, '["a","b"]', "garbage", '[""]']
    assert one_col(spark, cells, "string", unwrap_string) == ["Café", "Café", None, None, None, None, None, ""]
    nums = ["[1500000.0]", "[2012]", "[1500000.25]", "[null]", "false", None, "[1.5e6]"]
    assert one_col(spark, nums, "string", unwrap_long) == [1500000, 2012, 1500000, None, None, None, 1500000]
    assert one_col(spark, ["[7]", "[7.9]", "[null]"], "string", unwrap_int) == [7, 7, None]


def test_plain_cells_need_no_json_parser(spark):
    """Most cells are plain; their values are those that the parser would give."""
    cells = ['["a b]"]', '[""]', '["a"]\n', '["a"] ', ' ["a"]', '["a\x7f"]', '["a\tb"]', '["a\\tb"]', '["a"b"]', '["a","b"]', '["é"]', '"a"', "[]"]
    cells += ["[null]", "false", "null", "[false]", "", None, '["12"]', "[12]", "[012]", "[-0]", "[-0.50]", "[1.]", "[.5]", "[+1]", "[1]\n", "[1 ]"]
    cells += ["[1,2]", "[1e3]", "[0.12345678905]", "[123456789012345678.0123456789]", "[1234567890123456789012345678]", "[12345678901234567890123456789]", "[1٣]"]
    for unwrap, kind in ((unwrap_string, "array<string>"), (unwrap_decimal, "array<decimal(38,10)>")):
        assert one_col(spark, cells, "string", unwrap) == one_col(spark, cells, "string", lambda cell: _single(cell, kind))
    plan = spark.range(1).select(unwrap_string(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RLIKE") < plan.index("from_json")


def test_wrap_cells(spark):
    assert one_col(spark, ["Café", "a\"b", None], "string", wrap_string) == ['["Caf\\u00e9"]', '["a\\"b"]', "[null]"]
    assert one_col(spark, ["k", None], "string", wrap_key_or_false) == ['["k"]', "false"]
    amounts = [Decimal("1500000.00"), Decimal("1500000.25"), None]
    assert one_col(spark, amounts, "decimal(20,2)", wrap_number) == ["[1500000]", "[1500000.25]", "[null]"]


# Made-up strings for the round trip: quotes, brackets, tabs, newlines,
# non-ASCII letters and characters beyond the basic plane.
SAMPLES = ['plain', 'with "quotes" and [brackets]', "tab\tand\nnewline", "Zürich Ó'Briain", "emoji 😀 end", ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=60))
def test_wrap_then_unwrap_returns_value(spark, texts):
    values = texts + SAMPLES
    df = spark.createDataFrame([(t,) for t in values], "x string")
    back = [r[0] for r in df.select(unwrap_string(wrap_string(F.col("x")))).collect()]
    assert back == values
    wrapped = [r[0] for r in df.select(wrap_string(F.col("x"))).collect()]
    assert all(ord(ch) < 128 for w in wrapped for ch in w)


def test_legacy_text_rules(spark):
    from fundlens.functions.legacy_text import (
        cast_unsigned,
        coerce_numeric_text,
        left_right,
        sentinel_to_empty,
        sentinel_to_null,
        strip_tokens,
    )

    assert one_col(spark, ['["Alpha"]', None], "string", lambda c: strip_tokens(c, ['["', '"]'])) == ["Alpha", None]
    df = spark.createDataFrame([("[2012]",)], "x string")
    first, last = left_right(F.col("x"), 1)
    assert tuple(df.select(first, last).first()) == ("[", "]")
    assert one_col(spark, ["[null]", "x", None], "string", lambda c: sentinel_to_empty(c, "[null]")) == ["", "x", None]
    assert one_col(spark, ["false", "x", None], "string", lambda c: sentinel_to_null(c, "false")) == [None, "x", None]
    assert one_col(spark, ["1500000.0", "12abc", "abc", " 7", None], "string", cast_unsigned) == [1500000, 12, 0, 7, None]
    got = one_col(spark, ["2012", " 1.5 ", "junk", None], "string", lambda c: coerce_numeric_text(c, "double"))
    assert got == [2012.0, 1.5, 0.0, None]
