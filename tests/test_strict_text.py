"""Hand-written odd input: white space of every kind, text after a JSON value,
long chains. All values are made up for the tests."""

from pyspark.sql import functions as F

from fundlens.functions.json_cells import unwrap_int, unwrap_string
from fundlens.functions.money import parse_money_text
from fundlens.functions.text import fold_key
from fundlens.operators.components import star_components
from fundlens.operators.graph import bipartite_components, bipartite_hops


def test_cells_with_other_text_are_null(spark):
    cells = ['["a"]', ' ["a"] ', '["a"] junk', '["a"]]', '["a"],["b"]', '["a"], "x": 2', '["a","b"]', "false", "[null]", None]
    rows = spark.createDataFrame([(k, c) for k, c in enumerate(cells)], "k int, cell string")
    found = [r[0] for r in rows.orderBy("k").select(unwrap_string(F.col("cell"))).collect()]
    assert found == ["a", "a"] + [None] * 8
    assert spark.range(1).select(unwrap_int(F.lit("[2012] x")), unwrap_int(F.lit("[2012.0]"))).first()[:] == (None, 2012)


def test_white_space_of_every_kind_is_trimmed(spark):
    row = spark.range(1).select(parse_money_text(F.lit("\t$1.5M\n")), fold_key(F.lit("\n Alpha-One\t\r"))).first()
    assert row[:] == (1_500_000, "alpha-one")


def test_long_chain_is_one_component(spark):
    """300 companies, each sharing an investor with the next."""
    name = F.format_string("c%03d", F.col("id"))
    nodes = spark.range(302).select(name.alias("left"))
    edges = spark.range(300).select(name.alias("left"), F.col("id").cast("string").alias("right"))
    edges = edges.unionByName(spark.range(1, 300).select(name.alias("left"), (F.col("id") - 1).cast("string").alias("right")))
    found = {r.left: r.component for r in bipartite_components(nodes, edges).collect()}
    assert found == {f"c{k:03d}": "c000" if k < 300 else f"c{k:03d}" for k in range(302)}
    near = edges.where("left < 'c012'")
    hops = bipartite_hops(nodes.where("left = 'c000'"), near).collect()
    assert {r.left: r.hops for r in hops} == {f"c{k:03d}": k for k in range(12)}


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(3, 2), (2, 3), (5, 3), (7, 7), (8, None), (9, 10), (10, 11)], "a long, b long")
    found = {r.node: r.component for r in star_components(edges).collect()}
    assert found == {2: 2, 3: 2, 5: 2, 7: 7, 9: 9, 10: 9, 11: 9}
    assert star_components(edges.where("false")).count() == 0
