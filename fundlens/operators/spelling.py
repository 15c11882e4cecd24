"""Find names that are one typing error apart, without comparing all pairs.

Two names that differ by one character (missing, added, replaced, or swapped
with its neighbour) become equal when at most one character is left out of
each. So every name is looked up under itself and under all its forms with one
character left out, and only names that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(name: Column) -> Column:
    def without(place: Column) -> Column:
        return F.concat(name.substr(F.lit(1), place - 1), name.substr(place + 1, F.length(name)))

    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), without)))


def _neighbours_swapped(name: Column, other: Column) -> Column:
    def swap(place: Column) -> Column:
        one = F.lit(1)
        pair = F.concat(name.substr(place + 1, one), name.substr(place, one))
        return F.concat(name.substr(one, place - 1), pair, name.substr(place + 2, F.length(name)))

    return F.exists(F.sequence(F.lit(1), F.length(name) - 1), lambda place: swap(place) == other)


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (left, right) of the non-empty names in the tables' column name
    that are one typing error apart. Characters are code points."""
    left, right = (
        names.select(F.col("name").alias(side)).distinct().select(side, F.explode(_forms(F.col(side))).alias("form"))
        for names, side in ((left, "left"), (right, "right"))
    )
    met = left.join(right, "form").select("left", "right").distinct()
    edits = F.levenshtein("left", "right")
    swapped = (edits == 2) & (F.length("left") == F.length("right")) & _neighbours_swapped(F.col("left"), F.col("right"))
    return met.where((edits == 1) | swapped)
