"""Groups of members that occur together in several baskets.

Only closed groups count: those that no further member shares all baskets
with. A group is searched for once, at its least frequent member. That member
needs just the baskets it is in, and of these only the members more frequent
than itself, so very frequent ones never gather their baskets anywhere.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_groups(baskets: list[frozenset], least: int) -> Iterator[tuple[frozenset, frozenset]]:
    """Every closed group that at least so many baskets hold, with their places.

    A group grows by one member at a time, taking in all others that the
    remaining baskets share. If one of these comes earlier in order, the same
    group was found from there."""
    holders = defaultdict(set)
    for place, basket in enumerate(baskets):
        for member in basket:
            holders[member].add(place)
    order = {member: number for number, member in enumerate(sorted(holders))}
    members = list(order)

    def shared(places: frozenset) -> frozenset:
        return frozenset.intersection(*(baskets[place] for place in places))

    everywhere = frozenset(range(len(baskets)))
    waiting = [(shared(everywhere), everywhere, 0)] if len(baskets) >= least else []
    while waiting:
        group, places, start = waiting.pop()
        yield group, places
        for number in range(start, len(members)):
            if members[number] in group:
                continue
            fewer = places & holders[members[number]]
            if len(fewer) < least:
                continue
            larger = shared(fewer)
            if all(order[member] >= number for member in larger - group):
                waiting.append((larger, fewer, number + 1))


def recurring_groups(memberships: DataFrame, min_size: int, min_baskets: int) -> DataFrame:
    """Closed groups of at least ``min_size`` members in at least
    ``min_baskets`` baskets: members (sorted), baskets, and owners, first_year
    and last_year of these. ``memberships``: distinct (owner, basket, year, member)."""
    frequent = memberships.groupBy("member").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_baskets)
    sorted_members = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("rarity"), "member")))["member"]
    baskets = memberships.join(frequent, "member").groupBy("owner", "basket", "year").agg(sorted_members.alias("members"))
    baskets = baskets.where(F.size("members") >= min_size)
    searched = baskets.select("*", F.posexplode("members").alias("place", "rarest")).where(F.col("place") >= min_size - 1)
    searched = searched.select("owner", "basket", "year", "rarest", F.slice("members", 1, F.col("place") + 1).alias("members"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for held in batch["baskets"]:
                for group, places in closed_groups([frozenset(basket["members"]) for basket in held], min_baskets):
                    if len(group) >= min_size:
                        found = [held[place] for place in places]
                        names = sorted((basket["owner"], basket["basket"]) for basket in found)
                        years = [basket["year"] for basket in found if basket["year"] is not None]
                        key = hashlib.sha256(repr(names).encode()).hexdigest()
                        rows.append((key, sorted(group), len(found), len({owner for owner, _ in names}), min(years, default=None), max(years, default=None)))
            yield pd.DataFrame(rows, columns=names_of_columns).astype({"first_year": "Int32", "last_year": "Int32"})

    names_of_columns = ["key", "members", "baskets", "owners", "first_year", "last_year"]
    schema = "key string, members array<string>, baskets long, owners long, first_year int, last_year int"
    # Most members are the rarest of a single basket, which holds nothing that recurs.
    together = searched.groupBy("rarest").agg(F.collect_list(F.struct("owner", "basket", "year", "members")).alias("baskets"))
    found = together.where(F.size("baskets") >= min_baskets).select("baskets").mapInPandas(search, schema)
    # A further member may be rarer than those searched with. The largest group
    # with the same baskets has them all.
    largest = F.max_by(F.struct(*names_of_columns[1:]), F.size("members"))
    return found.groupBy("key").agg(largest.alias("group")).select("group.*")
