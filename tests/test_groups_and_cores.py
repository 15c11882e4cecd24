"""Recurring syndicates, core numbers and names one typing error apart against
brute force, on the landed tables and on made-up small inputs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from fundlens.operators import cores
from fundlens.operators.cores import core_numbers
from fundlens.operators.spelling import one_error_apart
from fundlens.operators.syndicates import closed_groups
from fundlens.sources.documents import current_company_docs


def rounds_of(spark, folder):
    """(company, year, investors) of every round."""
    for doc in current_company_docs(spark, folder).collect():
        for listed in doc.funding_rounds or []:
            keys = [end and end.permalink for i in listed.investments or [] for end in (i.person, i.company, i.financial_org)]
            yield doc.permalink, listed.funded_year, frozenset(filter(None, keys))


def brute_force_groups(baskets, min_size, least):
    """Every shared set of some baskets is closed, and every closed one is shared."""
    shared, frontier = set(), set(baskets)
    while frontier:
        found = {a & b for a in frontier for b in baskets if len(a & b) >= min_size} - shared
        shared |= found
        frontier = found
    return {s: sum(s <= basket for basket in baskets) for s in shared if sum(s <= basket for basket in baskets) >= least}


def test_closed_groups_of_random_baskets():
    pick = random.Random(11)
    for _ in range(30):
        baskets = [frozenset(pick.sample("abcdefgh", pick.randrange(1, 7))) for _ in range(9)]
        found = [(group, len(places)) for group, places in closed_groups(baskets, 2) if group]
        assert len(found) == len(set(found))
        assert dict(found) == brute_force_groups(baskets, 1, 2)


def peeled(edges):
    """Core numbers by taking away the node with the fewest neighbours left."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    cores, level = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        level = max(level, len(near[node]))
        cores[node] = level
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_cores_of_a_clique_with_a_tail(spark):
    edges = [*combinations("abcde", 2), ("e", "f"), ("f", "g"), ("g", "h")]
    links = spark.createDataFrame(edges + [(b, a) for a, b in edges], "node string, other string")
    assert {r.node: r.core for r in core_numbers(links).collect()} == peeled(edges)


def one_error(a, b):
    if len(a) == len(b):
        places = [k for k in range(len(a)) if a[k] != b[k]]
        swapped = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
        return len(places) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_names_one_error_apart(spark):
    pick = random.Random(2)
    names = {"".join(pick.choice("abé 𝄞") for _ in range(pick.randrange(1, 6))) for _ in range(150)}
    left, right = sorted(names)[::2], sorted(names)[::3]
    frames = (spark.createDataFrame([(name,) for name in side] * 2, "name string") for side in (left, right))
    found = [tuple(r) for r in one_error_apart(*frames).collect()]
    assert sorted(found) == sorted((a, b) for a in left for b in right if one_error(a, b))


def test_core_rounds_move_numbers_only(spark, monkeypatch):
    """The names of nodes may be long, and every round would move them."""
    stored, keep = [], cores.checkpointed
    monkeypatch.setattr(cores, "checkpointed", lambda rows: stored.append(rows.dtypes) or keep(rows))
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], "node string, other string")
    assert {r.node: (r.neighbours, r.core) for r in core_numbers(links).collect()} == {"a": (1, 1), "b": (2, 1), "c": (1, 1)}
    assert stored and all(kind == "bigint" for columns in stored for _, kind in columns)
