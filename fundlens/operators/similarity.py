"""Set similarity at scale: MinHash signatures, LSH banding for candidate
pairs, and exact Jaccard verification of the candidates.

Sets that may be arbitrarily large (the companies of an investor named in a
large share of all rounds) are given as member rows ``(id, member)`` and never
gathered into one row: the signature is a per-seed ``min`` aggregation
(code-generated and partially aggregated before the shuffle), and the exact
intersection of a candidate pair is counted with joins.  Sets that come out of
one row anyway (the word shingles of a text) stay arrays, which saves moving
their members.

Candidate pairs come from equal LSH bands: with ``rows`` minhashes per band
and ``bands`` bands, a pair of similarity J becomes a candidate with
probability 1 - (1 - J^rows)^bands.  Candidates are then scored exactly,
so every reported similarity is exact; only recall is probabilistic.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.metrics import salted_join


# The chance that a pair at the least similarity asked for is no candidate.
MISSED = 5e-7
# Members whose hashes are worked out at once.
AT_ONCE = 4096


def bands_for(least: float, rows: int) -> int:
    """How many bands of ``rows`` minhashes find pairs from this similarity on,
    but for a share of ``MISSED`` at most."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(least, 0.99) ** rows)))


def _seeded_hash(value: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), value)


def signatures_from_members(members: DataFrame, id_col: str, member_col: str, num_hashes: int) -> DataFrame:
    """(id, n, sig: array<bigint>): the number of the set's distinct members, each
    given once, and sig[i] = min over members of h_i(member)."""
    hashed = members.select(
        id_col, *[_seeded_hash(F.col(member_col), i).alias(f"h{i}") for i in range(num_hashes)]
    )
    minima = [F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)]
    sig = hashed.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"), *minima)
    return sig.select(id_col, "n", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def signatures_from_sets(sets: DataFrame, id_col: str, set_col: str, num_hashes: int) -> DataFrame:
    """(id, n, sig: array<bigint>) like ``signatures_from_members``, of sets that
    are arrays of distinct texts, none of them empty."""
    draw = np.random.default_rng(num_hashes)
    factors, shifts = (draw.integers(1 << 64, size=num_hashes, dtype=np.uint64) for _ in range(2))
    factors |= np.uint64(1)

    def minima_of(hashes: np.ndarray) -> np.ndarray:
        parts = np.split(hashes.astype(np.uint64), range(AT_ONCE, len(hashes), AT_ONCE))
        # The upper half of a product depends on all bits of the hash.
        return np.min([((part[:, None] * factors + shifts) >> np.uint64(32)).min(axis=0) for part in parts], axis=0).astype(np.int64)

    @F.pandas_udf("array<bigint>")
    def minima(hashes: pd.Series) -> pd.Series:
        return hashes.map(minima_of)

    hashes = F.transform(set_col, lambda member: F.xxhash64(member))
    return sets.select(id_col, F.size(set_col).cast("bigint").alias("n"), minima(hashes).alias("sig"))


def lsh_candidates(signatures: DataFrame, id_col: str, bands: int, rows: int, least: float) -> DataFrame:
    """Distinct candidate pairs (a, b), a < b, that agree on all ``rows``
    minhashes of at least one band.

    Two sets can only reach the similarity ``least`` if the smaller one has that
    share of the larger one's members; other pairs are dropped where they meet."""
    keys = [F.xxhash64(F.lit(band), F.slice("sig", band * rows + 1, rows)) for band in range(bands)]
    banded = signatures.select(id_col, "n", F.explode(F.array(*keys)).alias("key"))
    left, right = banded.toDF("a", "na", "key"), banded.toDF("b", "nb", "key")
    alike = F.least("na", "nb") >= F.lit(str(least)).cast("decimal(12,10)") * F.greatest("na", "nb")
    return left.join(right, "key").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def exact_jaccard_members(candidates: DataFrame, members: DataFrame, id_col: str, member_col: str,
                          sizes: DataFrame) -> DataFrame:
    """Exact Jaccard of candidate pairs over member rows.

    ``sizes``: (id, n) distinct member counts.  The intersection is counted
    by joining each candidate with the members of ``a`` and keeping those
    that are also members of ``b``."""
    m = members.select(F.col(id_col).alias("id"), F.col(member_col).alias("m")).distinct()
    # Members of one id can be a large share of all rows (a very active
    # investor): spread them with a salted join against the candidate pairs
    # (each a-key has few candidates, repeated once per salt).
    inter = (
        salted_join(m.withColumnRenamed("id", "a"), candidates, "a", spread="m")
        .join(m.withColumnRenamed("id", "b"), ["b", "m"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    na = sizes.select(F.col(id_col).alias("a"), F.col("n").alias("na"))
    nb = sizes.select(F.col(id_col).alias("b"), F.col("n").alias("nb"))
    scored = candidates.join(inter, ["a", "b"], "left").join(na, "a").join(nb, "b")
    inter_n = F.coalesce(F.col("inter"), F.lit(0))
    return scored.select(
        "a", "b", (inter_n / (F.col("na") + F.col("nb") - inter_n)).cast("double").alias("jaccard")
    )


def exact_jaccard_sets(candidates: DataFrame, sets: DataFrame, id_col: str, source: str, members: Callable[[Column], Column]) -> DataFrame:
    """Exact Jaccard of candidate pairs whose sets are each made from one value:
    only the ``source`` column moves to the pairs, where ``members`` turns it into
    an array of distinct members."""
    pairs = candidates
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col(id_col).alias(end), F.col(source).alias(f"of_{end}")), end)
    pairs = pairs.select("a", "b", members(F.col("of_a")).alias("set_a"), members(F.col("of_b")).alias("set_b"))
    pairs = pairs.select("a", "b", F.size("set_a").alias("na"), F.size("set_b").alias("nb"), F.size(F.array_intersect("set_a", "set_b")).alias("both"))
    return pairs.select("a", "b", (F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))).cast("double").alias("jaccard"))
