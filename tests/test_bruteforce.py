"""Jobs whose results SQL cannot state exactly, checked against brute-force
Python over the same rows (small data), against stated error bounds, or by
held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import flatten, graph, similarity
from fundlens.plans import approx, models
from fundlens.sources.documents import current_company_docs, current_finorg_docs, current_person_docs


def edges_of(spark, data_dir):
    e = flatten.investment_edges(current_company_docs(spark, data_dir))
    return [tuple(r) for r in e.select("permalink", "round_index", "investor", "amount", "funded_year").collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_investors(spark, data_dir):
    exact = defaultdict(set)
    for _, _, investor, _, year in edges_of(spark, data_dir):
        if investor is not None and year is not None:
            exact[year].add(investor)
    got = {r.funded_year: r.investors for r in approx.approx_distinct_investors_per_year(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for year, keys in exact.items():
        n = len(keys)
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles(spark, data_dir):
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir)).select(
        "funded_year", F.col("raised_amount").cast("bigint").alias("a")
    )
    per_year = defaultdict(list)
    for y, a in rounds.collect():
        if y is not None and a is not None:
            per_year[y].append(a)
    got = approx.approx_round_amount_quantiles(spark, data_dir).collect()
    assert {r.funded_year for r in got} == set(per_year)
    for r in got:
        values = sorted(per_year[r.funded_year])
        n = len(values)
        assert r.rounds == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be an actual amount"
            assert min(abs(k - target) for k in ranks) <= tol


def test_heavy_investors(spark, data_dir):
    counts = Counter(inv for _, _, inv, _, _ in edges_of(spark, data_dir) if inv is not None)
    n = sum(counts.values())
    got = {r.investor: r for r in approx.approx_heavy_investors(spark, data_dir, share=0.01).collect()}
    for inv, c in counts.items():
        if c >= 0.01 * n:
            assert inv in got
        if c < 0.005 * n:
            assert inv not in got
    for inv, r in got.items():
        assert abs(r.mentions - counts[inv]) <= 0.001 * n
        assert abs(r.share_of_all - r.mentions / n) < 1e-12


def _components_brute(companies, edges):
    parent = {c: c for c in companies}
    inv_first = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, i in edges:
        if i in inv_first:
            a, b = find(c), find(inv_first[i])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            inv_first[i] = c
    groups = defaultdict(list)
    for c in companies:
        groups[find(c)].append(c)
    out = {}
    for members in groups.values():
        m = min(members)
        for c in members:
            out[c] = (m, len(members))
    return out


def test_pagerank_of_a_very_large_round(spark):
    """5,000 members of one group and one more link: 25 million pairs, none built."""
    members = spark.range(5000).selectExpr("0 as group", "id as node").union(spark.sql("select 1, id from range(2)"))
    scores = {r.node: r.score for r in graph.shared_group_pagerank(members).collect()}
    assert len(scores) == 5000 and abs(sum(scores.values()) - 1.0) < 1e-9
    assert abs(scores[0] - scores[1]) < 1e-15 and scores[0] > scores[2]
    assert max(scores[n] for n in range(2, 5000)) - min(scores[n] for n in range(2, 5000)) < 1e-15


def test_partners_and_unknown_years_of_clustered_investors(spark, sf001):
    partners, dated = defaultdict(set), defaultdict(list)
    rounds = defaultdict(set)
    for company, place, investor, _, year in edges_of(spark, sf001):
        if investor is not None:
            rounds[company, place].add(investor)
            dated[investor].append(year)
    for members in rounds.values():
        for investor in members:
            partners[investor] |= members
    docs = (current_company_docs(spark, sf001), current_person_docs(spark, sf001), current_finorg_docs(spark, sf001))
    for row in models.investor_features(*docs).collect():
        assert abs(math.exp(row.log_coinvestors) / len(partners[row.investor]) - 1) < 0.05
        assert row.undated == float(all(year is None for year in dated[row.investor]))
        assert row.first_year > 1900


def _jaccard_brute(sets, min_size=3):
    keys = sorted(k for k, s in sets.items() if len(s) >= min_size)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def _check_similar_pairs(got, brute, hi=0.6, lo=0.4):
    for pair, j in brute.items():
        if j >= hi:
            assert pair in got, pair
    for pair, j in got.items():
        assert brute.get(pair, 0.0) >= lo
        assert abs(j - brute[pair]) <= 0.1


def test_similar_portfolios_made_up_overlaps(spark):
    # Made-up investors: i0..i5 share most companies, i6 is unrelated.
    base = [f"c{k}" for k in range(10)]
    portfolios = {
        "i0": base, "i1": base[:9], "i2": base[:8] + ["x1"], "i3": base[:6] + ["x2", "x3"],
        "i4": base[:5] + ["y1", "y2", "y3", "y4", "y5"], "i5": base[:3] + ["z1", "z2", "z3"],
        "i6": ["w1", "w2", "w3", "w4"],
    }
    members = spark.createDataFrame([(i, c) for i, cs in portfolios.items() for c in cs], "investor string, company string")
    sizes = members.groupBy("investor").agg(F.count(F.lit(1)).alias("n"))
    sigs = similarity.signatures_from_members(members, "investor", "company", 150)
    cands = similarity.lsh_candidates(sigs, "investor", 50, 3, least=0.4)
    scored = similarity.exact_jaccard_members(cands, members, "investor", "company", sizes)
    got = {(r.a, r.b): r.jaccard for r in scored.where(F.col("jaccard") >= 0.6).collect()}
    brute = _jaccard_brute({k: set(v) for k, v in portfolios.items()})
    _check_similar_pairs(got, brute)
    assert ("i0", "i1") in got and abs(got[("i0", "i1")] - 0.9) < 1e-12


def test_pagerank_of_a_long_chain_takes_few_rounds(spark):
    # Made-up nodes, each in a group with the next one.
    count = 40
    links = [[k for k in (node - 1, node + 1) if 0 <= k < count] for node in range(count)]
    expected = [1 / count] * count
    for _ in range(300):
        expected = [0.15 / count + 0.85 * sum(expected[k] / len(links[k]) for k in near) for near in links]
    members = spark.createDataFrame([(k, node) for k in range(count - 1) for node in (k, k + 1)], "group int, node int")
    found = {r.node: r.score for r in graph.shared_group_pagerank(members, max_rounds=50).collect()}
    assert [found[node] for node in range(count)] == pytest.approx(expected, abs=1e-9)


def test_description_near_duplicates_made_up(spark, tmp_path):
    # Made-up descriptions: a, b are near copies; c shares a few words.
    text = ("Builds solar inverters and battery storage for homes and small offices across the northern "
            "region with a network of certified installers and long warranties on every unit sold")
    rows = [("a", text), ("b", text + " today"), ("c", "Builds solar inverters for cars"), ("d", None), ("e", ""),
            ("f", "Same words, same order: a made-up copy."), ("g", "same words same order a made up copy"),
            ("h", "SAME words same order -- a made up copy")]
    docs = [{"permalink": k, "name": k, "homepage_url": None, "blog_url": None, "description": d,
             "number_of_employees": None, "founded_day": None, "founded_year": None, "founded_month": None,
             "total_money_raised": None, "funding_rounds": None, "investments": None, "fetched_at": None}
            for k, d in rows]
    folder = tmp_path / "docs"
    folder.mkdir()
    spark.createDataFrame(docs, schemas.COMPANY_DOC).write.parquet(str(folder / "company_docs.parquet"))
    spark.createDataFrame([], schemas.FINORG_DOC).write.parquet(str(folder / "finorg_docs.parquet"))
    got = sorted((r.entity_a, r.entity_b, round(r.jaccard, 6))
                 for r in approx.profile_description_near_duplicates(spark, str(folder)).collect())
    shingles_a = len(text.split()) - 2
    # Identical texts are reported against their group's representative (f).
    assert got == [
        ("company/a", "company/b", round(shingles_a / (shingles_a + 1), 6)),
        ("company/f", "company/g", 1.0),
        ("company/f", "company/h", 1.0),
    ]


def test_description_just_similar_enough(spark, tmp_path):
    # Made-up descriptions that share 16 of 20 shingles, and no band among the first 20.
    words = [f"w1127x{k}" for k in range(22)]
    docs = [dict.fromkeys(schemas.COMPANY_DOC.names) | {"permalink": key, "description": " ".join(words[:18] + end)}
            for key, end in (("a", words[18:20]), ("b", words[20:]))]
    spark.createDataFrame(docs, schemas.COMPANY_DOC).write.parquet(str(tmp_path / "company_docs.parquet"))
    spark.createDataFrame([], schemas.FINORG_DOC).write.parquet(str(tmp_path / "finorg_docs.parquet"))
    found = approx.profile_description_near_duplicates(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("company/a", "company/b", 0.8)]


def test_forecast_beats_majority_on_held_out_year(spark, sf01):
    feats = models.company_year_features(current_company_docs(spark, sf01), 2013)
    result = models.train_raise_forecast(feats, 2013)
    assert result.holdout_auc > 0.6
    assert result.holdout_accuracy > result.baseline_accuracy
    preds = result.predictions
    companies = sorted(r.permalink for r in current_company_docs(spark, sf01).select("permalink").collect())
    assert sorted(r.permalink for r in preds.select("permalink").collect()) == companies
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_investor_clusters(spark, sf001):
    from pyspark.ml.evaluation import ClusteringEvaluator

    feats = models.investor_features(
        current_company_docs(spark, sf001), current_person_docs(spark, sf001), current_finorg_docs(spark, sf001)
    )
    model, assigned = models.cluster_investors(feats, k=4)
    investors = {r[0] for r in flatten.investment_edges(current_company_docs(spark, sf001))
                 .where(F.col("investor").isNotNull()).select("investor").distinct().collect()}
    rows = assigned.select("investor", "cluster").collect()
    assert {r.investor for r in rows} == investors and len(rows) == len(investors)
    assert {r.cluster for r in rows} <= set(range(4))
    score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(assigned)
    assert score > 0.0


def test_distinct_sketch_exact_when_small(spark):
    # Made-up investor keys in groups of 1..150 distinct values, plus larger groups.
    sizes = list(range(1, 151)) + [1000, 5000]
    rows = [(g, f"investor-{g}-{i}") for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, investor string")
    est = {
        r.g: r.e
        for r in df.groupBy("g")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("investor", approx.DISTINCT_LG_K)).alias("e"))
        .collect()
    }
    for g, n in enumerate(sizes):
        if n < 100:
            assert est[g] == n
        else:
            assert abs(est[g] - n) <= 0.05 * n


def test_description_near_duplicates_on_data(spark, data_dir):
    import regex

    def words(text):
        return [w for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w] if text else []

    def shingle_set(ws):
        return {" ".join(ws[i:i + 3]) for i in range(max(len(ws) - 2, 1))}

    docs = {}
    for t, prefix in (("company_docs", "company/"), ("finorg_docs", "financial-organization/")):
        current = current_company_docs(spark, data_dir) if t == "company_docs" else current_finorg_docs(spark, data_dir)
        for r in current.select("permalink", "description").collect():
            ws = words(r.description)
            if ws:
                docs[prefix + r.permalink] = ws
    by_text = defaultdict(list)
    for entity, ws in docs.items():
        by_text[tuple(ws)].append(entity)
    expected = set()
    reps = {}
    for ws, members in by_text.items():
        rep = min(members)
        reps[rep] = shingle_set(list(ws))
        expected |= {(rep, m) for m in members if m != rep}
    names = sorted(reps)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            inter = len(reps[a] & reps[b])
            if inter and inter / len(reps[a] | reps[b]) >= 0.8:
                expected.add((a, b))
    got = {(r.entity_a, r.entity_b) for r in approx.profile_description_near_duplicates(spark, data_dir).collect()}
    assert got == expected
