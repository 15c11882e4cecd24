"""Sinks and lookups: overwrite is idempotent, append keeps rows and fills
missing columns with typed NULLs, declared tables start empty, merged
commits read back, and type routing never falls back to another type."""

from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import flatten
from fundlens.plans.feed_jobs import upsert_company_documents
from fundlens.sources.documents import current_documents, lookup_docs_by_seed, lookup_docs_by_type
from fundlens.sources.sinks import (
    append_rows,
    commit_changes,
    commit_whole,
    create_table,
    latest_commit,
    merged_table,
    write_table,
)
from fundlens.sources.tables import read_table


def test_overwrite_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    root = str(tmp_path)
    write_table(df, "t", root)
    assert write_table(df, "t", root).count() == 2


def test_append_fills_missing_columns(spark, tmp_path):
    root = str(tmp_path)
    create_table(spark, "company_funding", schemas.COMPANY_FUNDING, root)
    part = spark.createDataFrame([("co", 5)], "permalink string, raised_amount bigint")
    out = append_rows(part, "company_funding", root, schemas.COMPANY_FUNDING)
    again = append_rows(part, "company_funding", root, schemas.COMPANY_FUNDING)
    assert out.schema.names == schemas.COMPANY_FUNDING.names
    rows = again.collect()
    assert len(rows) == 2 and all(r.funded_year is None and r.fin_permalink is None for r in rows)


def test_create_table_is_empty_with_schema(spark, tmp_path):
    t = create_table(spark, "investors", schemas.INVESTORS, str(tmp_path))
    assert t.count() == 0 and t.schema.names == ["investor", "investor_type"]


def test_merged_commits(spark, tmp_path):
    """Equal to a dictionary that takes each commit in turn: new, replaced and
    unknown keys, a commit of nothing, and one that is repeated."""
    path, expected, written = str(tmp_path / "merged"), {}, []
    schema = "k string, v int, kind string"
    assert latest_commit(spark, path) is None
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [], [("c", 3), (None, 3), ("b", None)], [("d", 4), ("a", 4)]]
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame([(k, v, "even" if (v or 0) % 2 == 0 else "odd") for k, v in batch], schema)
        for _ in range(2):
            commit_changes(rows, path, number, ["k"], partition_by=["kind"])
            expected |= dict(batch)
            table = merged_table(spark, path, ["k"], rows.schema)
            assert table.columns == ["k", "v", "kind"]
            assert sorted(map(repr, table.select("k", "v").collect())) == sorted(repr(r) for r in spark.createDataFrame(list(expected.items()), "k string, v int").collect())
            assert latest_commit(spark, path) == number
        written.append(sorted(p.name for p in (tmp_path / "merged" / "state=whole").glob("*")))
    # Whole states are written now and then only.
    assert written[0] == [] and 0 < len(written[-1]) < len(batches) - 1
    commit_whole(rows.limit(1), path, len(batches), partition_by=["kind"])
    assert merged_table(spark, path, ["k"], rows.schema).count() == 1


def test_merge_writes_only_what_changed(spark, sf001, tmp_path):
    first = upsert_company_documents(spark, sf001, str(tmp_path)).collect()
    again = upsert_company_documents(spark, sf001, str(tmp_path)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))
    (folder,) = (tmp_path / "current_company_documents").glob("*")
    assert [spark.read.parquet(f"{folder}/state=changed/commit={n}").count() for n in (0, 1)] == [len(first), 0]


def test_lookups(spark, sf001):
    companies = current_documents(read_table(spark, sf001, "company_docs"))
    persons = current_documents(read_table(spark, sf001, "person_docs"))
    orgs = current_documents(read_table(spark, sf001, "finorg_docs"))
    keys = companies.select("permalink").limit(3)
    assert lookup_docs_by_seed(companies, keys).count() == 3
    made_up = spark.createDataFrame([("no-such-key",)], "permalink string")
    assert lookup_docs_by_seed(companies, made_up).count() == 0
    investors = flatten.discover_investors(flatten.company_funding(companies))
    routed = lookup_docs_by_type(investors, persons, companies, orgs)
    for code, docs in routed.items():
        wanted = investors.where(F.col("investor_type") == code).select(F.col("investor").alias("permalink"))
        assert docs.select("permalink").subtract(wanted).count() == 0


def test_salted_join_equals_plain_join(spark):
    from fundlens.operators.metrics import salted_join

    # Made-up edges where one key holds most rows, plus a key with no match.
    big = spark.createDataFrame(
        [("hot", f"c{i}") for i in range(500)] + [("cold", "c1"), ("lonely", "c2")], "k string, other string"
    )
    small = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, "k", how).collect())
        for force in (True, False):
            salted = salted_join(big, small, "k", spread="other", how=how, force=force)
            assert plain == sorted(tuple(r) for r in salted.select("k", "other", "v").collect())


def test_unfinished_commit_does_not_count(spark, tmp_path):
    path = str(tmp_path / "merged")
    commit_changes(spark.range(3), path, 1, ["id"])
    unfinished = spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{path}/state=changed/commit=2")
    assert latest_commit(spark, path) == 1
    assert merged_table(spark, path, ["id"], spark.range(1).schema).count() == 3


def test_merge_reads_a_grown_snapshot(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "company_docs")
    data = tmp_path / "data"
    read_table(spark, sf001, "doc_feed").where("false").write.parquet(str(data / "doc_feed.parquet"))
    keys = [r.permalink for r in docs.select("permalink").where("permalink != ''").distinct().orderBy("permalink").limit(20).collect()]
    for known in (keys[:5], keys):
        docs.where(docs.permalink.isin(known)).write.mode("overwrite").parquet(str(data / "company_docs.parquet"))
        merged = upsert_company_documents(spark, str(data), str(tmp_path / "out"))
        assert sorted(r.permalink for r in merged.collect()) == sorted(known)
