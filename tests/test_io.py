"""Sources and sinks: JSON document scans, the legacy cell export law,
quarantine splits and the per-kind documents of the ingested feed."""

import pytest
from pyspark.sql import functions as F

from fundlens.functions.json_cells import unwrap_decimal, unwrap_int, unwrap_string
from fundlens.operators import flatten
from fundlens.plans import feed_jobs, staged
from fundlens.schemas import TABLES
from fundlens.sources.documents import current_company_docs, scan_json_docs
from fundlens.sources.tables import read_table


def test_scan_json_docs_round_trip(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "company_docs")
    path = str(tmp_path / "company_json")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    docs.write.option("ignoreNullFields", "false").option("timestampFormat", micros).json(path)
    back = scan_json_docs(spark, path, "company", timestamp_format=micros)
    assert back.schema == docs.schema
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_scan_json_docs_fails_on_malformed(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # A made-up truncated document.
    (path / "part-0.json").write_text('{"permalink": "a", "name": "A"}\n{"permalink": "b", "name": \n')
    with pytest.raises(Exception):
        scan_json_docs(spark, str(path), "company").collect()


def test_export_cells_unwrap_to_document_values(spark, odd):
    exported = staged.export_staged_funding_cells(spark, odd)
    inv = flatten.round_investments(flatten.funding_rounds(current_company_docs(spark, odd)))
    expected = inv.select(
        "permalink", "round_index", "investment_index", "raised_amount", "funded_year",
        "person_permalink", "comp_permalink", "fin_permalink",
    )
    back = exported.select(
        unwrap_string(F.col("permalink")).alias("permalink"),
        "round_index",
        "investment_index",
        unwrap_decimal(F.col("raised_amount")).cast("decimal(20,2)").alias("raised_amount"),
        unwrap_int(F.col("funded_year")).alias("funded_year"),
        unwrap_string(F.col("person_permalink")).alias("person_permalink"),
        unwrap_string(F.col("comp_permalink")).alias("comp_permalink"),
        unwrap_string(F.col("fin_permalink")).alias("fin_permalink"),
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    cells = exported.select("permalink", "person_permalink").collect()
    assert all(all(ord(ch) < 128 for ch in c) for r in cells for c in r)


def test_ingested_feed_by_kind(spark, odd):
    outcomes = feed_jobs.ingest_doc_feed(spark, odd)
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    quarantined = feed_jobs.feed_quarantine(spark, odd).count()
    assert quarantined == sum(v for k, v in counts.items() if k != "ok")
    docs = feed_jobs.feed_documents(spark, odd, "company")
    assert {*docs.columns} == {*TABLES["company_docs"].names, "response_id"}
    assert "degrees" in feed_jobs.feed_documents(spark, odd, "person").columns
    ok_company = outcomes.where((F.col("outcome") == "ok") & (F.col("kind") == "company")).count()
    assert docs.count() == ok_company
    assert docs.where(F.col("permalink").isNull() | (F.col("permalink") == "")).count() == 0
