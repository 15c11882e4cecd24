"""Hand-written documents and cells, made up for these tests, with the rows
that the history, fetch planning and cleanup audit jobs must return."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.plans.cleanup_audit import legacy_cleanup_damage
from fundlens.plans.document_history import company_profile_history, plan_next_fetches
from fundlens.plans.incremental_loads import append_new_company_versions
from fundlens.plans.refresh import funding_known_over_time
from fundlens.schemas import TABLES


def day(month, number=1):
    return dt.datetime(2013, month, number, tzinfo=dt.timezone.utc)


def write(spark, folder, **tables):
    for name in TABLES:
        schema = TABLES[name]
        rows = [tuple(row.get(field) for field in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def response(number, fetched_at, body, key="a", status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"response_id": number, "kind": "company", "requested_key": key, "fetched_at": fetched_at, "http_status": status, "body": text}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    backer = {"person": {"permalink": "p"}, "company": None, "financial_org": None}
    landed = {"permalink": "a", "name": "A", "fetched_at": day(1)}
    return write(
        spark,
        tmp_path_factory.mktemp("documents") / "tables",
        company_docs=[
            landed,
            landed,
            {**landed, "fetched_at": day(2), "name": "overruled"},
            {"permalink": "b", "name": "B", "fetched_at": day(12), "funding_rounds": [(None, 2012, [backer])]},
        ],
        doc_feed=[
            response(1, day(2), {"permalink": "a", "name": "older response"}),
            response(2, day(2), {"permalink": "a", "name": "A"}),
            response(3, day(3), {"permalink": "a", "name": "A2"}),
            response(4, day(4), {"permalink": "a", "name": "A"}),
            response(5, day(5), '{"permalink": "a", "name": "cut off"'),
            response(6, day(12), "", key=" C\t", status=500),
        ],
        seed_lists=[{"list_name": "s", "permalink": key, "added_at": day(1)} for key in ("a", "\tc ", "d", " ")],
        staged_company_rows=[
            {"permalink": '["a"]', "company_name": '["caf\\u00e9"]', "founded_year": "[2012]", "founded_day": "[null]", "blog_url": "[null]"},
            {"permalink": '["b"]', "company_name": '["x"]', "founded_year": "false"},
        ],
    )


def test_history_joins_equal_neighbours_and_keeps_returning_values(spark, folder):
    rows = company_profile_history(spark, folder).where("permalink = 'a'").orderBy("valid_from").collect()
    assert [(r.name, r.versions, r.valid_from.month, r.valid_to and r.valid_to.month) for r in rows] == [
        ("A", 2, 1, 3),
        ("A2", 1, 3, 4),
        ("A", 1, 4, None),
    ]


def test_fetch_plan_names_each_reason(spark, folder):
    rows = plan_next_fetches(spark, folder).collect()
    assert {(r.kind, r.key, r.reason) for r in rows} == {
        ("company", "a", "stale"),
        ("company", "c", "failed"),
        ("company", "d", "new"),
        ("person", "p", "new"),
    }
    assert len(rows) == 4


def test_cleanup_audit_counts_damaged_cells(spark, folder):
    rows = {(r.table_name, r.column_name): (r.cells, r.damaged, r.null_as_text) for r in legacy_cleanup_damage(spark, folder).collect()}
    company = {column: counts for (table, column), counts in rows.items() if table == "staged_company_rows"}
    assert company["permalink"] == (2, 0, 0)
    assert company["company_name"] == (2, 1, 0)
    assert company["founded_year"] == (2, 1, 1)
    assert company["founded_day"] == (2, 0, 0)
    assert company["blog_url"] == (2, 1, 1)
    assert rows["staged_portfolio_rows", "investment_amt"] == (0, 0, 0)


def test_cleanup_audit_decodes_each_cell_once(spark, folder):
    plan = legacy_cleanup_damage(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    decoding = [line for line in plan.splitlines() if "from_json" in line]
    assert len(decoding) == 4 and not any("damaged" in line or "<=>" in line for line in decoding)


def test_incremental_load_stores_each_version_once(spark, folder, tmp_path):
    def load():
        rows = append_new_company_versions(spark, folder, str(tmp_path)).orderBy("permalink", "fetched_at").collect()
        return [(r.permalink, r.fetched_at.month, r.source, r.company_name, r.rounds, r.funding_rows) for r in rows]

    expected = [
        ("a", 1, "snapshot", "A", 0, 0),
        ("a", 2, "snapshot", "overruled", 0, 0),
        ("a", 3, "feed", "A2", 0, 0),
        ("a", 4, "feed", "A", 0, 0),
        ("b", 12, "snapshot", "B", 1, 1),
    ]
    assert load() == expected
    assert load() == expected


def test_known_funding_follows_the_current_documents(spark, tmp_path):
    first = {"permalink": "a", "fetched_at": day(1), "funding_rounds": [(Decimal(5), 2011, None), (Decimal(1), None, None)]}
    unknown = {"permalink": "b", "fetched_at": day(2, 3), "funding_rounds": [(None, 2011, None), (None, 2011, []), (None, None, None)]}
    later = {"permalink": "a", "funding_rounds": [{"raised_amount": 10.9, "funded_year": 2011}, {"funded_year": 2012}]}
    folder = write(
        spark,
        tmp_path / "tables",
        company_docs=[first, first, {**first, "fetched_at": day(1, 20)}, unknown, unknown],
        doc_feed=[
            response(1, day(1, 20), later),
            response(1, day(1, 20), later),
            response(2, day(3), {"permalink": "a"}),
            response(3, day(5), {"permalink": "c", "funding_rounds": []}, key="c"),
        ],
    )
    known = funding_known_over_time(spark, folder)
    month = F.month("known_at").alias("month")
    assert {tuple(r) for r in known.select(month, "funded_year", "rounds", "companies", "amount").collect()} == {
        (2, 2011, 1, 1, 10),
        (2, 2012, 1, 1, None),
        (3, 2011, 3, 2, 10),
        (3, 2012, 1, 1, None),
        *((number, 2011, 2, 1, None) for number in (4, 5, 6)),
    }
    # The documents have been worked through once, for the monthly changes that this reads.
    assert "parquet" not in known._jdf.queryExecution().optimizedPlan().toString().lower()
    assert funding_known_over_time(spark, write(spark, tmp_path / "empty")).count() == 0
