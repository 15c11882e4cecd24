"""Legacy staging rows turned back into company documents. All cells are made
up for these tests."""

import pytest

from fundlens.plans import migration
from fundlens.schemas import TABLES
from fundlens.session import dataset_tag


def staged(spark, table, *rows):
    """Rows of a staging table; cells that are not given are '[null]'."""
    schema = TABLES[table]
    return spark.createDataFrame([tuple(row.get(name, "[null]") for name in schema.names) for row in rows], schema)


@pytest.fixture(scope="module")
def funding(spark):
    first = {"permalink": '["a"]', "raised_amount": "[5.50]", "funded_year": "[2012]"}
    return staged(
        spark,
        "staged_funding_rows",
        {**first, "person_permalink": '["p"]', "fin_permalink": "false"},
        {**first, "person_permalink": '["p"]', "fin_permalink": "false"},
        {**first, "raised_amount": "[5.5]", "comp_permalink": '["p"]', "fin_permalink": '["f"]'},
        {**first, "person_permalink": '[""]'},
        {"permalink": '["a"]', "person_permalink": None},
        {"permalink": '["a"]', "raised_amount": "5.5", "funded_year": "false"},
        {"permalink": '["a"]', "funded_year": "[2012]", "person_permalink": '["q"]'},
        {"permalink": '["b"]', "raised_amount": "[1]", "person_permalink": '[""]'},
        {"permalink": None, "raised_amount": "[1]", "person_permalink": '["p"]'},
        {"permalink": "false", "raised_amount": "[1]", "person_permalink": '["p"]'},
    )


def test_rounds_have_each_investor_once(funding):
    found = {
        row.permalink: {
            (r.raised_amount and float(r.raised_amount), r.funded_year): sorted(
                (kind, investor["permalink"]) for i in r.investments for kind, investor in i.asDict().items() if investor
            )
            for r in row.funding_rounds
        }
        for row in migration.staged_rounds(funding).collect()
    }
    assert found == {
        "a": {(5.5, 2012): [("company", "p"), ("financial_org", "f"), ("person", "p")], (None, None): [], (None, 2012): [("person", "q")]},
        "b": {(1.0, None): []},
    }


def test_rounds_are_moved_once_by_round_and_once_by_company(funding):
    plan = migration.staged_rounds(funding)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_companies_with_several_profiles_are_quarantined(spark, funding, tmp_path, monkeypatch):
    plans, write_table = {}, migration.write_table

    def noted(rows, name, root):
        plans[name.split("/")[0]] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write_table(rows, name, root)

    monkeypatch.setattr(migration, "write_table", noted)
    companies = staged(
        spark,
        "staged_company_rows",
        {"permalink": '["a"]', "company_name": '["A"]'},
        {"permalink": '["a"]', "company_name": '["A"]', "founded_year": "false"},
        {"permalink": '["c"]', "company_name": '["C"]'},
        {"permalink": '["c"]', "company_name": '["C"]'},
        {"permalink": '["c"]', "company_name": None},
        {"permalink": None, "company_name": '["D"]'},
        {"permalink": None, "company_name": '["E"]'},
    )
    companies.write.parquet(f"{tmp_path}/in/staged_company_rows.parquet")
    funding.write.parquet(f"{tmp_path}/in/staged_funding_rows.parquet")
    rows = migration.migrate_staged_companies(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert {(r.permalink, r.profiles, r.company_name, r.rounds, r.investments, r.raised) for r in rows} == {
        ("a", 1, "A", 3, 4, 5),
        ("b", 0, None, 1, 0, 1),
        ("c", 2, None, 0, 0, None),
    }
    quarantined = spark.read.parquet(f"{tmp_path}/out/ambiguous_staged_profiles/{dataset_tag(f'{tmp_path}/in')}").collect()
    assert sorted((r.permalink, r.company_name or "") for r in quarantined) == [("c", ""), ("c", "C")]
    # Which companies these are is known from the documents, not worked out from all profiles again.
    assert plans["ambiguous_staged_profiles"].count("Aggregate") == 1
