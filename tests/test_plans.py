"""Plan shape: no Python evaluation or cartesian products in any job, top-k
reports use a bounded per-partition top-k, and scans read only the columns
and rows they need."""

import pytest

from catalog import WITH_SQL

from fundlens.plans import approx, company_reports, market


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_no_python_or_cartesian(spark, sf001, name):
    if name.startswith("stream_") or name == "feed_hourly_fetch_counts":
        pytest.skip("streaming jobs return their committed table")
    text = plan_text(WITH_SQL[name][0](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


@pytest.mark.parametrize(
    "job",
    [market.coinvestor_pairs, approx.profile_description_near_duplicates],
)
def test_pair_jobs_use_equi_joins(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_near_duplicates_read_the_documents_once(spark, sf001):
    """Each further reading would make the plan, and the memory it takes, several times larger."""
    text = plan_text(approx.profile_description_near_duplicates(spark, sf001))
    assert "FileScan" not in text and text.count("Exchange") <= 20


def test_reports_use_bounded_top_k(spark, sf001):
    for job in (company_reports.report_company_growth, company_reports.report_top_companies):
        assert "TakeOrderedAndProject" in plan_text(job(spark, sf001))


def test_scan_prunes_columns(spark, sf001):
    df = company_reports.parse_total_money_raised(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "funding_rounds" not in scan and "description" not in scan


def test_current_documents_thinned_before_shuffle(spark, sf001):
    text = plan_text(company_reports.report_flagged_companies(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_investor_growth_limits_ranks_per_partition(spark, sf001):
    from fundlens.plans import investor_reports

    df = investor_reports.report_investor_growth(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "dense_rank" in text and "WindowGroupLimit" in text


def test_investor_aggregates_are_partial_before_shuffle(spark, sf001):
    df = market.investor_reach(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text or "partial_min" in text


def test_pairs_are_keyed_by_round(spark, sf001):
    df = market.coinvestor_pairs(spark, sf001)
    df.collect()
    text = plan_text(df)
    join_lines = [line for line in text.splitlines() if "Join" in line and "round_index" in line]
    assert join_lines, "co-investor pairs must join on (company, round)"
