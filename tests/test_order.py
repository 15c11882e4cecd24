"""Ranked reports come back in rank order (per year for per-year leaders)."""

import pytest

from fundlens.plans import company_reports, investor_reports, market, staged


@pytest.mark.parametrize(
    "job",
    [
        company_reports.report_top_companies,
        company_reports.report_company_growth,
        investor_reports.report_top_investors,
        investor_reports.report_investor_growth,
        staged.staged_company_growth,
        staged.staged_top_investors,
        staged.staged_investor_growth,
    ],
)
def test_reports_in_rank_order(spark, sf001, job):
    ranks = [r["rank"] for r in job(spark, sf001).collect()]
    assert ranks and ranks == sorted(ranks)


@pytest.mark.parametrize("job", [market.top_companies_per_round_year, market.top_investors_per_year])
def test_per_year_leaders_in_order(spark, sf001, job):
    keys = [(r.funded_year, r["rank"]) for r in job(spark, sf001).collect()]
    assert keys == sorted(keys)
