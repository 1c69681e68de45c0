"""Plan shape: filters reach the scan, columns are pruned, no Python UDF in hot paths."""

from __future__ import annotations

import re

import pytest

from hirescope.plans import dashboard, ingest, market


def _plan(df) -> str:
    """The formatted physical plan, with full scan details."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", [market.run_filter_recent, market.run_best_paid_titles,
                                 market.run_city_summary, market.run_market_overview])
def test_look_back_reaches_the_parquet_scan(spark, small_dir, job):
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", _plan(job(spark, small_dir)))
    assert any("GreaterThanOrEqual(posted_date," in p for p in pushed)


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    plan = _plan(market.run_top_companies(spark, small_dir))
    assert "ReadSchema: struct<company:string>" in plan


@pytest.mark.parametrize("job", [market.run_role_distribution, market.run_skill_salary,
                                 ingest.run_flatten_postings, ingest.run_fetch_quality_report,
                                 
                                 dashboard.run_dashboard_report])
def test_no_python_udf_or_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_market_aggregates_stay_in_generated_code(spark, small_dir):
    plan = _plan(market.run_salary_by_city(spark, small_dir))
    assert "HashAggregate" in plan and "ObjectHashAggregate" in plan
