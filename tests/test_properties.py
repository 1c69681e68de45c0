"""Properties: replaying a batch changes nothing; results do not depend on partitioning."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hirescope.operators import activity as A
from hirescope.operators import ingest as I
from hirescope.operators import market as M
from hirescope.sources.pages import page_items, read_pages
from hirescope.sources.tables import read_jobs, read_table, table_path

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    stored = read_jobs(spark, small_dir)
    pages = read_pages(spark, table_path(small_dir, "fetched_pages"))
    batch = I.dedupe_last(I.conform_jobs(I.flatten_postings(page_items(pages)), AS_OF))
    recent = batch.filter(F.col("posted_date") >= datetime(2025, 10, 3))
    once = spark.createDataFrame(I.apply_batch(stored, recent, AS_OF).collect(), stored.schema)
    twice = I.apply_batch(once, recent, AS_OF)
    assert _rows(twice) == _rows(once)


@pytest.mark.parametrize("report", [
    lambda j: M.salary_trends(j, "location"), lambda j: M.top_skills(j),
    lambda j: M.city_summary(j, AS_OF), lambda j: M.skill_demand_by_city(j),
    lambda j: M.role_catalog(j), lambda j: M.market_overview(j),
    lambda j: M.salary_by_city(j), lambda j: M.latest_jobs(j, 50)])
def test_market_reports_ignore_partitioning(spark, odd_dir, report):
    jobs = read_jobs(spark, odd_dir)
    assert _rows(report(jobs.repartition(1))) == _rows(report(jobs.repartition(7, "location")))


def test_bookmark_state_ignores_partitioning(spark, odd_dir):
    events = read_table(spark, odd_dir, "bookmark_events")
    assert (_rows(A.saved_job_state(events.repartition(1)))
            == _rows(A.saved_job_state(events.repartition(5, "event_id"))))


def test_dedupe_ignores_partitioning(spark, odd_dir):
    pages = read_pages(spark, table_path(odd_dir, "fetched_pages"))
    conformed = I.conform_jobs(I.flatten_postings(page_items(pages)), AS_OF)
    assert (_rows(I.dedupe_last(conformed.repartition(1)))
            == _rows(I.dedupe_last(conformed.repartition(6, "job_id"))))


@pytest.mark.parametrize("n", [1, 7, 50, 299, 300, 301])
def test_latest_jobs_equals_a_plain_sort(spark, small_dir, n):
    jobs = read_jobs(spark, small_dir)
    rows = sorted(jobs.select("job_id", "posted_date").collect(),
                  key=lambda r: (-r.posted_date.timestamp(), r.job_id))[:n]
    got = M.latest_jobs(jobs, n).orderBy("rank").collect()
    assert [(r.rank, r.job_id) for r in got] == [(i + 1, r.job_id) for i, r in enumerate(rows)]
