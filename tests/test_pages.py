"""Deep pages of the postings hold what a full sort puts there."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators.market import days_of_page, page_jobs
from hirescope.sources.tables import read_jobs


@pytest.mark.parametrize("page, limit", [(1, 20), (2, 20), (7, 13), (300, 1), (3, 120), (4, 100), (5, 100), (900, 20)])
def test_pages_equal_a_full_sort(spark, small_dir, page, limit):
    jobs = read_jobs(spark, small_dir).select(
        "job_id", F.when(F.crc32("job_id") % 9 > 0, F.col("posted_date")).alias("posted_date"))
    rows = sorted(jobs.collect(), key=lambda r: (r.posted_date is None, -r.posted_date.timestamp() if r.posted_date else 0, r.job_id))
    start = (page - 1) * limit
    found = sorted(page_jobs(jobs, page, limit).collect())
    assert [(r["rank"], r.job_id) for r in found] == [
        (start + i + 1, r.job_id) for i, r in enumerate(rows[start:start + limit])]
    assert all((r.total, r.pages) == (len(rows), -(-len(rows) // limit)) for r in found)


def test_a_deep_page_reads_only_its_days(spark, small_dir):
    jobs = read_jobs(spark, small_dir)
    near, before = days_of_page(jobs, 200, 20)
    assert 180 < before + near.count() < jobs.count() and 0 < before <= 200
    assert "GreaterThanOrEqual(posted_date" in near._jdf.queryExecution().toString()
