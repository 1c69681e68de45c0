"""Text index persistence failures, table clearing and the literal search mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators import ingest as I
from hirescope.operators import market as M
from hirescope.operators import recommend as R
from hirescope.sources.tables import JOB_COLUMNS, read_jobs


def test_clear_empties_the_table_and_keeps_columns(spark, small_dir):
    cleared = I.expire_jobs(read_jobs(spark, small_dir), clear=True)
    assert cleared.columns == JOB_COLUMNS and cleared.count() == 0


def test_contains_mode_is_a_literal_substring(spark, small_dir):
    jobs = read_jobs(spark, small_dir)
    literal = M.search_jobs(jobs, "(", mode="contains").count()
    expected = jobs.filter(F.col("location").contains("(")).count()
    assert literal == expected
    got = {r.job_id for r in M.search_jobs(jobs, "PUNE", mode="contains").collect()}
    want = {r.job_id for r in jobs.collect() if r.location and "pune" in r.location.lower()}
    assert got == want
