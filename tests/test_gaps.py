"""Reports on recommendations, against plain Python over every stored posting.

Each profile is given made-up ranks and scores, so that no ranking has to run first.
"""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hirescope.plans import recommend as plans
from hirescope.sources.tables import read_table

SCORES = [0.0, 39.9, 40.0, 69.9, 70.0, 80.0, 99.5]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_reports_share_one_ranking_until_a_table_changes(spark, small_dir, tmp_path, monkeypatch):
    for name in ("job_postings", "candidate_profiles"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    runs, first = [], plans.saved_ranking(spark, small_dir)

    def rank(*_):
        runs.append(1)
        return first

    monkeypatch.setattr(plans, "ranked", rank)
    root = str(tmp_path)
    assert plans.run_tag_fit(spark, root).count() == plans.run_skill_gaps(spark, root).count() == first.count()
    assert len(runs) == 1
    plans.run_recommendation_report(spark, root, "2025-12-31")
    assert len(runs) == 2
    pq.write_table(pq.read_table(f"{root}/job_postings.parquet").slice(1), f"{root}/job_postings.parquet")
    plans.run_recommendation_metrics(spark, root)
    assert len(runs) == 3


def test_descriptions_are_cut_before_postings_are_shuffled(spark, small_dir):
    plan = plans.run_recommendation_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "substring(description" in plan.split("Join", 1)[1]
