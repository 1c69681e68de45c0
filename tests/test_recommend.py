"""The pruned Spark ranking equals a brute-force ranking over every pair in scope."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators import recommend as R
from hirescope.plans import recommend as plans
from hirescope.sources.tables import PROFILES, read_table

from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("mode", ["range", "zero"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ranking_equals_brute_force(spark, request, folder, mode):
    root = request.getfixturevalue(folder)
    ctx = plans.context(spark, root)
    got = sorted(tuple(r) for r in plans.ranked(spark, ctx, mode).collect())
    want = sorted(brute.recommend(_rows(read_table(spark, root, "job_postings")),
                                  _rows(read_table(spark, root, "candidate_profiles")), mode))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b


def test_profile_with_no_shared_term_still_gets_its_rows(spark, small_dir):
    # Made-up profile whose skills and role share no term with any posting.
    profiles = spark.createDataFrame(
        [(1, None, ["Zzqx"], "Qqzv", "fresher", "Pune", None, 10, None)], PROFILES)
    jobs = read_table(spark, small_dir, "job_postings")
    prepared = R.prepare_profiles(profiles)
    corpus = R.recent_corpus(jobs)
    index = R.fit_scopes(prepared, corpus)
    rows = R.recommend(prepared, corpus, index).collect()
    scoped = R.scope_members(corpus, prepared.select("scope")).count()
    assert len(rows) == min(10, scoped)
    assert all(r.text_score == 0.0 for r in rows)


def test_ranking_plan_has_no_cartesian_product(spark, small_dir):
    ctx = plans.context(spark, small_dir)
    plan = plans.ranked(spark, ctx)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_candidates_are_shuffled_once(spark, small_dir):
    plan = plans.ranked(spark, plans.context(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(sid" in line]
    assert dealt and not any("job_id" in line for line in dealt)


def test_equal_query_vectors_meet_the_postings_once(spark):
    words = ["python sql", "sql python", "Python  SQL zzz", "java"]
    queries = spark.createDataFrame([(i, "all", text) for i, text in enumerate(words)],
                                    "qid long, scope string, query_text string")
    vocabulary = spark.createDataFrame([("all", t, 1.0) for t in ("python", "sql", "java")],
                                       "scope string, term string, idf double")
    counts, members = R.distinct_vectors(queries, vocabulary)
    assert {(r.qid, r.vid) for r in members.collect()} == {(0, 0), (1, 0), (2, 0), (3, 3)}
    assert sorted((r.vid, r.term) for r in counts.collect()) == [(0, "python"), (0, "sql"), (3, "java")]
