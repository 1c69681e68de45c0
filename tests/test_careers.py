"""Moves between roles and chat answers, against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from hirescope.functions.rules import INTENT_RULES, ROLE_RULES
from hirescope.operators.careers import chat_answers, role_transitions
from hirescope.plans import market
from hirescope.sources.tables import MESSAGES, read_jobs, read_table

from tests import brute

ROLES = {label for label, *_ in ROLE_RULES}


def _role(title, skills):
    label = brute.role(title, skills)
    return label if label in ROLES else None


def _tokens(job):
    return [s.strip() for s in (job.skills or "").split(",") if s.strip()]


def _pay(jobs):
    known = [(j.salary_min + j.salary_max) / 2 for j in jobs if j.salary_min > 0 and j.salary_max > 0]
    return median(known) if known else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_role_transitions_equal_plain_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_role = defaultdict(list)
    for job in read_jobs(spark, root).collect():
        by_role[_role(job.title, job.skills)].append(job)
    by_role.pop(None, None)
    listed = {role: Counter(s for j in jobs for s in set(_tokens(j))) for role, jobs in by_role.items()}
    found = {(r.from_role, r.to_role): r for r in market.run_role_transitions(spark, root).collect()}
    assert set(found) == {(a, b) for a in by_role for b in by_role if a != b}
    for (a, b), row in found.items():
        size_a, size_b = len(by_role[a]), len(by_role[b])
        total = sum(listed[b].values()) / size_b
        covered = sum(min(n / size_b, listed[a][s] / size_a) for s, n in listed[b].items())
        assert row.covered == (pytest.approx(covered / total) if total else None)
        more = [s for s, n in listed[b].items() if n * size_a > 2 * listed[a][s] * size_b]
        assert row.skills_to_add == sorted(more, key=lambda s: (-listed[b][s], s))[:5]
        pays = _pay(by_role[a]), _pay(by_role[b])
        assert row.salary_change == (None if None in pays else pytest.approx(pays[1] - pays[0]))


def test_storing_postings_twice_changes_no_transition(spark, small_dir):
    jobs = read_jobs(spark, small_dir)
    twice = jobs.union(jobs.withColumn("job_id", F.concat("job_id", F.lit("-again"))))
    assert set(map(repr, role_transitions(twice).collect())) == set(map(repr, role_transitions(jobs).collect()))
    assert role_transitions(jobs.limit(0)).count() == 0


def test_questions_in_capitals_and_without_postings(spark, small_dir):
    # Messages made up for the test.
    texts = ["PAY SCALE FOR Data Engineer IN Pune???", "hello", None, "any job in India"]
    messages = spark.createDataFrame([{"message_id": i, "text": t} for i, t in enumerate(texts)], MESSAGES)
    jobs = read_jobs(spark, small_dir)
    found = sorted(chat_answers(messages, jobs.limit(0)).collect())
    assert [tuple(r) for r in found] == [(0, "salary_info", "Data Engineer", "Pune", 0, None, None, None),
                                         (3, "role_info", None, None, 0, None, None, None)]
