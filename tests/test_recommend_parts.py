"""Each recommendation sub-report equals its plain-Python computation per profile."""

from __future__ import annotations

import pytest

from hirescope.plans import recommend as plans
from hirescope.sources.tables import read_table

from tests import brute


def _tables(spark, root):
    jobs = [r.asDict() for r in read_table(spark, root, "job_postings").collect()]
    profiles = [r.asDict() for r in read_table(spark, root, "candidate_profiles").collect()]
    return jobs, profiles


@pytest.fixture(params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_candidate_scopes(spark, root):
    jobs, profiles = _tables(spark, root)
    want = sorted((p["profile_id"], brute.profile_defaults(p)["scope"], j["job_id"])
                  for p in profiles for j in brute.scoped_postings(jobs, p))
    got = sorted(tuple(r) for r in plans.run_candidate_scopes(spark, root).collect())
    assert got == want


def test_experience_and_location_scores(spark, root):
    jobs, profiles = _tables(spark, root)
    exp_want, loc_want = set(), set()
    for p in profiles:
        d = brute.profile_defaults(p)
        scoped = brute.scoped_postings(jobs, p)
        for e in {j["experience"] for j in scoped}:
            exp_want.add((p["profile_id"], e, brute.experience_fit(d["experience"], e)))
        for c in {j["_city"] for j in scoped}:
            loc_want.add((p["profile_id"], c, brute.location_fit(d["location"], c)))
    assert set(tuple(r) for r in plans.run_experience_scores(spark, root).collect()) == exp_want
    assert set(tuple(r) for r in plans.run_location_scores(spark, root).collect()) == loc_want


def test_text_similarity_and_market_size(spark, root):
    jobs, profiles = _tables(spark, root)
    want, sizes = {}, {}
    for p in profiles:
        d = brute.profile_defaults(p)
        scoped = brute.scoped_postings(jobs, p)
        matches = 0
        if scoped:
            idf, vectors = brute.fit_index({j["job_id"]: " ".join(
                (j["title"] or "", j["skills"] or "", j["description"] or "")) for j in scoped})
            q = brute.query_vector(" ".join(d["skills"]) + " " + d["role"], idf)
            for j in scoped:
                t = round(sum(w * vectors[j["job_id"]].get(k, 0.0) for k, w in q.items()), 9)
                if t > 0:
                    want[(p["profile_id"], j["job_id"])] = t
                    matches += 1
        remote = sum(1 for j in scoped if j["_city"] == "Remote")
        sizes[p["profile_id"]] = (d["scope"] if scoped else None, len(scoped), matches, remote)
    got = {(r.profile_id, r.job_id): r.cosine
           for r in plans.run_text_similarity(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 for k in want)
    market = {r.profile_id: (r.scope, r.scoped_jobs, r.text_matches, r.remote_jobs)
              for r in plans.run_profile_market_size(spark, root).collect()}
    assert market == sizes


def test_shipped_experience_scores(spark, root):
    jobs, profiles = _tables(spark, root)
    want = set()
    for p in profiles:
        scoped = brute.scoped_postings(jobs, p)
        all_blank = all(j["experience"] == "" for j in scoped)
        for e in {j["experience"] for j in scoped}:
            want.add((p["profile_id"], e, 0.5 if all_blank else 0.0))
    got = set(tuple(r) for r in plans.run_experience_scores(spark, root, mode="zero").collect())
    assert got == want
