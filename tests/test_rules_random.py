"""Seeded random texts: the Spark tag expressions agree with the plain-Python rules.

The texts are made up for the test from keyword fragments, case changes,
digits, punctuation and non-ASCII letters.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirescope.functions import columns as C
from hirescope.functions.rules import CITY_RULES

from tests import brute

FRAGMENTS = ([w for _, words in CITY_RULES for w in words]
             + ["Noida", "Gurugram", "Bengaluru", "  ", ",", "-", "(", "ï", "ब", "Fresher", "entry",
                "SENIOR", "lead", "years", "yrs", "+", ".", "n/a", "", "10", "2", "0", "7"])


def _texts(seed: int, n: int = 600) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None]
    for _ in range(n):
        parts = [rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 4))]
        text = rng.choice([" ", "", ", "]).join(parts)
        out.append(text.upper() if rng.random() < 0.2 else text)
    return out


def test_city_rule_matches_python(spark):
    texts = _texts(11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.city for r in df.select("i", C.city_of(F.col("t")).alias("city")).collect()}
    assert got == {i: brute.city(t) for i, t in enumerate(texts)}


def test_experience_years_match_python(spark):
    texts = _texts(23)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rng = C.experience_range_of(F.col("t"))
    rows = df.select("i", rng.getField("min_years").alias("a"),
                     rng.getField("max_years").alias("b")).collect()
    got = {r.i: None if r.a is None else (r.a, r.b) for r in rows}
    assert got == {i: brute.years(t) for i, t in enumerate(texts)}


def test_role_rule_matches_python_on_odd_titles(spark, odd_dir):
    from hirescope.sources.tables import read_jobs

    jobs = read_jobs(spark, odd_dir).select("job_id", "title", "skills")
    got = {r.job_id: r.role for r in
           jobs.select("job_id", C.role_of(F.col("title"), F.col("skills")).alias("role")).collect()}
    want = {r.job_id: brute.role(r.title, r.skills) for r in jobs.collect()}
    assert got == want
