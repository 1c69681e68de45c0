"""Reposts and skill pairs on small made-up postings."""

from __future__ import annotations

from datetime import datetime

from hirescope.operators import market as M
from hirescope.sources.tables import JOBS


def _jobs(spark, rows):
    return spark.createDataFrame(rows, JOBS)


def test_reposts_are_traced_to_the_start_of_their_chain(spark):
    def row(job_id, when, company="Acme", title="Dev", location="Pune"):
        return {"job_id": job_id, "company": company, "title": title, "location": location,
                "posted_date": when}

    found = M.reposts(_jobs(spark, [
        row("1", datetime(2025, 9, 1)), row("2", datetime(2025, 9, 20), " ACME\t"),
        row("3", datetime(2025, 10, 15), title="dev\n"), row("4", datetime(2025, 12, 1)),
        row("5", datetime(2025, 12, 31)), row("6", datetime(2025, 9, 2), title="De v"),
        row("7", None), row("8", datetime(2025, 9, 1), "Unknown"), row("9", datetime(2025, 9, 1), "Unknown"),
        row("10", datetime(2025, 9, 1), None), row("11", datetime(2025, 9, 1), None),
        row("12", datetime(2025, 9, 1), location=" "), row("13", datetime(2025, 9, 1), location="")]))
    assert sorted((r.job_id, r.previous_job_id, r.original_job_id, r.repost_no) for r in found.collect()) == [
        ("2", "1", "1", 1), ("3", "2", "1", 2), ("5", "4", "4", 1)]


def test_skill_pairs_count_once_a_posting(spark):
    found = M.skill_cooccurrence(_jobs(spark, [
        {"job_id": "1", "skills": "SQL, Go, SQL"}, {"job_id": "2", "skills": "Go,SQL,sql"},
        {"job_id": "3", "skills": None}, {"job_id": "4", "skills": "Go, ,"}]))
    assert [tuple(r) for r in found.collect()] == [("Go", "SQL", 2), ("Go", "sql", 1), ("SQL", "sql", 1)]
