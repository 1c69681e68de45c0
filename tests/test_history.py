"""Posting versions, and scheduled refreshes that can stop and go on."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Row
from pyspark.sql import functions as F

from hirescope.operators.history import posting_versions
from hirescope.plans import ingest as plans
from hirescope.sources.tables import DATA_COLUMNS, JOB_COLUMNS, read_table

DAY = datetime(2025, 5, 1, tzinfo=timezone.utc)


def _observed(spark, rows):
    """Observations made up for the test: id, day, page, position and title."""
    data = [(i, DAY + timedelta(days=day), page, position, title) for i, day, page, position, title in rows]
    seen = spark.createDataFrame(data, "job_id string, fetched_at timestamp, page_id long, position int, title string")
    kinds = {"salary_min": "long", "salary_max": "long", "posted_date": "timestamp"}
    return seen.withColumns({c: F.lit(None).cast(kinds.get(c, "string")) for c in DATA_COLUMNS if c != "title"})


def test_changing_back_makes_a_third_version(spark):
    # Page 9 lands last but was fetched on day 1.
    rows = [("a", 0, 1, 0, "x"), ("a", 2, 2, 0, "x"), ("a", 3, 3, 0, "x"), ("a", 1, 9, 0, "y"), ("a", 3, 3, 1, None),
            ("a", 4, 4, 0, None), ("b", 0, 1, 1, None)]
    found = posting_versions(_observed(spark, rows)).orderBy("job_id", "version").collect()
    assert [(r.job_id, r.version, r.title, r.observations) for r in found] == [
        ("a", 1, "x", 1), ("a", 2, "y", 1), ("a", 3, "x", 2), ("a", 4, None, 2), ("b", 1, None, 1)]
    starts = [r.valid_from for r in found[:4]]
    assert [r.valid_to for r in found] == [*starts[1:], None, None]
    assert posting_versions(_observed(spark, rows).limit(0)).count() == 0


def test_history_covers_every_conformed_item(spark, odd_dir):
    history = plans.run_posting_history(spark, odd_dir)
    assert history.agg(F.sum("observations")).first()[0] == plans.run_conform_jobs(spark, odd_dir).count()
    latest = history.groupBy("job_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert latest.where("n <> 1").count() == 0


def _rows(table):
    return sorted(map(repr, table.select(*JOB_COLUMNS).collect()))


def _applied(pages, stored):
    """The table after each fetch in turn, row by row."""
    table = {r.job_id: r for r in stored.collect()}
    runs = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("at")).orderBy("at", "fetch_id").collect()
    for run in runs:
        as_of = run.at.astimezone(timezone.utc)
        items = plans.I.conform_jobs(plans.I.flatten_postings(plans.page_items(
            pages.where(F.col("fetch_id") == run.fetch_id))), as_of)
        old = stored.sparkSession.range(1).select((F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 90 DAYS"))).first()[0]
        batch = {r.job_id: r for r in items.orderBy("page_id", "position").collect()}
        if batch:
            table = {i: r for i, r in table.items() if r.posted_date is None or r.posted_date >= old}
        table |= {i: Row(**{c: table[i].created_at if c == "created_at" and i in table else r[c] for c in JOB_COLUMNS})
                  for i, r in batch.items()}
    return sorted(repr(Row(**{c: r[c] for c in JOB_COLUMNS})) for r in table.values())
