"""Ingest: raw pages to stored rows, upsert and expiry, snapshots and backfill."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pyspark.sql import functions as F

from hirescope.operators import ingest as I
from hirescope.plans import ingest as plans
from hirescope.session import fresh_dir
from hirescope.sources.pages import page_items, read_pages
from hirescope.sources.tables import JOB_COLUMNS, JOBS, PAGES, read_jobs, read_table

AS_OF = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)

# A made-up landed search page: a full item, a sparse padded one and one without id.
PAGE = {"page_id": 1, "fetch_id": 7, "fetched_at": "2024-01-31T00:00:00Z",
        "search_role": "python developer", "search_city": "pune", "page_no": 1,
        "results": [
            {"id": "1", "title": "Django Developer", "description": "Maintain PostgreSQL",
             "created": "2024-01-30T02:00:00+05:30", "redirect_url": "https://jobs.example.com/1",
             "salary_min": 600000, "salary_max": 12000000.5, "company": {"display_name": "Acme"},
             "location": {"display_name": "Baner, Pune"}, "category": {"label": "IT Jobs"}},
            {"id": " 2 ", "title": "Software Developer", "created": "not a date"},
            {"title": "No id"}]}


def _landed(tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "page-1.json").write_text(json.dumps(PAGE))
    return str(folder)


def test_raw_page_to_conformed_rows(spark, tmp_path):
    pages = read_pages(spark, _landed(tmp_path), "json")
    flat = I.flatten_postings(page_items(pages))
    rows = {r.position: r for r in I.conform_jobs(flat, AS_OF).collect()}
    assert set(rows) == {0, 1}
    first, second = rows[0], rows[1]
    assert first.posted_date == datetime(2024, 1, 29, 20, 30)
    assert (first.salary_min, first.salary_max) == (600000, 12000000)
    assert first.salary == "600000-12000000.5"
    assert first.skills == "Django, SQL, PostgreSQL, AI, Go"
    assert (second.job_id, second.company, second.salary) == ("2", "Unknown", "Not specified")
    assert second.posted_date == datetime(2024, 1, 31, 12)
    assert second.skills == "Python, JavaScript, SQL"
    assert I.rejected_items(flat).count() == 1


def test_upsert_keeps_first_insert_time_and_takes_nulls(spark, small_dir):
    stored = read_jobs(spark, small_dir)
    some = stored.limit(3).collect()
    # Made-up incoming rows: an update with nulls and one new posting.
    incoming = spark.createDataFrame(
        [(some[0].job_id, "New title", None, None, None, None, None, 1, 2, None, None, None,
          datetime(2025, 12, 31), None),
         ("NEW-1", "Fresh", "Co", "Pune", "", "0-2 years", "Not specified", 0, 0, "", "", "",
          datetime(2025, 12, 31), None)], stored.schema)
    merged = {r.job_id: r for r in I.upsert_jobs(stored, incoming, AS_OF).collect()}
    assert len(merged) == stored.count() + 1
    assert merged[some[0].job_id].title == "New title"
    assert merged[some[0].job_id].company is None
    assert merged[some[0].job_id].created_at == some[0].created_at
    assert merged["NEW-1"].created_at == datetime(2024, 1, 31, 12)
    assert merged[some[1].job_id] == some[1]


def test_expiry_runs_only_for_a_non_empty_batch(spark, small_dir):
    stored = read_jobs(spark, small_dir)
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    old = stored.filter(F.col("posted_date") < datetime(2025, 10, 3)).count()
    assert old > 0
    empty = stored.limit(0)
    assert I.apply_batch(stored, empty, as_of).count() == stored.count()
    one = stored.limit(1)
    assert I.apply_batch(stored, one, as_of).count() == stored.count() - old + (
        1 if one.filter(F.col("posted_date") < datetime(2025, 10, 3)).count() else 0)


def test_dedupe_keeps_the_last_arrival(spark, mid_dir):
    conformed = plans.run_conform_jobs(spark, mid_dir)
    last = {}
    for r in conformed.orderBy("page_id", "position").collect():
        last[r.job_id] = r
    got = {r.job_id: r for r in plans.run_dedupe_jobs(spark, mid_dir).collect()}
    assert set(got) == set(last)
    for k, r in got.items():
        assert r.title == last[k].title and r.posted_date == last[k].posted_date


def test_snapshot_round_trip(spark, odd_dir):
    stored = {r.job_id: r for r in read_jobs(spark, odd_dir).collect()}
    back = plans.run_write_snapshot(spark, odd_dir).collect()
    assert len(back) == len(stored)
    for r in back:
        s = stored[r.job_id]
        for c in ["title", "company", "skills", "location", "experience", "salary",
                  "description", "url", "category"]:
            assert r[c] == s[c] or (r[c] is None and s[c] in (None, "")), (c, r[c], s[c])
        assert r.salary_min == s.salary_min and r.salary_max == s.salary_max
        assert r.posted_date == s.posted_date


def test_items_without_an_id_are_kept_aside(spark, odd_dir):
    path = fresh_dir(spark, "rejected-test")
    kept = plans.run_conform_jobs(spark, odd_dir, rejected_path=path).count()
    rejected = [r.job_id for r in spark.read.parquet(path).collect()]
    assert rejected and not any((job_id or "").strip() for job_id in rejected)
    assert kept + len(rejected) == plans.run_read_posting_pages(spark, odd_dir).count()


def test_backfill_adds_only_unknown_ids_and_expires_nothing(spark, odd_dir):
    stored = read_jobs(spark, odd_dir)
    out = plans.run_backfill_jobs(spark, odd_dir)
    ids = [r.job_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    assert stored.join(out, "job_id", "left_anti").count() == 0
    assert set(out.columns) == set(JOB_COLUMNS)


def test_dates_need_a_full_date(spark):
    texts = ["12:30", "2025", "2025-12-01T10:00:00+05:30", "2025-12-01", "NaT", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    from hirescope.functions.columns import parse_timestamp

    parsed = rows.select("i", parse_timestamp(F.col("text")).cast("string").alias("ts")).orderBy("i").collect()
    assert [row.ts for row in parsed] == [None, None, "2025-12-01 04:30:00", "2025-12-01 00:00:00", None, None]


def test_refresh_writes_its_audit(spark, small_dir):
    result = plans._refresh(spark, small_dir)
    audit = result.audit.first()
    assert audit.stored_after == result.table.count()
    assert audit.fetched == audit.rejected + audit.duplicates + audit.saved
    assert result.audit.inputFiles()


def test_a_refresh_deals_its_items_evenly(spark, tmp_path):
    # Made-up pages of one item each, all in one row group.
    pages = [(i, 7, AS_OF, "developer", "pune", 1, [{"id": str(i), "title": "Developer"}]) for i in range(400)]
    spark.createDataFrame(pages, PAGES).coalesce(1).write.parquet(f"{tmp_path}/pages")
    for name, size in (("maxPartitionBytes", "1024"), ("openCostInBytes", "1")):
        spark.conf.set(f"spark.sql.files.{name}", size)
    try:
        landed = read_pages(spark, f"{tmp_path}/pages")
    finally:
        for name in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.unset(f"spark.sql.files.{name}")
    result = plans.refresh(spark, landed, spark.createDataFrame([], JOBS), f"{tmp_path}/work", AS_OF, fit_index=False)
    flat = spark.read.parquet(f"{tmp_path}/work/flattened").groupBy(F.input_file_name()).count().collect()
    assert result.table.count() == 400 and max(r["count"] for r in flat) <= 200
