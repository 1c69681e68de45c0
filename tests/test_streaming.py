"""Streams end with the same tables as the batch jobs, also across a stop and restart.

Tests land the table rows as several files (one per refresh run, or shuffled
chunks of events) in a fresh folder, to play the part of arriving data.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirescope.operators import activity as A
from hirescope.operators import ingest as I
from hirescope.session import fresh_dir
from hirescope.sources.pages import page_items
from hirescope.sources.tables import JOBS, PAGES, read_jobs, read_table
from hirescope.streaming.activity import intent_counts_stream, saved_state_stream
from hirescope.streaming.postings import fetch_quality_stream, ingest_stream, new_postings_stream


def _land(chunks: list[pa.Table], folder) -> list[str]:
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = folder / f"part-{i:04d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(str(path))
    return paths


def _pages_by_fetch(root: str) -> list[pa.Table]:
    pages = pq.read_table(f"{root}/fetched_pages.parquet")
    order = {}
    for f, p in zip(pages.column("fetch_id").to_pylist(), pages.column("page_id").to_pylist()):
        order[f] = min(order.get(f, p), p)
    fetches = sorted(order, key=order.get)
    return [pages.filter(pa.compute.equal(pages.column("fetch_id"), f)) for f in fetches]


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def _sequential(spark, root, chunks):
    stored = read_jobs(spark, root)
    for chunk in chunks:
        pages = spark.createDataFrame(chunk.to_pandas(), read_table(spark, root,
                                                                    "fetched_pages").schema)
        flat = I.flatten_postings(page_items(pages))
        stored = I.apply_batch(stored, I.dedupe_last(I.conform_jobs(flat)))
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    return _table(stored)


def test_ingest_stream_applies_runs_in_order_and_survives_restart(spark, small_dir, tmp_path):
    chunks = _pages_by_fetch(small_dir)
    want = _sequential(spark, small_dir, chunks)
    landing = tmp_path / "landing"
    state = fresh_dir(spark, "ingest-stream-test")
    stored = read_jobs(spark, small_dir)
    _land(chunks[:1], landing)
    ingest_stream(spark, str(landing), stored, state, files_per_batch=1)
    _land(chunks, landing)
    got = ingest_stream(spark, str(landing), stored, state, files_per_batch=1)
    assert _table(got) == want
    again = ingest_stream(spark, str(landing), stored, state, files_per_batch=1)
    assert _table(again) == want


def test_ingest_stream_with_all_runs_in_one_batch(spark, small_dir, tmp_path):
    chunks = _pages_by_fetch(small_dir)
    _land(chunks, tmp_path / "landing")
    got = ingest_stream(spark, str(tmp_path / "landing"), read_jobs(spark, small_dir),
                        fresh_dir(spark, "ingest-stream-test"))
    assert _table(got) == _sequential(spark, small_dir, chunks)


def _overlapping_runs(spark) -> pa.Table:
    """Two runs whose pages arrive in turns; made up for the test.  Run 1 has pages 1 and 4."""
    new, old = "2025-12-30T00:00:00Z", "2025-01-01T00:00:00Z"
    pages = [(1, 1, [("gone", "a", old), ("A", "first", new), ("D", "old", old)]),
             (2, 2, [("kept", "b", old), ("A", "third", new), ("C", "early", new)]),
             (3, 2, [("D", "back", new), ("E", "early", new)]),
             (4, 1, [("A", "second", new), ("B", "x", new), ("C", "late", new), ("E", "late", new),
                     (" ", "blank", new)])]
    seen = datetime(2025, 12, 31, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [{"page_id": page, "fetch_id": run, "fetched_at": seen,
          "results": [{"id": i, "title": t, "created": c} for i, t, c in items]}
         for page, run, items in pages], PAGES).toArrow()


@pytest.mark.parametrize("order, files_per_batch", [
    ([[0, 1, 2, 3]], None), ([[0], [1], [2], [3]], 1), ([[3], [2], [1], [0]], 1),
    ([[0, 3], [1, 2]], 1)])
def test_streams_do_not_depend_on_how_pages_land(spark, small_dir, tmp_path, order, files_per_batch):
    pages = _overlapping_runs(spark)
    _land([pages.take(rows) for rows in order], tmp_path / "pages")
    before, recent = datetime(2025, 11, 1), datetime(2025, 12, 1)
    blank = {"title": "stored", "posted_date": recent, "created_at": before}
    stored = spark.createDataFrame(
        [blank | {"job_id": i} for i in "ADS"]
        + [blank | {"job_id": "T", "posted_date": datetime(2025, 1, 1)}], JOBS)
    got = ingest_stream(spark, str(tmp_path / "pages"), stored, fresh_dir(spark, "landing-test"),
                        files_per_batch=files_per_batch)
    rows = {r.job_id: (r.title, r.created) for r in got.select(
        "job_id", "title", F.date_format("created_at", "yyyy-MM-dd").alias("created")).collect()}
    new = "2026-01-01"
    assert rows == {"S": ("stored", "2025-11-01"), "A": ("third", "2025-11-01"), "B": ("x", new),
                    "C": ("early", new), "D": ("back", new), "E": ("early", new), "kept": ("b", new)}
    feed = new_postings_stream(spark, str(tmp_path / "pages"), stored, fresh_dir(spark, "landing-test"),
                               files_per_batch=files_per_batch).collect()
    assert sorted((r.job_id, r.title) for r in feed) == [
        ("B", "x"), ("C", "early"), ("E", "early"), ("gone", "a"), ("kept", "b")]


def _shuffled_chunks(table: pa.Table, n: int, seed: int = 7) -> list[pa.Table]:
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    size = max(1, len(idx) // n)
    return [table.take(idx[i:i + size]) for i in range(0, len(idx), size)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bookmark_stream_with_late_events_equals_batch(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    events = pq.read_table(f"{root}/bookmark_events.parquet")
    chunks = _shuffled_chunks(events, 5)
    landing = tmp_path / "events"
    state = fresh_dir(spark, "bookmark-stream-test")
    _land(chunks[:2], landing)
    saved_state_stream(spark, str(landing), state, files_per_batch=1)
    _land(chunks, landing)
    got = saved_state_stream(spark, str(landing), state, files_per_batch=1)
    want = A.saved_job_state(read_table(spark, root, "bookmark_events"))
    assert _table(got.select(*want.columns)) == _table(want)


def test_intent_stream_equals_batch(spark, odd_dir, tmp_path):
    messages = pq.read_table(f"{odd_dir}/chat_messages.parquet")
    _land(_shuffled_chunks(messages, 4), tmp_path / "chat")
    got = intent_counts_stream(spark, str(tmp_path / "chat"), fresh_dir(spark, "intent-test"),
                               files_per_batch=1)
    want = A.intent_counts(A.tag_intent(read_table(spark, odd_dir, "chat_messages")))
    assert _table(got.select(*want.columns)) == _table(want)


def test_fetch_quality_stream_counts_late_pages(spark, odd_dir, tmp_path):
    pages = pq.read_table(f"{odd_dir}/fetched_pages.parquet")
    _land(_shuffled_chunks(pages, 4), tmp_path / "pages")
    got = fetch_quality_stream(spark, str(tmp_path / "pages"), fresh_dir(spark, "fq-test"),
                               files_per_batch=1)
    batch = read_table(spark, odd_dir, "fetched_pages")
    want = I.fetch_quality(batch, page_items(batch))
    assert _table(got.select(*want.columns)) == _table(want)


def test_new_postings_are_emitted_once(spark, small_dir, tmp_path):
    chunks = _pages_by_fetch(small_dir)
    landing = tmp_path / "landing"
    state = fresh_dir(spark, "new-postings-test")
    stored = read_jobs(spark, small_dir)
    _land(chunks[:1], landing)
    new_postings_stream(spark, str(landing), stored, state, files_per_batch=1)
    _land(chunks, landing)
    got = new_postings_stream(spark, str(landing), stored, state, files_per_batch=1).collect()
    ids = [r.job_id for r in got]
    assert len(ids) == len(set(ids))
    pages = read_table(spark, small_dir, "fetched_pages")
    items = I.conform_jobs(I.flatten_postings(page_items(pages)))
    expected = {r.job_id for r in I.new_jobs(items.select("job_id").distinct(), stored).collect()}
    assert set(ids) == expected
