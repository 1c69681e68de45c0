"""Ingest jobs: landed pages to stored postings, snapshots, backfill and the refresh run.

Every job that changes the stored table writes the result as a new Parquet
table version in a fresh folder under the shared work folder, never over the
table it read, and returns that version read back.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions import rules
from ..operators import ingest as I
from ..operators.history import posting_versions
from ..operators.merge import merge_sources
from ..operators import textindex as X
from ..operators.market import filter_recent
from ..session import cutoff, fresh_dir, use_utc
from ..sources import snapshots as SN
from ..sources.pages import page_items, read_pages
from ..sources.tables import JOBS, PUBLIC_COLUMNS, read_jobs, read_table, table_path
from ..streaming.store import PartStore

log = logging.getLogger(__name__)

READ_SNAPSHOT_COLUMNS = ["row_no", "job_id", "title", "company", "skills", "location",
                         "experience", "salary", "salary_min", "salary_max", "description",
                         "posted_date", "url", "category"]


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write a table version to ``path`` and return it read back with the table schema."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _items(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return page_items(read_pages(spark, table_path(root, "fetched_pages")))


def run_read_posting_pages(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)


def run_flatten_postings(spark: SparkSession, root: str) -> DataFrame:
    return I.flatten_postings(_items(spark, root))


def _conformed(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return I.conform_jobs(I.flatten_postings(_items(spark, root)), as_of)


def run_conform_jobs(spark: SparkSession, root: str, as_of=None,
                     rejected_path: str | None = None) -> DataFrame:
    """Storable rows of the landed pages.

    Items without an id are written to ``rejected_path``, by default a fresh folder.
    """
    rejected = I.rejected_items(I.flatten_postings(_items(spark, root)))
    rejected.write.parquet(rejected_path or fresh_dir(spark, "rejected-items"))
    return _conformed(spark, root, as_of)


def run_dedupe_jobs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return I.dedupe_last(_conformed(spark, root, as_of))


def run_new_jobs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return I.new_jobs(run_dedupe_jobs(spark, root, as_of), read_jobs(spark, root))


def run_tag_skills(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    return items.select("page_id", "position", C.skills_of(
        F.col("title"), F.col("description"), F.col("category_label")).alias("skills"))


def run_tag_experience(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    return items.select("page_id", "position", C.experience_band_of(
        F.col("title"), F.col("description")).alias("experience"))


def run_fetch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    pages = read_pages(spark, table_path(root, "fetched_pages"))
    return I.fetch_quality(pages, page_items(pages))


def run_scan_jobs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_jobs(spark, root).select(*PUBLIC_COLUMNS)


def run_expire_jobs(spark: SparkSession, root: str, days: int = rules.RETENTION_DAYS,
                    as_of=None, clear: bool = False) -> DataFrame:
    use_utc(spark)
    kept = I.expire_jobs(read_jobs(spark, root), days, as_of, clear)
    return write_version(kept, fresh_dir(spark, "postings-expired"))


def run_upsert_jobs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    stored = read_jobs(spark, root)
    incoming = run_dedupe_jobs(spark, root, as_of)
    return write_version(I.upsert_jobs(stored, incoming, as_of),
                         fresh_dir(spark, "postings-upserted"))


def _snapshot_records(spark: SparkSession, root: str, snapshot: str | None) -> DataFrame:
    rows = read_table(spark, root, "job_snapshots")
    if snapshot:
        return rows.filter(F.col("snapshot_name") == snapshot)
    return SN.latest_snapshot_rows(rows)


def run_read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    records = _snapshot_records(spark, root, None)
    return SN.typed_snapshot(records).select(*READ_SNAPSHOT_COLUMNS)


def run_backfill_jobs(spark: SparkSession, root: str, snapshot: str | None = None,
                      as_of=None) -> DataFrame:
    use_utc(spark)
    records = _snapshot_records(spark, root, snapshot).select(
        "row_no", *SN.SNAPSHOT_COLUMNS)
    extended = I.backfill_jobs(read_jobs(spark, root), records, as_of)
    return write_version(extended, fresh_dir(spark, "postings-backfilled"))


def load_with_fallback(stored_reader, snapshot_reader, days: int | None = 30,
                       as_of=None) -> DataFrame:
    """Recent postings from the table; the newest snapshot when that fails or is empty.

    Both readers are callables returning DataFrames, so a table that cannot
    be read at all also falls back.  Salaries come back as doubles.
    """
    try:
        recent = filter_recent(stored_reader(), days, as_of).select(*PUBLIC_COLUMNS)
        if not recent.isEmpty():
            return (recent.withColumn("salary_min", F.col("salary_min").cast("double"))
                    .withColumn("salary_max", F.col("salary_max").cast("double")))
    except (PySparkException, OSError) as error:
        log.warning("the stored table cannot be read, using the newest snapshot: %s", error)
    snapshot = SN.typed_snapshot(snapshot_reader())
    if days:
        snapshot = snapshot.filter(F.col("posted_date") >= cutoff(as_of, days))
    return snapshot.select(*PUBLIC_COLUMNS)


def run_load_with_fallback(spark: SparkSession, root: str, days: int | None = 30,
                           as_of=None) -> DataFrame:
    use_utc(spark)
    return load_with_fallback(lambda: read_jobs(spark, root),
                              lambda: _snapshot_records(spark, root, None), days, as_of)


def run_write_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write the stored table as a dated snapshot and read the newest snapshot back."""
    use_utc(spark)
    folder = fresh_dir(spark, "snapshots")
    SN.write_snapshot(read_jobs(spark, root), folder, as_of)
    newest = SN.latest_snapshot(spark, folder)
    text = SN.read_snapshot_text(spark, newest.path)
    return SN.typed_snapshot(text).select(*SN.SNAPSHOT_COLUMNS)


# ----------------------------------------------------------------------------- refresh

@dataclass
class RefreshResult:
    """What a refresh wrote.  Without a surviving item there is no new snapshot or text index."""

    table: DataFrame
    table_path: str
    batch_path: str
    rejected_path: str
    snapshot_path: str | None
    index_path: str | None
    audit_path: str
    audit: DataFrame


def fit_batch_index(spark: SparkSession, batch: DataFrame, path: str, as_of=None) -> None:
    """Fit and save the text index over a batch's recent postings, or all if none is recent."""
    recent = filter_recent(batch, rules.RECENT_DAYS, as_of)
    corpus = recent if not recent.isEmpty() else batch
    whole = spark.range(1).select(F.lit("all").alias("group"), F.lit("all").alias("scope"))
    X.fit_and_save(corpus.withColumn("group", F.lit("all")), whole, path)


def refresh(spark: SparkSession, pages: DataFrame, stored: DataFrame, work: str,
            as_of=None, last_snapshot: datetime | None = None,
            snapshot_folder: str | None = None, fit_index: bool = True) -> RefreshResult:
    """One whole refresh of the stored table from a set of landed pages.

    Items are flattened (tagged once and written), then conformed; blank ids are quarantined;
    the last arrival per id wins.  If any item survives, expired stored rows are dropped, the
    batch is upserted, written as the newest snapshot, and the text index is refitted on it.
    Otherwise snapshot and index stay as they are.  ``last_snapshot`` is the time of the newest
    snapshot so far.  The new table version, the batch, the rejects, the index and the audit
    counts are written under ``work``, the snapshot under ``snapshot_folder`` if one is given.
    """
    flat = write_version(I.flatten_postings(page_items(pages)), f"{work}/flattened")
    rejected_path, batch_path, table_path_ = f"{work}/rejected", f"{work}/batch", f"{work}/postings"
    I.rejected_items(flat).write.parquet(rejected_path)
    batch = write_version(I.dedupe_last(I.conform_jobs(flat, as_of)), batch_path)
    table = write_version(I.apply_batch(stored, batch, as_of), table_path_)

    snapshot_path = index_path = None
    if not batch.isEmpty():
        snapshot_path = SN.write_snapshot(batch, snapshot_folder or f"{work}/snapshots", as_of)
        if fit_index:
            index_path = f"{work}/text-index"
            fit_batch_index(spark, batch, index_path, as_of)

    audit_path = f"{work}/audit"
    audit = write_version(I.audit_counts(
        flat, stored, F.lit(last_snapshot).cast("timestamp"), as_of), audit_path)
    return RefreshResult(table, table_path_, batch_path, rejected_path, snapshot_path,
                         index_path, audit_path, audit)


PUBLISHED = T.StructType([T.StructField("postings", T.StringType()),
                          T.StructField("text_index", T.StringType()),
                          T.StructField("audit", T.StringType()),
                          T.StructField("batch", T.StringType()),
                          T.StructField("rejected", T.StringType()),
                          T.StructField("fetch_id", T.LongType())])


def published_refreshes(spark: SparkSession, home: str) -> DataFrame:
    """Paths of every published refresh of ``home``, with its fetch if it was a scheduled one."""
    return PartStore(spark, f"{home}/published").read(PUBLISHED)


def current_version(spark: SparkSession, home: str) -> Row | None:
    """Paths of the newest published refresh of ``home``: postings, text index, audit and batch."""
    newest = PartStore(spark, f"{home}/published").latest(PUBLISHED)
    return newest.first() if newest else None


def _newest_snapshot(snapshots: DataFrame | None) -> datetime | None:
    return snapshots.agg(F.max("file_modified")).first()[0] if snapshots is not None else None


def refresh_current(spark: SparkSession, pages: DataFrame, initial: DataFrame, home: str,
                    as_of=None, snapshots: DataFrame | None = None, fetch_id: int | None = None,
                    fit_index: bool = True) -> RefreshResult:
    """Refresh the current table of ``home`` and publish the result as the next current one.

    The first refresh starts from ``initial``.  A refresh is published only when all its
    tables are complete, so a failed one leaves the current table as it was.  Run one refresh
    of a ``home`` at a time.
    """
    published = PartStore(spark, f"{home}/published")
    number, current = len(published.names()), current_version(spark, home)
    if current is None:
        stored, last_snapshot = initial, _newest_snapshot(snapshots)
    else:
        stored = spark.read.schema(JOBS).parquet(current.postings)
        last_snapshot = spark.read.parquet(current.audit).first().last_snapshot_at
    result = refresh(spark, pages, stored, f"{home}/refresh-{uuid.uuid4().hex}", as_of, last_snapshot,
                     f"{home}/snapshots", fit_index)
    index_path = result.index_path or (current.text_index if current else None)
    published.write(spark.createDataFrame(
        [(result.table_path, index_path, result.audit_path, result.batch_path, result.rejected_path, fetch_id)],
        PUBLISHED), f"v-{number:012d}")
    return result


def scheduled_refreshes(spark: SparkSession, pages: DataFrame, initial: DataFrame, home: str,
                        snapshots: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Run every fetch that ``home`` has not seen as a refresh of its own, oldest first.

    A refresh takes place at the time of its fetch's latest page and builds on the table that the
    one before it published, so the chain can stop after any refresh and go on later; ``limit``
    ends it after that many.  The text index is fitted once, on the last batch that has items.
    Returns the current table.
    """
    applied = published_refreshes(spark, home).select(F.col("fetch_id").alias("seen"))
    holds_items = F.exists("results", lambda item: C.strip_ws(item["id"]) != "")
    # One row for each refresh, of which there are a few a day.
    due = (pages.groupBy("fetch_id").agg(F.unix_micros(F.max("fetched_at")).alias("as_of"),
                                         F.max(holds_items).alias("holds_items"))
           .join(applied, F.col("fetch_id") == F.col("seen"), "left_anti")
           .orderBy("as_of", "fetch_id").collect())[:limit]
    last_batch = max((i for i, run in enumerate(due) if run.holds_items), default=None)
    for i, run in enumerate(due):
        as_of = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=run.as_of)
        refresh_current(spark, pages.where(F.col("fetch_id") == run.fetch_id), initial, home, as_of,
                        snapshots, run.fetch_id, fit_index=i == last_batch)
    current = current_version(spark, home)
    return initial if current is None else spark.read.schema(JOBS).parquet(current.postings)


def _refresh(spark: SparkSession, root: str, as_of=None, home: str | None = None) -> RefreshResult:
    use_utc(spark)
    pages = read_pages(spark, table_path(root, "fetched_pages"))
    return refresh_current(spark, pages, read_jobs(spark, root), home or fresh_dir(spark, "postings"),
                           as_of, read_table(spark, root, "job_snapshots"))


def run_refresh_jobs(spark: SparkSession, root: str, as_of=None, home: str | None = None) -> DataFrame:
    """The postings table after a refresh from the landed pages.

    With the same ``home`` folder, each refresh builds on the one before.
    """
    return _refresh(spark, root, as_of, home).table


def run_ingest_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What a refresh from the landed pages would do to the stored postings, without running it."""
    use_utc(spark)
    pages = read_pages(spark, table_path(root, "fetched_pages"))
    last_snapshot = read_table(spark, root, "job_snapshots").agg(F.max("file_modified")).scalar()
    return I.audit_counts(pages.select(F.explode("results.id").alias("job_id")), read_jobs(spark, root),
                          last_snapshot, as_of)


def run_scheduled_refreshes(spark: SparkSession, root: str, home: str | None = None,
                            limit: int | None = None) -> DataFrame:
    """The postings table after every scheduled refresh; with the same ``home``, a call goes on
    where the last one ended."""
    use_utc(spark)
    return scheduled_refreshes(spark, read_pages(spark, table_path(root, "fetched_pages")), read_jobs(spark, root),
                               home or fresh_dir(spark, "postings"), read_table(spark, root, "job_snapshots"), limit)


def run_posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each fetched posting with the time it was valid."""
    flat = I.flatten_postings(_items(spark, root), ("fetched_at",))
    # A missing date stays missing: it must not look like a change from one fetch to the next.
    observed = I.conform_jobs(flat.withColumn("stated_date", F.col("posted_date"))).withColumn(
        "posted_date", F.col("stated_date"))
    return posting_versions(observed)


def run_search_yield(spark: SparkSession, root: str) -> DataFrame:
    """What each role and city search brings, to spend rate-limited fetches where they pay."""
    use_utc(spark)
    return I.search_yield(read_table(spark, root, "fetched_pages"), read_jobs(spark, root))


def run_merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """One best record of every posting found in the table, the fetched pages or a snapshot."""
    fetched = I.flatten_postings(_items(spark, root), ("fetched_at",))
    return merge_sources(read_jobs(spark, root), fetched,
                         SN.typed_snapshot(read_table(spark, root, "job_snapshots")))
