"""Streaming jobs over landed search pages.

Each job reads the page folder as a file stream with the declared page schema
and applies every micro-batch in ``foreachBatch``.  Outputs are immutable
parts named by batch id (see ``store``), the checkpoint records which files
were consumed, and a replayed batch finds its parts complete and skips them,
so a stop, a crash or a restart ends with the same tables as one batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as I
from ..session import spread
from ..sources.pages import page_items, stream_pages
from ..sources.tables import JOBS, PAGES
from .store import PartStore

NEW_POSTINGS = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("posted_date", T.TimestampType()),
    T.StructField("first_seen", T.TimestampType())])
ARRIVAL_KEY = [T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType())]
FIRST_ARRIVALS = T.StructType([*NEW_POSTINGS.fields, *ARRIVAL_KEY])
ARRIVALS = T.StructType([*JOBS.fields, T.StructField("fetch_id", T.LongType()), *ARRIVAL_KEY])
RUNS = T.StructType([T.StructField("fetch_id", T.LongType()),
                     T.StructField("first_page", T.LongType())])


def run_available(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything landed so far, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_stream(spark: SparkSession, pages_path: str, initial: DataFrame, state: str,
                  as_of=None, fmt: str = "parquet", files_per_batch: int | None = None
                  ) -> DataFrame:
    """Apply landed pages to the stored table one refresh run at a time.

    ``initial`` is the stored table at the start.  Every micro-batch adds its items, with
    their run and arrival key, to a log; the table is then folded from the start table and
    the whole log.  How the pages of a run are split into files and micro-batches therefore
    does not matter, and neither does their order of landing.  Items without an id are kept
    aside as rejects.  Returns the newest table version.
    """
    start = PartStore(spark, f"{state}/start")
    flattened = PartStore(spark, f"{state}/flattened")
    rejects = PartStore(spark, f"{state}/rejected")
    items = PartStore(spark, f"{state}/items")
    runs = PartStore(spark, f"{state}/runs")
    versions = PartStore(spark, f"{state}/postings")
    start.write(initial.select(*JOBS.fieldNames()), "initial")

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"b-{batch_id:012d}"
        runs.write(batch.groupBy("fetch_id").agg(F.min("page_id").alias("first_page")), name)
        flat = spark.read.parquet(flattened.write(
            I.flatten_postings(page_items(spread(batch)), ("fetch_id",)), name))
        rejects.write(I.rejected_items(flat), name)
        items.write(I.conform_jobs(flat, as_of).select(*ARRIVALS.fieldNames()), name)

    run_available(stream_pages(spark, pages_path, fmt, files_per_batch), apply,
                  f"{state}/checkpoint")
    stored, done = start.latest(JOBS), items.names()
    if not done:
        return stored
    versions.write(I.apply_runs(stored, items.read(ARRIVALS), runs.read(RUNS), as_of), done[-1])
    return versions.latest(JOBS)


def new_postings_stream(spark: SparkSession, pages_path: str, stored: DataFrame, state: str,
                        as_of=None, fmt: str = "parquet", files_per_batch: int | None = None
                        ) -> DataFrame:
    """Posting ids that were not stored at the start, each as it was first fetched.

    A micro-batch logs the first arrival of each of its new ids.  Once everything landed so
    far is logged, the ids that the feed does not hold yet are appended to it, each as the
    earliest page of those batches has it.  The feed holds every id once, and what it holds never changes.
    """
    arrivals = PartStore(spark, f"{state}/arrivals")
    feed = PartStore(spark, f"{state}/new-postings")
    known = stored.select("job_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        items = I.conform_jobs(I.flatten_postings(page_items(spread(batch)), ("fetched_at",)),
                               as_of).withColumnRenamed("fetched_at", "first_seen")
        first = I.dedupe_first(items.select(*NEW_POSTINGS.fieldNames(), *I.KEY_COLUMNS,
                                            F.struct(*I.KEY_COLUMNS).alias("arrival")), I.KEY_COLUMNS)
        arrivals.write(first.join(known, "job_id", "left_anti")
                       .select(*NEW_POSTINGS.fieldNames(), "arrival.*"), f"b-{batch_id:012d}")

    run_available(stream_pages(spark, pages_path, fmt, files_per_batch), apply,
                  f"{state}/checkpoint")
    shown = feed.names()
    fresh = [name for name in arrivals.names() if not shown or name > shown[-1]]
    if fresh:
        first = I.dedupe_first(arrivals.read(FIRST_ARRIVALS, fresh), I.KEY_COLUMNS)
        feed.write(first.join(feed.read(NEW_POSTINGS).select("job_id"), "job_id", "left_anti"), fresh[-1])
    return feed.read(NEW_POSTINGS)


def fetch_quality_stream(spark: SparkSession, pages_path: str, state: str,
                         fmt: str = "parquet", files_per_batch: int | None = None
                         ) -> DataFrame:
    """Per-run quality counts kept current as pages land, late pages included.

    Pages are kept as a log of batch parts; a batch recomputes the counts of
    only the runs it touched, from all their logged pages, so the distinct-id
    repeat count stays exact.
    """
    log = PartStore(spark, f"{state}/pages")
    reports = PartStore(spark, f"{state}/reports")

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"b-{batch_id:012d}"
        log.write(batch, name)
        if reports.path_of(name):
            return
        touched = batch.select("fetch_id").distinct()
        pages = log.read(PAGES).join(touched, "fetch_id", "left_semi")
        fresh = I.fetch_quality(pages, page_items(pages))
        previous = reports.latest(fresh.schema)
        current = fresh if previous is None else previous.join(
            touched, "fetch_id", "left_anti").unionByName(fresh)
        reports.write(current, name)

    run_available(stream_pages(spark, pages_path, fmt, files_per_batch), apply,
                  f"{state}/checkpoint")
    names = reports.names()
    return spark.read.parquet(reports.path_of(names[-1])) if names else None
