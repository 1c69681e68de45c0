"""Ingest: raw posting items to conformed rows, then dedupe, expire and upsert.

The stored table is never shuffled to apply a batch: new and changed keys
come from joins against the (checked, usually small) batch, and untouched
stored rows stream straight through an anti join.  Every step is a pure
transform; writing a new table version is the caller's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..session import as_of_ts, cutoff, lit_ts
from ..sources.tables import DATA_COLUMNS, JOB_COLUMNS

KEY_COLUMNS = ["page_id", "position"]


def flatten_postings(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw items to the 13 public posting columns with defaults, tags and salary label.

    Null counts as absent field by field.  Skills and experience see the full
    description; the stored description keeps its first 500 characters.
    Columns named in ``keep`` are carried along unchanged.
    """
    smin = F.coalesce(F.col("salary_min"), F.lit(0.0))
    smax = F.coalesce(F.col("salary_max"), F.lit(0.0))
    label = F.when((smin != 0) & (smax != 0),
                   F.concat(C.plain_decimal(smin), F.lit("-"), C.plain_decimal(smax))
                   ).otherwise(F.lit("Not specified"))
    title = F.coalesce(F.col("title"), F.lit(""))
    description = F.coalesce(F.col("description"), F.lit(""))
    category = F.coalesce(F.col("category_label"), F.lit(""))
    items = items.withColumns({"_t": F.lower(title), "_d": F.lower(description),
                               "_c": F.lower(category)})
    lt, ld, lc = F.col("_t"), F.col("_d"), F.col("_c")
    return items.select(
        *[c for c in KEY_COLUMNS if c in items.columns], *keep,
        F.coalesce(F.col("id"), F.lit("")).alias("job_id"),
        title.alias("title"),
        F.coalesce(F.col("company_name"), F.lit("Unknown")).alias("company"),
        F.coalesce(F.col("location_name"), F.lit("")).alias("location"),
        C.skills_of(lt, ld, lc, lowered=True).alias("skills"),
        C.experience_band_of(lt, ld, lowered=True).alias("experience"),
        label.alias("salary"),
        smin.alias("salary_min"), smax.alias("salary_max"),
        F.substring(description, 1, 500).alias("description"),
        F.coalesce(F.col("redirect_url"), F.lit("")).alias("url"),
        category.alias("category"),
        C.parse_timestamp(F.col("created")).alias("posted_date"))


def trimmed_id() -> Column:
    return C.strip_ws(F.col("job_id"))


def rejected_items(flat: DataFrame) -> DataFrame:
    """Flattened items whose id is empty after trimming; they are never stored."""
    return flat.filter(F.coalesce(trimmed_id(), F.lit("")) == "")


def conform_jobs(flat: DataFrame, as_of=None) -> DataFrame:
    """Storable rows: trimmed non-blank ids, dates defaulted to as_of, whole-rupee salaries."""
    now = lit_ts(as_of_ts(as_of))
    out = flat.withColumn("job_id", trimmed_id()).filter(F.col("job_id") != "")
    return (out.withColumn("posted_date", F.coalesce(F.col("posted_date"), now))
            .withColumn("salary_min", F.coalesce(F.col("salary_min").try_cast("long"), F.lit(0)))
            .withColumn("salary_max", F.coalesce(F.col("salary_max").try_cast("long"), F.lit(0)))
            .withColumn("created_at", now))


def dedupe_last(conformed: DataFrame, order: list[str] = KEY_COLUMNS) -> DataFrame:
    """One row per job_id: the one with the greatest arrival key (page_id, position)."""
    value = F.struct(*[F.col(c) for c in JOB_COLUMNS])
    latest = conformed.groupBy("job_id").agg(
        F.max_by(value, F.struct(*[F.col(c) for c in order])).alias("row"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in JOB_COLUMNS])


def dedupe_first(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per job_id: the one with the smallest arrival key."""
    value = F.struct(*[F.col(c) for c in rows.columns if c not in order])
    first = rows.groupBy("job_id").agg(
        F.min_by(value, F.struct(*[F.col(c) for c in order])).alias("row"))
    return first.select(*[F.col(f"row.{c}").alias(c) for c in rows.columns if c not in order])


def new_jobs(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose job_id is not stored (exact text)."""
    return incoming.join(stored.select("job_id"), "job_id", "left_anti")


def expire_jobs(stored: DataFrame, days: int = rules.RETENTION_DAYS, as_of=None,
                clear: bool = False) -> DataFrame:
    """Stored rows kept by retention: posted_date >= as_of - days, or a null date."""
    if clear:
        return stored.filter(F.lit(False))
    return stored.filter(F.col("posted_date").isNull()
                         | (F.col("posted_date") >= cutoff(as_of, days)))


def upsert_jobs(stored: DataFrame, incoming: DataFrame, as_of=None) -> DataFrame:
    """Merge deduplicated incoming rows into the stored table.

    Incoming ids take all 12 data columns from the incoming row (nulls
    included); created_at keeps the stored value of an existing id and is
    as_of for a new one.  Stored rows of other ids pass through unchanged.
    """
    now = lit_ts(as_of_ts(as_of))
    incoming = incoming.select("job_id", *DATA_COLUMNS)
    ids = incoming.select("job_id")
    kept = stored.join(ids, "job_id", "left_anti")
    existing = stored.join(ids, "job_id", "inner").select(
        "job_id", F.col("created_at").alias("_stored_created"), F.lit(True).alias("_present"))
    updated = (incoming.join(existing, "job_id", "left")
               .withColumn("created_at", F.when(F.col("_present"), F.col("_stored_created"))
                           .otherwise(now))
               .select(*JOB_COLUMNS))
    return kept.select(*JOB_COLUMNS).unionByName(updated)


def apply_batch(stored: DataFrame, incoming: DataFrame, as_of=None,
                days: int = rules.RETENTION_DAYS) -> DataFrame:
    """One refresh of the stored table by a deduplicated batch.

    When the batch holds at least one row, stored rows older than the
    retention window are dropped first; then the batch is upserted, so an old
    incoming row is kept and an expired id sent again counts as new.  The
    emptiness test is a scalar subquery, so the plan stays lazy.
    """
    batch_rows = incoming.agg(F.count(F.lit(1))).scalar()
    survivors = stored.filter((batch_rows == 0) | F.col("posted_date").isNull()
                              | (F.col("posted_date") >= cutoff(as_of, days)))
    return upsert_jobs(survivors, incoming, as_of)


def apply_runs(stored: DataFrame, items: DataFrame, runs: DataFrame, as_of=None,
               days: int = rules.RETENTION_DAYS) -> DataFrame:
    """The stored table after several refresh runs, as if applied one after another.

    ``items`` are conformed items with ``fetch_id`` and arrival key; ``runs`` gives pages of
    each ``fetch_id`` as ``first_page``, and runs apply in order of the smallest.  A row past
    retention lasts until the next run that holds items, so an id survives from its latest
    such gap on: it shows its latest row, and the ``created_at`` of its first row since the
    gap or, without one, of its stored row.
    """
    order = runs.groupBy(F.col("fetch_id").alias("of_run")).agg(F.min("first_page").alias("first"))
    placed = items.join(order, F.col("fetch_id").eqNullSafe(F.col("of_run"))).withColumn(
        "run", F.struct("first", "of_run"))
    last_run = placed.agg(F.max("run")).scalar()
    value = F.struct(*[F.col(c) for c in JOB_COLUMNS])
    sent = placed.groupBy("job_id", "run").agg(
        F.max_by(value, F.struct(*[F.col(c) for c in KEY_COLUMNS])).alias("row"))
    expired = (F.col("row.posted_date") < cutoff(as_of, days)) & (F.col("run") < last_run)
    sent = (sent.withColumn("expired", expired)
            .withColumn("gap", F.max(F.when(F.col("expired"), F.col("run")))
                        .over(Window.partitionBy("job_id"))))
    current = (sent.filter(F.col("gap").isNull() | (F.col("run") > F.col("gap")))
               .groupBy("job_id").agg(F.max_by("row", "run").alias("row"),
                                      F.min_by("row.created_at", "run").alias("created"),
                                      F.max("gap").isNull().alias("unbroken")))

    survivors = stored.filter(last_run.isNull() | F.col("posted_date").isNull()
                              | (F.col("posted_date") >= cutoff(as_of, days)))
    known = survivors.select("job_id", F.col("created_at").alias("stored_created"),
                             F.lit(True).alias("present"))
    created = F.when(F.col("present") & F.col("unbroken"), F.col("stored_created")
                     ).otherwise(F.col("created"))
    updated = current.join(known, "job_id", "left").select(
        *[(created if c == "created_at" else F.col(f"row.{c}")).alias(c) for c in JOB_COLUMNS])
    kept = survivors.join(items.select("job_id"), "job_id", "left_anti")
    return kept.select(*JOB_COLUMNS).unionByName(updated)


def fetch_quality(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per refresh run: page and item counts of blank, padded, undated, incomplete, repeated."""
    page_counts = pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.coalesce(F.size("results"), F.lit(-1)) <= 0).alias("empty_pages"))
    tid = C.strip_ws(F.col("id"))
    blank = F.col("id").isNull() | (tid == "")
    item_counts = items.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(blank).alias("blank_ids"),
        F.count_if(~blank & (tid != F.col("id"))).alias("padded_ids"),
        F.count_if(C.parse_timestamp(F.col("created")).isNull()).alias("bad_dates"),
        F.count_if(F.col("company_name").isNull()).alias("no_company"),
        F.count_if(F.col("location_name").isNull()).alias("no_location"),
        F.count_if((F.coalesce(F.col("salary_min"), F.lit(0.0)) == 0)
                   | (F.coalesce(F.col("salary_max"), F.lit(0.0)) == 0)).alias("no_salary"),
        (F.count_if(~blank) - F.countDistinct(F.when(~blank, tid))).alias("repeats"))
    counts = ["items", "blank_ids", "padded_ids", "bad_dates", "no_company", "no_location",
              "no_salary", "repeats"]
    joined = page_counts.join(item_counts, "fetch_id", "left")
    return joined.select("fetch_id", "pages", "empty_pages",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def search_yield(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """What each role and city search brought, and what no other search brought.

    Results are first counted per search and id; an id's other searches are then counted next
    to it, so no search is compared with another.
    """
    search = ["search_role", "search_city"]
    totals = pages.groupBy(*search).agg(F.count("*").alias("pages"))
    found = (pages.select(*search, F.explode("results.id").alias("id"))
             .withColumn("job_id", C.strip_ws(F.col("id"))).where(F.col("job_id") != "")
             .groupBy(*search, "job_id").agg(F.count("*").alias("n"))
             .withColumn("searches", F.count("*").over(Window.partitionBy("job_id"))))
    known = stored.select("job_id", F.lit(True).alias("stored")).distinct()
    figures = found.join(known, "job_id", "left").groupBy(*search).agg(
        F.sum("n").alias("items"), F.count("*").alias("jobs"),
        F.count_if(F.col("searches") == 1).alias("only_here"),
        F.count_if(F.col("stored").isNull()).alias("new_jobs"))
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("items", "jobs", "only_here", "new_jobs")]
    return totals.join(figures, search, "left").select(*search, "pages", *counts)


def audit_counts(ids: DataFrame, stored: DataFrame, last_snapshot: Column, as_of=None,
                 days: int = rules.RETENTION_DAYS) -> DataFrame:
    """What a refresh does, as one row of counts, from ids and dates alone.

    ``ids`` has the ``job_id`` of every fetched item, as fetched.  A refresh that saves
    something writes a snapshot at ``as_of``; otherwise ``last_snapshot`` stays the newest.
    """
    ids = ids.select(F.coalesce(trimmed_id(), F.lit("")).alias("job_id"))
    blank = F.col("job_id") == ""
    fetched = ids.agg(F.struct(
        F.count("*").alias("items"), F.count_if(blank).alias("rejected"),
        F.countDistinct(F.when(~blank, F.col("job_id"))).alias("saved"))).scalar()
    sent = ids.where(~blank).distinct().withColumn("sent", F.lit(True))
    old = F.coalesce(F.col("posted_date") < cutoff(as_of, days), F.lit(False))
    table = stored.select("job_id", old.alias("old")).join(sent, "job_id", "left").agg(
        F.count("*").alias("rows"), F.count_if("old").alias("old"),
        F.count_if(~F.col("old") & F.col("sent")).alias("updated")).withColumn("batch", fetched)
    saved = F.col("batch.saved")
    expired = F.when(saved > 0, F.col("old")).otherwise(F.lit(0))
    return table.select(
        F.col("rows").alias("stored_before"), F.col("batch.items").alias("fetched"), F.col("batch.rejected"),
        (F.col("batch.items") - F.col("batch.rejected") - saved).alias("duplicates"), saved.alias("saved"),
        expired.alias("expired"),
        (F.col("rows") - expired + saved - F.col("updated")).alias("stored_after"),
        F.when(saved > 0, lit_ts(as_of_ts(as_of))).otherwise(last_snapshot).alias("last_snapshot_at"))


def backfill_jobs(stored: DataFrame, snapshot: DataFrame, as_of=None) -> DataFrame:
    """Add snapshot records whose trimmed id is not stored; nothing expires.

    ``snapshot`` holds one snapshot's text records with their ``row_no``.
    The first record per id (smallest row_no) is kept; salaries are parsed
    from decimal text and truncated (null or unparseable gives 0); a missing
    or bad date becomes as_of; other text stays as read, nulls included.
    """
    now = lit_ts(as_of_ts(as_of))
    records = (snapshot.withColumn("job_id", trimmed_id())
               .filter(F.col("job_id").isNotNull() & (F.col("job_id") != "")))
    first = dedupe_first(records.select("row_no", "job_id", *[
        c for c in records.columns if c not in ("row_no", "job_id")]), ["row_no"])
    added = new_jobs(first, stored)

    def salary(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast("double").try_cast("long"), F.lit(0))

    added = added.select(
        "job_id", "title", "company", "location", "skills", "experience", "salary",
        salary("salary_min").alias("salary_min"), salary("salary_max").alias("salary_max"),
        "description", "url", "category",
        F.coalesce(C.parse_timestamp(F.col("posted_date")), now).alias("posted_date"),
        now.alias("created_at"))
    return stored.select(*JOB_COLUMNS).unionByName(added)
