"""One best record per posting out of every source that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

TEXTS = ["title", "company", "location", "skills", "experience", "description", "url", "category"]
# One bit a source; of records with equal dates, the greater source wins.
STORED, SNAPSHOT, FETCHED = 1, 2, 4


def _records(rows: DataFrame, source: int, seen: str, name: Column, number: Column, position: Column) -> DataFrame:
    """Records of one source under their trimmed id, with what decides which one is later."""
    low, high = (F.col(c).try_cast("long") for c in ("salary_min", "salary_max"))
    at = F.struct(F.col(seen).alias("seen"), F.lit(source).alias("source"), name.alias("name"),
                  number.cast("long").alias("number"), position.cast("int").alias("position"))
    return rows.select(
        C.strip_ws(F.col("job_id")).alias("job_id"), at.alias("at"), *TEXTS, "posted_date",
        F.when((low > 0) & (high > 0), F.struct(low.alias("low"), high.alias("high"))).alias("salary")
    ).where(F.col("job_id") != "")


def _known(column: str) -> Column:
    value = F.col(column)
    if column not in TEXTS:
        return value.isNotNull()
    known = C.strip_ws(value) != ""
    return known & (value != "Unknown") if column == "company" else known


def merge_sources(stored: DataFrame, fetched: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every posting of any source, each column with its latest known value.

    ``fetched`` holds flattened items with ``fetched_at``, ``snapshots`` typed records of all
    snapshots.  Blank text and the company ``Unknown`` are no values, and both salary bounds
    come from one record.  Everything is found in one aggregation, partly before the shuffle.
    """
    nothing = F.lit(0)
    records = (_records(stored, STORED, "created_at", F.col("job_id"), nothing, nothing)
               .unionByName(_records(fetched, FETCHED, "fetched_at", F.lit(""), F.col("page_id"), F.col("position")))
               .unionByName(_records(snapshots, SNAPSHOT, "file_modified", F.col("snapshot_name"), F.col("row_no"),
                                     nothing)))
    merged = records.groupBy("job_id").agg(
        *[F.max_by(c, F.when(_known(c), F.col("at"))).alias(c) for c in [*TEXTS, "posted_date", "salary"]],
        F.bit_count(F.bit_or("at.source")).cast("long").alias("sources"), F.max("at.seen").alias("last_seen"))
    return merged.select(
        "job_id", "title", "company", "location", "skills", "experience",
        F.coalesce("salary.low", nothing.cast("long")).alias("salary_min"),
        F.coalesce("salary.high", nothing.cast("long")).alias("salary_max"),
        "description", "url", "category", "posted_date", "sources", "last_seen")
