"""Streaming jobs over user activity: bookmark state and daily chat intents.

Events may arrive in any order and late.  Each micro-batch is appended to an
event log (a part named by batch id), and only the keys it touches (users
for bookmarks, (day, intent) for chat) are recomputed from the whole log and
swapped into a new version of the result.  The result therefore always
equals the batch job over every event seen so far, whatever the arrival
order, and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..sources.tables import BOOKMARKS, MESSAGES
from .postings import run_available
from .store import PartStore


def _file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def saved_state_stream(spark: SparkSession, events_path: str, state: str,
                       files_per_batch: int | None = None) -> DataFrame | None:
    """Current bookmarks, kept up to date as action events stream in.

    The kept state is the mergeable summary of all events so far (per-pair
    and per-user maxima).  A batch's summary is merged into it for the pairs
    and users it touches, so late events land in order by their timestamps
    and the work per batch is proportional to the batch.
    """
    pair_parts = PartStore(spark, f"{state}/pair-summary")
    clear_parts = PartStore(spark, f"{state}/clear-summary")
    versions = PartStore(spark, f"{state}/saved")

    def merged(previous: DataFrame | None, batch: DataFrame, keys: list[str], merge):
        if previous is None:
            return batch
        touched = batch.select(*keys).distinct()
        both = previous.join(touched, keys, "left_semi").unionByName(batch)
        return previous.join(touched, keys, "left_anti").unionByName(merge(both))

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"b-{batch_id:012d}"
        if versions.path_of(name):
            return
        pairs, clears = A.pair_summary(batch), A.clear_summary(batch)
        pairs = merged(pair_parts.latest(pairs.schema), pairs, A.PAIR, A.merge_pair_summaries)
        clears = merged(clear_parts.latest(clears.schema), clears, ["user_id"],
                        A.merge_clear_summaries)
        pair_parts.write(pairs, name)
        clear_parts.write(clears, name)
        pairs = spark.read.parquet(pair_parts.path_of(name))
        clears = spark.read.parquet(clear_parts.path_of(name))
        versions.write(A.state_from_summaries(pairs, clears), name)

    run_available(_file_stream(spark, events_path, BOOKMARKS, files_per_batch), apply,
                  f"{state}/checkpoint")
    names = versions.names()
    return spark.read.parquet(versions.path_of(names[-1])) if names else None


def intent_counts_stream(spark: SparkSession, messages_path: str, state: str,
                         files_per_batch: int | None = None) -> DataFrame | None:
    """Daily message, conversation and user counts per intent over a message stream."""
    log = PartStore(spark, f"{state}/events")
    versions = PartStore(spark, f"{state}/versions")
    keys = ["date", "intent"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"b-{batch_id:012d}"
        log.write(batch, name)
        if versions.path_of(name):
            return
        tagged = A.tag_intent(batch).select(F.to_date("ts").alias("date"), "intent")
        touched = tagged.distinct()
        messages = log.read(MESSAGES).withColumn("date", F.to_date("ts"))
        fresh = A.intent_counts(A.tag_intent(messages.join(
            touched.select("date").distinct(), "date", "left_semi"))).join(
            touched, keys, "left_semi")
        previous = versions.latest(fresh.schema)
        current = fresh if previous is None else previous.join(
            touched, keys, "left_anti").unionByName(fresh)
        versions.write(current, name)

    run_available(_file_stream(spark, messages_path, MESSAGES, files_per_batch), apply,
                  f"{state}/checkpoint")
    names = versions.names()
    return spark.read.parquet(versions.path_of(names[-1])) if names else None
