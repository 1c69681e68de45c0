"""User activity: saved-job bookmarks folded to current state, and chat intents.

The bookmark fold needs no ordered per-user loop.  With events ordered by
(ts, event_id) per user, a (user, job) pair is saved at the end exactly when
its last ``save`` comes after both its last ``remove`` and the user's last
``clear``; its status is its last ``status`` action if that comes after its
last ``remove`` (a clear keeps statuses), and applied_at is the time of its
last ``applied`` action if that comes after the last ``remove``.  All four
are maxima, so the fold is an ordinary partial aggregation, a user with a
huge history is never gathered into one task, and summaries of separate
event batches merge by taking maxima again (which is how the stream keeps
the state current).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

PAIR = ["user_id", "job_id"]
PAIR_FIELDS = ["last_save", "last_remove", "last_status", "last_applied"]


def _key() -> Column:
    return F.struct("ts", "event_id")


def _after(a: Column, b: Column) -> Column:
    """a is present and later than b (b may be absent)."""
    return a.isNotNull() & (b.isNull() | (a > b))


def pair_summary(events: DataFrame) -> DataFrame:
    """Per (user, job): the last save, remove, status action and applied action."""
    action = F.col("action")
    pairs = events.filter(F.col("job_id").isNotNull() & action.isin("save", "status", "remove"))
    is_status = action == "status"
    return pairs.groupBy(*PAIR).agg(
        F.max(F.when(action == "save", _key())).alias("last_save"),
        F.max(F.when(action == "remove", _key())).alias("last_remove"),
        F.max(F.when(is_status, F.struct("ts", "event_id", "status"))).alias("last_status"),
        F.max(F.when(is_status & (F.col("status") == "applied"), _key())).alias("last_applied"))


def clear_summary(events: DataFrame) -> DataFrame:
    """Per user: the last clear action."""
    return (events.filter(F.col("action") == "clear").groupBy("user_id")
            .agg(F.max(_key()).alias("last_clear")))


def merge_pair_summaries(rows: DataFrame) -> DataFrame:
    """Combine pair summaries of several event batches (a union of their rows)."""
    return rows.groupBy(*PAIR).agg(*[F.max(c).alias(c) for c in PAIR_FIELDS])


def merge_clear_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.max("last_clear").alias("last_clear"))


def state_from_summaries(pairs: DataFrame, clears: DataFrame) -> DataFrame:
    state = pairs.join(clears, "user_id", "left")
    saved = (_after(F.col("last_save"), F.col("last_remove"))
             & _after(F.col("last_save"), F.col("last_clear")))
    status_key = F.struct(F.col("last_status.ts"), F.col("last_status.event_id"))
    status = F.when(_after(status_key, F.col("last_remove")), F.col("last_status.status"))
    applied = F.when(_after(F.col("last_applied"), F.col("last_remove")),
                     F.col("last_applied.ts"))
    return state.filter(saved).select(
        "user_id", "job_id", F.coalesce(status, F.lit("interested")).alias("status"),
        applied.alias("applied_at"))


def saved_job_state(events: DataFrame) -> DataFrame:
    """Current saved (user, job) pairs with status ('interested' if none) and applied_at."""
    return state_from_summaries(pair_summary(events), clear_summary(events))


def search_saved_jobs(state: DataFrame, jobs: DataFrame, term: str = "",
                      status: str | None = None) -> DataFrame:
    """Saved jobs that are stored and whose title, company or location contains ``term``."""
    joined = state.join(jobs.select("job_id", "title", "company", "location"), "job_id")
    if term:
        t = F.lower(F.lit(term))
        joined = joined.filter(F.coalesce(F.lower("title").contains(t), F.lit(False))
                               | F.coalesce(F.lower("company").contains(t), F.lit(False))
                               | F.coalesce(F.lower("location").contains(t), F.lit(False)))
    if status is not None:
        joined = joined.filter(F.col("status") == status)
    return joined.select("user_id", "job_id", "status", "applied_at", "title", "company",
                         "location")


def bookmark_funnel(state: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per stored posting: users who have it saved, by status."""
    joined = state.join(jobs.select("job_id", "company"), "job_id")
    status = F.col("status")
    return joined.groupBy("job_id", "company").agg(
        F.count(F.lit(1)).alias("saved_users"),
        F.count_if(status == "interested").alias("interested"),
        F.count_if(status == "applied").alias("applied"),
        F.count_if(status == "rejected").alias("rejected"))


def tag_intent(messages: DataFrame) -> DataFrame:
    return messages.withColumn("intent", C.intent_of(F.col("text")))


def intent_counts(tagged: DataFrame) -> DataFrame:
    """Per UTC day and intent: messages, distinct conversations, distinct known users."""
    return tagged.groupBy(F.to_date("ts").alias("date"), "intent").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("conv_id").alias("conversations"),
        F.countDistinct("user_id").alias("users"))
