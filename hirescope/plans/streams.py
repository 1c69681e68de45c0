"""Streaming jobs run over the tables of a data folder.

The table files are read as file streams (a glob pattern naming the landed
files), processed to the end with an available-now trigger, and each job
returns its final table.  State and checkpoints live in a fresh folder under
the shared work folder; calling a ``*_stream`` function again with the same
``state`` folder resumes after the last applied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir, use_utc
from ..sources.tables import read_jobs
from ..streaming.activity import intent_counts_stream, saved_state_stream
from ..streaming.postings import fetch_quality_stream, ingest_stream, new_postings_stream


def landed(root: str, name: str) -> str:
    """Glob pattern of a table's landed files in a data folder."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def run_ingest_stream(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    use_utc(spark)
    return ingest_stream(spark, landed(root, "fetched_pages"), read_jobs(spark, root),
                         fresh_dir(spark, "ingest-stream"), as_of)


def run_stream_new_postings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    use_utc(spark)
    return new_postings_stream(spark, landed(root, "fetched_pages"), read_jobs(spark, root),
                               fresh_dir(spark, "new-postings-stream"), as_of)


def run_stream_fetch_quality(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return fetch_quality_stream(spark, landed(root, "fetched_pages"),
                                fresh_dir(spark, "fetch-quality-stream"))


def run_stream_saved_job_state(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return saved_state_stream(spark, landed(root, "bookmark_events"),
                              fresh_dir(spark, "saved-state-stream"))


def run_stream_intent_counts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return intent_counts_stream(spark, landed(root, "chat_messages"),
                                fresh_dir(spark, "intent-stream"))
