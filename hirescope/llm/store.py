"""Intermediate tables of long jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import fresh_dir

# Rows handed to a Python task at once; texts may be long, so batches stay small.
BATCH_ROWS = 500


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate result once and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and nothing is computed twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Bound the memory of Python tasks that receive whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
