"""Session settings and shared working folders.

Jobs compute calendar dates in UTC, so every entry point pins the session
time zone.  Tables written by a job (new table versions, snapshots, the text
index, stream checkpoints) go under the shared folder the cluster names in
``spark.checkpoint.dir``; a local session without one gets a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def builder(app: str = "hirescope", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs expect."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (b.config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false"))


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and look-backs are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_of_ts(as_of: datetime | str | None) -> datetime:
    """The reference instant of a job as an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def lit_ts(ts: datetime) -> Column:
    return F.lit(ts).cast("timestamp")


def cutoff(as_of: datetime | str | None, days: float) -> Column:
    """Literal instant ``as_of - days``, so the comparison pushes down to the scan."""
    return lit_ts(as_of_ts(as_of) - timedelta(days=days))


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    It is ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets a fresh folder on this machine, which is then set
    as the checkpoint folder; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="hirescope-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/hirescope/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate result into the shared folder."""
    spark = df.sparkSession
    work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan evenly to at least as many tasks as the session runs at once.

    Heavy per-row work (text tagging, tokenizing) then uses every core.  The number of splits
    doesn't tell how rows are spread: a Parquet row group goes whole to one of them, so a
    table of few large groups leaves most splits empty.
    """
    return df.repartition(max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))
