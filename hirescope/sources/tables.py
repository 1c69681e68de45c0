"""Declared schemas of the stored tables and readers that apply them.

Every table is read with an explicit schema, so a scan never infers types and
Parquet column pruning and filter pushdown apply to whatever the job selects.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The stored postings table, keyed by job_id.
JOBS = _struct(
    ("job_id", S), ("title", S), ("company", S), ("location", S), ("skills", S),
    ("experience", S), ("salary", S), ("salary_min", L), ("salary_max", L),
    ("description", S), ("url", S), ("category", S), ("posted_date", TS), ("created_at", TS))
JOB_COLUMNS = JOBS.fieldNames()
# The 13 public columns: every stored column but created_at.
PUBLIC_COLUMNS = JOB_COLUMNS[:-1]
# The 12 data columns an update overwrites.
DATA_COLUMNS = JOB_COLUMNS[1:-1]

ITEM = _struct(
    ("id", S), ("title", S), ("description", S), ("created", S), ("redirect_url", S),
    ("salary_min", D), ("salary_max", D),
    ("company", _struct(("display_name", S))),
    ("location", _struct(("display_name", S))),
    ("category", _struct(("label", S))))

# One landed search-result page.
PAGES = _struct(
    ("page_id", L), ("fetch_id", L), ("fetched_at", TS), ("search_role", S),
    ("search_city", S), ("page_no", I), ("results", T.ArrayType(ITEM, True)))

# Column order of a CSV snapshot, as the ingest writes it.
SNAPSHOT_COLUMNS = ["job_id", "title", "company", "skills", "location", "experience", "salary",
                    "salary_min", "salary_max", "description", "posted_date", "url", "category"]
SNAPSHOT_TEXT = _struct(*[(c, S) for c in SNAPSHOT_COLUMNS])
# Snapshot records gathered into one table, one row per CSV record.
SNAPSHOT_ROWS = _struct(*[(c, S) for c in SNAPSHOT_COLUMNS],
                        ("snapshot_name", S), ("row_no", L), ("file_modified", TS))

PROFILES = _struct(
    ("profile_id", L), ("user_id", L), ("skills", T.ArrayType(S, True)), ("role", S),
    ("experience", S), ("location", S), ("preferred_locations", T.ArrayType(S, True)),
    ("top_n", I), ("created_at", TS))

BOOKMARKS = _struct(("event_id", L), ("ts", TS), ("user_id", L), ("job_id", S),
                    ("action", S), ("status", S))

MESSAGES = _struct(("message_id", L), ("conv_id", L), ("user_id", L), ("ts", TS), ("text", S))

COURSES = _struct(("skill", S), ("resource", S))

SCHEMAS: dict[str, T.StructType] = {
    "job_postings": JOBS,
    "fetched_pages": PAGES,
    "job_snapshots": SNAPSHOT_ROWS,
    "candidate_profiles": PROFILES,
    "bookmark_events": BOOKMARKS,
    "chat_messages": MESSAGES,
    "course_catalog": COURSES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> str:
    """A digest of a table's files, which changes whenever the table is written again.

    A file is known by its name, as Spark never reuses one; size and time of the whole tell a
    single file that was replaced.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = [fs.getContentSummary(root).getLength(), fs.getFileStatus(root).getModificationTime(),
             *sorted(spark.read.parquet(path).inputFiles())]
    return hashlib.sha256("\n".join(map(str, state)).encode()).hexdigest()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_postings")


def read_jobs_jdbc(spark: SparkSession, url: str, table: str = "jobs",
                   lower: str | None = None, upper: str | None = None, partitions: int = 16,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read the stored postings from a database table, cast to the table schema.

    With ``lower`` and ``upper`` posting dates the read is split into
    ``partitions`` range queries on posted_date, so executors fetch in
    parallel and a date filter on the result is pushed into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower and upper:
        reader = (reader.option("partitionColumn", "posted_date").option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    raw = reader.load()
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in JOBS.fields])
