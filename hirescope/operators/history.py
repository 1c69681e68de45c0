"""Versions of postings over time: what each one said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import DATA_COLUMNS

ARRIVAL = ["fetched_at", "page_id", "position"]


def posting_versions(observed: DataFrame) -> DataFrame:
    """One row per run of equal observations of a posting, in order of time.

    ``observed`` has ``job_id``, the data columns, and the arrival columns ``fetched_at,
    page_id, position``, so pages that land late still take their place.  A posting that changes
    and changes back has three versions.  ``valid_to`` is when the next version was first seen,
    null for the latest.  All steps share one shuffle by ``job_id``.
    """
    posting = Window.partitionBy("job_id").orderBy(*ARRIVAL)
    content = F.struct(*DATA_COLUMNS)
    # The first observation starts a version whatever it says.
    changed = (F.row_number().over(posting) == 1) | ~F.lag("content").over(posting).eqNullSafe(F.col("content"))
    versions = (observed.select("job_id", *ARRIVAL, content.alias("content"))
                .withColumn("changed", changed)
                .withColumn("version", F.count_if("changed").over(posting))
                .groupBy("job_id", "version")
                .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("observations"),
                     F.first("content").alias("content")))
    following = Window.partitionBy("job_id").orderBy("version")
    return versions.select("job_id", "version", "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                           "observations", "content.*")
