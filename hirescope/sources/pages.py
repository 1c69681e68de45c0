"""Landed search-result pages: batch and streaming readers with the declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import spread
from .tables import PAGES

ITEM_FIELDS = ["id", "title", "description", "created", "redirect_url", "salary_min",
               "salary_max"]


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed pages (Parquet, or one JSON document per page) with the page schema.

    Pages carry long descriptions that every item is tagged from, so they are
    dealt evenly to the session's cores.
    """
    reader = spark.read.schema(PAGES)
    if fmt == "json":
        return spread(reader.option("multiLine", True).json(path))
    return spread(reader.format(fmt).load(path))


def stream_pages(spark: SparkSession, path: str, fmt: str = "parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream of landed pages; ``path`` is a folder or a glob pattern of files."""
    reader = spark.readStream.schema(PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    return reader.format(fmt).load(path)


def page_items(pages: DataFrame) -> DataFrame:
    """One raw row per element of each page's results, with its 0-based position.

    Empty or null result lists give no rows; a null element gives a row of
    nulls.  Nested names are flattened and page fields are carried along.
    """
    exploded = pages.select("page_id", "fetch_id", "fetched_at",
                            F.posexplode("results").alias("position", "item"))
    return exploded.select(
        "page_id", F.col("position").cast("int"), "fetch_id", "fetched_at",
        *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS],
        F.col("item.company.display_name").alias("company_name"),
        F.col("item.location.display_name").alias("location_name"),
        F.col("item.category.label").alias("category_label"))
