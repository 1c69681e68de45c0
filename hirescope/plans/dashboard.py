"""The market dashboard as one job: every section for one look-back and city filter.

The sections come back as one long table ``(section, rank, key, metric,
value)`` so a single action computes them all; each section is the same
operator its own report uses, over the same filtered postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import market as M
from ..session import use_utc
from ..sources.tables import read_jobs

COLUMNS = ["section", "rank", "key", "metric", "value"]


def _long(df: DataFrame, section: str, key: str | None, metrics: list[str],
          order: list | None = None) -> DataFrame:
    """Melt one section to (section, rank, key, metric, value) rows.

    Every section is already cut to a few rows (a top-k, the experience bands
    or one row per day), so numbering them in one window is cheap.
    """
    if order:
        df = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        df = df.withColumn("rank", F.lit(None).cast("int"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics]))
    return df.select(F.lit(section).alias("section"), F.col("rank").cast("int"),
                     (F.col(key).cast("string") if key else F.lit(None).cast("string")
                      ).alias("key"), stacked.alias("_m")).select(
        "section", "rank", "key", "_m.metric", "_m.value")


def dashboard_report(jobs: DataFrame, days: int | None = None, location: str | None = None,
                     as_of=None, trend_days: int = 90) -> DataFrame:
    filtered = M.market_filter(jobs, days, location, as_of)
    salaries = M.salary_trends(filtered, "location", 10)
    sections = [
        _long(M.summary_stats(filtered, as_of), "summary", None,
              ["total_jobs", "total_companies", "total_locations", "avg_salary", "jobs_today",
               "jobs_this_week"]),
        _long(salaries, "salaries", "group_value",
              ["avg_salary", "median_salary", "min_salary", "max_salary", "job_count"],
              [F.col("avg_salary").desc(), F.col("group_value").asc()]),
        _long(M.top_skills(filtered, 15), "skills", "skill", ["count"],
              [F.col("count").desc(), F.col("skill").asc()]),
        _long(M.role_distribution(filtered, 10), "roles", "role", ["count"],
              [F.col("count").desc(), F.col("role").asc()]),
        _long(M.experience_distribution(filtered), "experience", "experience_level", ["count"],
              [F.col("count").desc(), F.col("experience_level").asc()]),
        _long(M.location_stats(filtered, 15), "locations", "location",
              ["job_count", "avg_salary_min", "avg_salary_max", "avg_salary"],
              [F.col("job_count").desc(), F.col("location").asc()]),
        _long(M.posting_trends(M.filter_city(jobs, location), trend_days, as_of), "trend",
              "date", ["count"], [F.col("date").asc()]),
        _long(M.salary_spread(salaries), "salary_spread", None,
              ["min_avg", "max_avg", "mean_avg"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out.select(*COLUMNS)


def run_dashboard_report(spark: SparkSession, root: str, days: int | None = 30,
                         location: str | None = "Bangalore", as_of=None) -> DataFrame:
    use_utc(spark)
    return dashboard_report(read_jobs(spark, root), days, location, as_of)
