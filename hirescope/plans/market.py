"""Market report jobs: read the postings table of a data folder and run one report.

Each ``run_*`` function takes a session and the folder holding the tables and
returns a lazy DataFrame with the report's final column names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import market as M
from ..operators import salaries as S
from ..operators.careers import role_transitions
from ..session import fresh_dir, use_utc
from ..sources.tables import JOB_COLUMNS, read_jobs


def _jobs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_jobs(spark, root)


def run_best_paid_titles(spark: SparkSession, root: str, as_of=None, city: str = "Bangalore",
                         days: int = 30, top: int = 10) -> DataFrame:
    """Which titles paid best in a city (remote included) over the last ``days`` days."""
    jobs = M.market_filter(_jobs(spark, root), days, city, as_of)
    trends = M.salary_trends(jobs, "title", top)
    return trends.select(F.col("group_value").alias("title"), "avg_salary", "median_salary",
                         "min_salary", "max_salary", "job_count")


def run_salary_trends(spark: SparkSession, root: str, group_by: str = "location",
                      days: int | None = None, location: str | None = None, top: int = 10,
                      as_of=None) -> DataFrame:
    jobs = M.market_filter(_jobs(spark, root), days, location, as_of)
    return M.salary_trends(jobs, group_by, top)


def run_top_skills(spark: SparkSession, root: str, days=None, location=None, top_n: int = 15,
                   as_of=None) -> DataFrame:
    return M.top_skills(M.market_filter(_jobs(spark, root), days, location, as_of), top_n)


def run_top_companies(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    return M.top_companies(_jobs(spark, root), top_n)


def run_location_stats(spark: SparkSession, root: str, days=None, location=None, top: int = 15,
                       as_of=None) -> DataFrame:
    return M.location_stats(M.market_filter(_jobs(spark, root), days, location, as_of), top)


def run_posting_trends(spark: SparkSession, root: str, days: int = 90, as_of=None,
                       location=None) -> DataFrame:
    jobs = M.filter_city(_jobs(spark, root), location)
    return M.posting_trends(jobs, days, as_of)


def run_experience_distribution(spark: SparkSession, root: str, days=None, location=None,
                                as_of=None) -> DataFrame:
    return M.experience_distribution(M.market_filter(_jobs(spark, root), days, location, as_of))


def run_role_distribution(spark: SparkSession, root: str, days=None, location=None,
                          top_n: int = 10, as_of=None) -> DataFrame:
    return M.role_distribution(M.market_filter(_jobs(spark, root), days, location, as_of), top_n)


def run_summary_stats(spark: SparkSession, root: str, days=None, location=None,
                      as_of=None) -> DataFrame:
    return M.summary_stats(M.market_filter(_jobs(spark, root), days, location, as_of), as_of)


def run_market_overview(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    return M.market_overview(M.filter_recent(_jobs(spark, root), days, as_of))


def run_salary_spread(spark: SparkSession, root: str, group_by: str = "location", days=None,
                      location=None, top: int = 10, as_of=None) -> DataFrame:
    return M.salary_spread(run_salary_trends(spark, root, group_by, days, location, top, as_of))


def run_recent_top_companies(spark: SparkSession, root: str, newest: int = 100,
                             top: int = 5) -> DataFrame:
    return M.recent_top_companies(_jobs(spark, root), newest, top)


def run_location_share(spark: SparkSession, root: str, top: int = 8) -> DataFrame:
    return M.location_share(_jobs(spark, root), top)


def run_filter_recent(spark: SparkSession, root: str, days: int | None = 30,
                      as_of=None) -> DataFrame:
    return M.filter_recent(_jobs(spark, root), days, as_of).select(*JOB_COLUMNS)


def run_filter_city(spark: SparkSession, root: str, location: str = "") -> DataFrame:
    return M.filter_city(_jobs(spark, root), location).select(*JOB_COLUMNS)


def run_search_jobs(spark: SparkSession, root: str, location: str | None = None,
                    company: str | None = None, mode: str = "regex") -> DataFrame:
    return M.search_jobs(_jobs(spark, root), location, company, mode).select(*JOB_COLUMNS)


def run_salary_midpoints(spark: SparkSession, root: str) -> DataFrame:
    return M.salary_midpoints(_jobs(spark, root)).select(
        "job_id", "title", "company", "location", "salary_min", "salary_max", "posted_date",
        "midpoint")


def run_latest_jobs(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    return M.latest_jobs(_jobs(spark, root), n).select(
        "rank", "job_id", "title", "company", "location", "posted_date")


def run_page_jobs(spark: SparkSession, root: str, page: int = 1, limit: int = 20, days=None,
                  location: str | None = None, company: str | None = None,
                  as_of=None) -> DataFrame:
    matches = M.search_jobs(M.filter_recent(_jobs(spark, root), days, as_of), location, company)
    matches = matches.select("job_id", "title", "company", "location", "posted_date")
    return M.page_jobs(matches, page, limit).select(
        "rank", "job_id", "title", "company", "location", "posted_date", "total", "pages")


def run_role_catalog(spark: SparkSession, root: str) -> DataFrame:
    return M.role_catalog(_jobs(spark, root))


def run_distinct_skills(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_skills(_jobs(spark, root))


def run_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_values(_jobs(spark, root), "location")


def run_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_values(_jobs(spark, root), "company")


def run_distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_cities(_jobs(spark, root))


def run_city_summary(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    return M.city_summary(M.filter_recent(_jobs(spark, root), days, as_of), as_of)


def run_salary_by_city(spark: SparkSession, root: str, days=None, as_of=None) -> DataFrame:
    return M.salary_by_city(M.filter_recent(_jobs(spark, root), days, as_of))


def run_salary_by_role(spark: SparkSession, root: str, days=None, location=None,
                       as_of=None) -> DataFrame:
    return M.salary_by_role(M.market_filter(_jobs(spark, root), days, location, as_of))


def run_salary_by_experience(spark: SparkSession, root: str, days=None,
                             as_of=None) -> DataFrame:
    """Pay per experience band within each city, for postings with a known salary."""
    return M.salary_by_experience(M.filter_recent(_jobs(spark, root), days, as_of))


def run_company_hiring_velocity(spark: SparkSession, root: str, as_of=None,
                                weeks: int = 13) -> DataFrame:
    """Which companies are hiring faster or slower than in the quarter before."""
    return M.company_hiring_velocity(_jobs(spark, root), as_of, weeks)


def run_skill_demand_by_city(spark: SparkSession, root: str, days=None, top_n: int = 15,
                             as_of=None) -> DataFrame:
    return M.skill_demand_by_city(M.filter_recent(_jobs(spark, root), days, as_of), top_n)


def run_daily_postings_by_city(spark: SparkSession, root: str, days: int = 30,
                               as_of=None) -> DataFrame:
    return M.daily_postings_by_city(_jobs(spark, root), days, as_of)


def run_trending_skills(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    """Which skills gain or lose ground."""
    return M.trending_skills(_jobs(spark, root), days, as_of)


def run_salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    """A yearly salary for every posting, whether it states one or not."""
    return S.estimate_salaries(_jobs(spark, root))


def run_repair_salaries(spark: SparkSession, root: str, factor: float = 10, path: str | None = None) -> DataFrame:
    """Repairs of implausible salaries, saved to ``path`` for the salary reports to join.

    The stored postings stay as they are.
    """
    path = path or fresh_dir(spark, "salary-repairs")
    repairs = S.repair_salaries(_jobs(spark, root), factor)
    repairs.write.parquet(path)
    return spark.read.schema(repairs.schema).parquet(path)


def run_skill_cooccurrence(spark: SparkSession, root: str, days=None, as_of=None) -> DataFrame:
    return M.skill_cooccurrence(M.filter_recent(_jobs(spark, root), days, as_of))


def run_repost_detection(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return M.reposts(_jobs(spark, root), days)


def run_skill_salary(spark: SparkSession, root: str, days=None, as_of=None) -> DataFrame:
    return M.skill_salary(M.filter_recent(_jobs(spark, root), days, as_of))


def run_experience_by_role(spark: SparkSession, root: str, days=None, as_of=None) -> DataFrame:
    return M.experience_by_role(M.filter_recent(_jobs(spark, root), days, as_of))


def run_tag_city(spark: SparkSession, root: str) -> DataFrame:
    return M.with_city(_jobs(spark, root)).select("job_id", "city")


def run_tag_role(spark: SparkSession, root: str) -> DataFrame:
    return M.with_role(_jobs(spark, root)).select("job_id", "title", "role")


def run_role_transitions(spark: SparkSession, root: str, days=None, as_of=None) -> DataFrame:
    """What a move from each role to each other one takes and pays."""
    return role_transitions(M.filter_recent(_jobs(spark, root), days, as_of))
