"""Market analytics over the stored postings: filters, aggregates, top-k and sets.

Each function maps a postings DataFrame to a result DataFrame and stays lazy.
Aggregates are written so that the partial (map-side) aggregation does most of
the work: medians first collapse rows to (group, value, count) and only then
take an exact weighted percentile, so a group's final task holds one entry per
distinct value rather than every row.  Ties in every ranking are broken by the
group key, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..session import as_of_ts, cutoff, lit_ts

def midpoint() -> Column:
    return (F.col("salary_min") + F.col("salary_max")) / 2


def known_salary() -> Column:
    """Both salary bounds known (above zero)."""
    return (F.col("salary_min") > 0) & (F.col("salary_max") > 0)


# ----------------------------------------------------------------------------- filters

def filter_recent(jobs: DataFrame, days: float | None = 30, as_of=None) -> DataFrame:
    """Rows with posted_date >= as_of - days; no upper bound.  None or 0 keeps all."""
    if not days:
        return jobs
    return jobs.filter(F.col("posted_date") >= cutoff(as_of, days))


def filter_city(jobs: DataFrame, location: str | None = "") -> DataFrame:
    """Rows whose normalized city equals ``location`` ignoring case, plus every Remote row.

    An empty argument or exactly ``All`` keeps every row.  The argument itself
    is not normalized.
    """
    if not location or location == "All":
        return jobs
    city = C.city_of(F.col("location"))
    return jobs.filter((F.lower(city) == F.lower(F.lit(location)))
                       | (city == F.lit(rules.REMOTE_CITY)))


def market_filter(jobs: DataFrame, days: float | None = None, location: str | None = None,
                  as_of=None) -> DataFrame:
    """The look-back and city filters every dashboard section takes."""
    return filter_city(filter_recent(jobs, days, as_of), location)


def search_jobs(jobs: DataFrame, location: str | None = None, company: str | None = None,
                mode: str = "regex") -> DataFrame:
    """Rows whose raw location and company match case-insensitive regular expressions.

    With ``mode='contains'`` the location is a literal substring ignoring case
    and the company is not used.  Null text never matches.
    """
    if mode == "contains":
        if location:
            jobs = jobs.filter(F.lower(F.col("location")).contains(F.lower(F.lit(location))))
        return jobs
    if location:
        jobs = jobs.filter(F.col("location").rlike("(?iu)" + location))
    if company:
        jobs = jobs.filter(F.col("company").rlike("(?iu)" + company))
    return jobs


def salary_midpoints(jobs: DataFrame) -> DataFrame:
    """Rows with both salary bounds above zero, with their unrounded midpoint."""
    return jobs.filter(known_salary()).withColumn("midpoint", midpoint().cast("double"))


# ----------------------------------------------------------------------------- helpers

def with_city(jobs: DataFrame, name: str = "city") -> DataFrame:
    return jobs.withColumn(name, C.city_of(F.col("location")))


def with_role(jobs: DataFrame, name: str = "role") -> DataFrame:
    return jobs.withColumn(name, C.role_of(F.col("title"), F.col("skills")))


def top_by_count(counts: DataFrame, count_col: str, key: str, n: int | None) -> DataFrame:
    ordered = counts.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return ordered.limit(n) if n is not None else ordered


def top_k_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows of a global order with their position.

    The sort and limit run as one top-k (each task keeps n rows); only those n
    rows reach the numbering window.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_within(df: DataFrame, part: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each partition; the literal bound lets Spark apply
    a partial per-task limit before the shuffle (WindowGroupLimit)."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def salary_stats(salaried: DataFrame, keys: list[str], value: str = "midpoint") -> DataFrame:
    """Mean, exact median, min, max and count of ``value`` per group, rounded half to even.

    Rows are first collapsed to (keys, value, rows) so the median's final
    aggregation sees each distinct value once with its multiplicity.
    """
    per_value = salaried.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy(*keys).agg(
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("_avg"),
        F.percentile(F.col(value), F.lit(0.5), F.col("_n")).alias("_median"),
        F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.sum("_n").cast("long").alias("job_count"))
    return stats.select(
        *keys,
        F.bround("_avg", 0).alias("avg_salary"),
        F.bround("_median", 0).alias("median_salary"),
        F.bround("_min", 0).alias("min_salary"),
        F.bround("_max", 0).alias("max_salary"),
        "job_count")


def exploded_skills(jobs: DataFrame, distinct_per_posting: bool = False) -> DataFrame:
    tokens = C.skill_tokens(F.col("skills"))
    if distinct_per_posting:
        tokens = F.array_distinct(tokens)
    return jobs.withColumn("skill", F.explode(tokens))


def headline_figures(as_of=None) -> list[Column]:
    """Aggregate expressions of the headline market figures."""
    day = F.to_date(lit_ts(as_of_ts(as_of)))
    posted_day = F.to_date("posted_date")
    return [
        F.count(F.lit(1)).alias("total_jobs"),
        F.countDistinct("company").alias("total_companies"),
        F.countDistinct("location").alias("total_locations"),
        F.coalesce(F.avg(F.when(known_salary(), midpoint())).cast("long"), F.lit(0)).alias(
            "avg_salary"),
        F.count_if(posted_day == day).alias("jobs_today"),
        F.count_if(posted_day >= F.date_sub(day, 7)).alias("jobs_this_week"),
    ]


def calendar_days(as_of, days: int) -> tuple[Column, Column]:
    ts = as_of_ts(as_of)
    return F.to_date(cutoff(ts, days)), F.to_date(lit_ts(ts))


# ----------------------------------------------------------------------------- aggregates

def salary_trends(jobs: DataFrame, group_by: str = "location", top: int | None = 10) -> DataFrame:
    """Salary statistics of known-salary postings per raw group value, best paid first."""
    salaried = salary_midpoints(jobs).filter(F.col(group_by).isNotNull())
    stats = salary_stats(salaried.select(F.col(group_by).alias("group_value"), "midpoint"),
                         ["group_value"])
    return top_by_count(stats, "avg_salary", "group_value", top)


def top_skills(jobs: DataFrame, top_n: int | None = 15) -> DataFrame:
    """Occurrences of each trimmed, non-empty, case-kept skill token."""
    counts = exploded_skills(jobs).groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
    return top_by_count(counts, "count", "skill", top_n)


def top_companies(jobs: DataFrame, top_n: int | None = 15) -> DataFrame:
    counts = (jobs.filter(F.col("company").isNotNull()).groupBy("company")
              .agg(F.count(F.lit(1)).alias("job_count")))
    return top_by_count(counts, "job_count", "company", top_n)


def location_stats(jobs: DataFrame, top: int | None = 15) -> DataFrame:
    """Counts and mean salary bounds per raw location, unknown salaries counted as 0."""
    stats = (jobs.filter(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.bround(F.avg("salary_min"), 0).alias("avg_salary_min"),
        F.bround(F.avg("salary_max"), 0).alias("avg_salary_max"))
        .withColumn("avg_salary", (F.col("avg_salary_min") + F.col("avg_salary_max")) / 2))
    return top_by_count(stats, "job_count", "location", top)


def posting_trends(jobs: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Zero-filled daily counts from the date of as_of - days through as_of's date.

    The calendar is generated from the aggregate itself, so no posting in the
    window gives no rows.
    """
    counted = filter_recent(jobs, days, as_of)
    per_day = counted.groupBy(F.to_date("posted_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))
    start, end = calendar_days(as_of, days)
    calendar = (per_day.agg(F.sum("n").alias("total")).filter(F.col("total") > 0)
                .select(F.explode(F.sequence(start, end)).alias("date")))
    return (calendar.join(per_day, "date", "left")
            .select("date", F.coalesce("n", F.lit(0)).cast("long").alias("count")))


def experience_distribution(jobs: DataFrame) -> DataFrame:
    counts = (jobs.filter(F.col("experience").isNotNull())
              .groupBy(F.col("experience").alias("experience_level"))
              .agg(F.count(F.lit(1)).alias("count")))
    return top_by_count(counts, "count", "experience_level", None)


def role_distribution(jobs: DataFrame, top_n: int | None = 10) -> DataFrame:
    counts = with_role(jobs).groupBy("role").agg(F.count(F.lit(1)).alias("count"))
    return top_by_count(counts, "count", "role", top_n)


def summary_stats(jobs: DataFrame, as_of=None) -> DataFrame:
    """One row of headline figures; empty input gives zeros."""
    return jobs.agg(*headline_figures(as_of))


def market_overview(jobs: DataFrame, top: int = 10) -> DataFrame:
    """Top companies, top raw locations and mean salaries (zeros included) as rows."""
    def section(col: str) -> DataFrame:
        counts = (jobs.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key"))
                  .agg(F.count(F.lit(1)).alias("value")))
        ranked = top_k_ranked(counts, [F.col("value").desc(), F.col("key").asc()], top)
        return ranked.select(F.lit(col).alias("section"), F.col("rank").cast("int"),
                             "key", F.col("value").cast("long"))

    means = jobs.agg(F.avg("salary_min").alias("avg_salary_min"),
                     F.avg("salary_max").alias("avg_salary_max"),
                     F.avg(midpoint()).alias("avg_salary"))
    salary = means.select(F.expr(
        "stack(3, 'avg_salary_min', avg_salary_min, 'avg_salary_max', avg_salary_max,"
        " 'avg_salary', avg_salary) AS (key, mean)")).select(
        F.lit("salary").alias("section"), F.lit(None).cast("int").alias("rank"), "key",
        F.col("mean").cast("long").alias("value"))
    return section("company").unionByName(section("location")).unionByName(salary)


def salary_spread(trends: DataFrame) -> DataFrame:
    """Min, max and unweighted mean of the positive group averages of salary_trends."""
    shown = trends.filter(F.col("avg_salary") > 0)
    return shown.agg(F.min("avg_salary").alias("min_avg"), F.max("avg_salary").alias("max_avg"),
                     F.avg("avg_salary").alias("mean_avg"))


def recent_top_companies(jobs: DataFrame, newest: int = 100, top: int = 5) -> DataFrame:
    latest = jobs.orderBy(F.col("posted_date").desc(), F.col("job_id").asc()).limit(newest)
    company = F.when(F.col("company").isNull() | (F.col("company") == ""),
                     F.lit("Unknown")).otherwise(F.col("company"))
    counts = latest.groupBy(company.alias("company")).agg(F.count(F.lit(1)).alias("job_count"))
    return top_by_count(counts, "job_count", "company", top)


def location_share(jobs: DataFrame, top: int = 8) -> DataFrame:
    """Top raw locations with their percentage of all postings, to one place."""
    location = F.when(F.col("location").isNull() | (F.col("location") == ""),
                      F.lit("Unknown")).otherwise(F.col("location"))
    counts = jobs.groupBy(location.alias("location")).agg(F.count(F.lit(1)).alias("job_count"))
    total = jobs.agg(F.count(F.lit(1))).scalar()
    return (top_by_count(counts, "job_count", "location", top)
            .withColumn("percent", F.round(F.col("job_count") * 100.0 / total, 1)))


def latest_jobs(jobs: DataFrame, n: int = 10000) -> DataFrame:
    """The newest n postings with their position.

    The top-k runs on narrow (posted_date, job_id) pairs from the newest days
    that hold n postings, so the final merge stays near n rows; the other
    columns are joined back for the n winners (broadcast when n is small).
    """
    order = [F.col("posted_date").desc(), F.col("job_id").asc()]
    keys = jobs.select("job_id", "posted_date", F.to_date("posted_date").alias("_day"))
    winners = top_k_ranked(keys.filter(F.col("_day") >= newest_days_cut(keys, n))
                           .drop("_day"), order, n)
    return winners.join(jobs.drop("posted_date"), "job_id")


def newest_days_cut(keys: DataFrame, n: int) -> Column:
    """The latest UTC day on or after which at least n rows fall (else the earliest day).

    Every one of the n newest rows is dated on or after it, so a top-n over
    the rows from that day on is exact, and each task hands the final merge
    at most those rows instead of n rows per task.  The per-day counts are
    one small aggregate.
    """
    per_day = keys.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    running = per_day.withColumn("_from", F.sum("_n").over(
        Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, 0)))
    enough = running.filter(F.col("_from") >= n).agg(F.max("_day")).scalar()
    return F.coalesce(enough, per_day.agg(F.min("_day")).scalar())


def days_of_page(matches: DataFrame, start: int, limit: int) -> tuple[DataFrame, int]:
    """The matches of the days that hold a page, and how many newer matches there are.

    The days come from one small table of counts, so their dates are pushed down to the scan
    and a deep page sorts no newer postings.  Matches without a date come last.
    """
    newer = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (matches.groupBy(F.to_date("posted_date").alias("day")).agg(F.count("*").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(newer), F.lit(0)))
            .where((F.col("before") < start + limit) & (F.col("before") + F.col("n") > start)))
    span = days.agg(F.min("day").alias("first"), F.date_add(F.max("day"), 1).alias("end"),
                    F.count_if(F.col("day").isNull()).alias("undated"), F.min("before").alias("before")).first()
    posted = F.col("posted_date")
    held = F.lit(False) if span.first is None else (posted >= F.lit(span.first)) & (posted < F.lit(span.end))
    return matches.where(held | posted.isNull() if span.undated else held), span.before or 0


def page_jobs(matches: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One 1-based page of the matches, newest first, with the total and page count."""
    order = [F.col("posted_date").desc(), F.col("job_id").asc()]
    start = (page - 1) * limit
    total = matches.agg(F.count(F.lit(1))).scalar()
    near, before = days_of_page(matches, start, limit) if start > 0 else (matches, 0)
    window = near.orderBy(*order).offset(start - before).limit(limit)
    return window.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long").alias("rank"),
        "*",
        total.cast("long").alias("total"),
        F.ceil(total / F.lit(limit)).cast("long").alias("pages"))


def role_catalog(jobs: DataFrame, limit: int = 100) -> DataFrame:
    """Distinct short role names cut from titles, in code-point order."""
    titles = jobs.select("title").filter(F.col("title").isNotNull()).distinct()
    t = F.col("title")
    keep = (F.length(t) <= 80) & ((F.length(t) - F.length(F.regexp_replace(t, r"\(", ""))) <= 2)
    cut = C.strip_ws(F.substring_index(F.substring_index(F.substring_index(t, "-", 1), "|", 1),
                                       "(", 1))
    roles = (titles.filter(keep).select(cut.alias("role"))
             .filter((F.length("role") > 5) & ~F.col("role").rlike(r"(?U)^\d+$")))
    return roles.distinct().orderBy("role").limit(limit)


def distinct_skills(jobs: DataFrame) -> DataFrame:
    parts = F.transform(F.split(F.col("skills"), ","), C.strip_ws)
    return (jobs.filter(F.col("skills").isNotNull()).select(F.explode(parts).alias("skill"))
            .distinct().orderBy("skill"))


def distinct_values(jobs: DataFrame, col: str) -> DataFrame:
    return jobs.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)


def distinct_cities(jobs: DataFrame) -> DataFrame:
    dropped = [rules.OTHER_CITY, rules.UNKNOWN_CITY, "India"]
    cities = with_city(jobs).select("city").distinct()
    return cities.filter(~F.col("city").isin(dropped)).orderBy("city")


# ----------------------------------------------------------------------------- per city / role

def city_summary(jobs: DataFrame, as_of=None) -> DataFrame:
    """Headline figures for every normalized city; Remote counts only under Remote."""
    return with_city(jobs).groupBy("city").agg(*headline_figures(as_of))


def salary_by_city(jobs: DataFrame) -> DataFrame:
    salaried = with_city(salary_midpoints(jobs)).select("city", "midpoint")
    return salary_stats(salaried, ["city"])


def salary_by_role(jobs: DataFrame) -> DataFrame:
    salaried = with_role(salary_midpoints(jobs)).select("role", "midpoint")
    return top_by_count(salary_stats(salaried, ["role"]), "avg_salary", "role", None)


def salary_by_experience(jobs: DataFrame) -> DataFrame:
    """Salary statistics per normalized city and experience band, known salaries only."""
    salaried = with_city(salary_midpoints(jobs)).filter(F.col("experience").isNotNull())
    stats = salary_stats(salaried.select("city", F.col("experience").alias("experience_level"),
                                         "midpoint"), ["city", "experience_level"])
    return stats.orderBy("city", "experience_level")


def company_hiring_velocity(jobs: DataFrame, as_of=None, weeks: int = 13) -> DataFrame:
    """Per company: postings in the last ``weeks`` weeks, in the weeks before, and the change.

    One pass with conditional counts; the scan reads only the two windows.
    """
    recent_from, previous_from = cutoff(as_of, 7 * weeks), cutoff(as_of, 14 * weeks)
    posted = F.col("posted_date")
    counts = (jobs.filter((posted >= previous_from) & F.col("company").isNotNull())
              .groupBy("company").agg(
                  F.count_if(posted >= recent_from).alias("recent_postings"),
                  F.count_if(posted < recent_from).alias("previous_postings")))
    recent, previous = F.col("recent_postings"), F.col("previous_postings")
    return counts.select(
        "company", "recent_postings", "previous_postings",
        F.bround(recent / F.lit(weeks), 2).alias("weekly_rate"),
        (recent - previous).alias("change"),
        F.when(previous > 0, F.bround(recent / previous - 1, 4)).alias("growth")
    ).orderBy(recent.desc(), F.col("company").asc())


def skill_demand_by_city(jobs: DataFrame, top_n: int = 15) -> DataFrame:
    counts = (exploded_skills(with_city(jobs)).groupBy("city", "skill")
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = ranked_within(counts, ["city"], [F.col("count").desc(), F.col("skill").asc()],
                           top_n)
    return ranked.select("city", F.col("rank").cast("int"), "skill", "count")


def daily_postings_by_city(jobs: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Zero-filled daily counts per city, for cities with a posting in the window."""
    counted = with_city(filter_recent(jobs, days, as_of))
    per_day = counted.groupBy("city", F.to_date("posted_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))
    start, end = calendar_days(as_of, days)
    calendar = (per_day.select("city").distinct()
                .select("city", F.explode(F.sequence(start, end)).alias("date")))
    return (calendar.join(per_day, ["city", "date"], "left")
            .select("city", "date", F.coalesce("n", F.lit(0)).cast("long").alias("count")))


def skill_salary(jobs: DataFrame) -> DataFrame:
    """Mean and median midpoint of the known-salary postings that list each skill."""
    salaried = exploded_skills(salary_midpoints(jobs), distinct_per_posting=True)
    stats = salary_stats(salaried.select("skill", "midpoint"), ["skill"])
    return top_by_count(stats.select("skill", "job_count", "avg_salary", "median_salary"),
                        "avg_salary", "skill", None)


def trending_skills(jobs: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Each skill's share of the postings of the last ``days`` days and of as many days before."""
    recent = F.col("posted_date") >= cutoff(as_of, days)
    window = jobs.where(F.col("posted_date") >= cutoff(as_of, 2 * days)).select("skills", recent.alias("recent"))
    postings = window.agg(F.struct(F.count_if("recent").alias("recent"),
                                   F.count_if(~F.col("recent")).alias("previous"))).scalar()
    counts = exploded_skills(window, distinct_per_posting=True).groupBy("skill").agg(
        F.count_if("recent").alias("recent_jobs"), F.count_if(~F.col("recent")).alias("previous_jobs"))

    def share(period: str) -> Column:
        total = F.col("postings").getField(period)
        return F.when(total > 0, 100.0 * F.col(f"{period}_jobs") / total).alias(f"{period}_share")

    shares = counts.withColumn("postings", postings).select(
        "skill", "recent_jobs", "previous_jobs", share("recent"), share("previous"))
    return shares.withColumn("growth", F.when(
        F.col("previous_jobs") > 0, F.col("recent_share") / F.col("previous_share")))


def skill_cooccurrence(jobs: DataFrame) -> DataFrame:
    """How many postings list both skills of each pair; pairs form within one posting only."""
    skills = F.sort_array(F.array_distinct(C.skill_tokens(F.col("skills"))))
    first = jobs.select(skills.alias("skills")).select(
        "skills", F.posexplode("skills").alias("place", "skill_a"))
    later = F.slice("skills", F.col("place") + 2, F.size("skills"))
    return (first.select("skill_a", F.explode(later).alias("skill_b"))
            .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.desc("job_count"), "skill_a", "skill_b"))


def reposts(jobs: DataFrame, days: int = 30) -> DataFrame:
    """Postings listed again under a new id at most ``days`` days after the one before.

    Postings belong together when company, title and location are equal but for case and
    outer white space.  Each repost names the one before it, the posting that began its
    unbroken chain, and its place in that chain.
    """
    parts = ["company", "title", "location"]
    rows = jobs.select("job_id", *parts, "posted_date", *[
        F.lower(C.strip_ws(F.col(c))).alias(f"same_{c}") for c in parts])
    rows = rows.filter((F.col("same_company") != "unknown") & (F.col("same_company") != "")
                       & (F.col("same_title") != "") & (F.col("same_location") != ""))
    group = Window.partitionBy(*[f"same_{c}" for c in parts]).orderBy("posted_date", "job_id")
    gap = F.col("posted_date") - F.col("previous_posted_date")
    fresh = ~F.coalesce(gap <= F.make_dt_interval(F.lit(days)), F.lit(False))
    chained = (rows.withColumns({
        "previous_job_id": F.lag("job_id").over(group),
        "previous_posted_date": F.lag("posted_date").over(group),
        "place": F.row_number().over(group)})
        .withColumn("start", F.when(fresh, F.struct("place", "job_id")))
        .withColumn("origin", F.last("start", ignorenulls=True).over(
            group.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return chained.filter(F.col("start").isNull()).select(
        "job_id", *parts, "posted_date", "previous_job_id", "previous_posted_date",
        F.col("origin.job_id").alias("original_job_id"),
        (F.col("place") - F.col("origin.place")).cast("long").alias("repost_no"))


def experience_by_role(jobs: DataFrame) -> DataFrame:
    return (with_role(jobs).filter(F.col("experience").isNotNull())
            .groupBy("role", F.col("experience").alias("experience_level"))
            .agg(F.count(F.lit(1)).alias("count")))
