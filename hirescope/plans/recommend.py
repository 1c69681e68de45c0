"""Recommendation jobs over the candidate profiles and the stored postings.

The text index is fitted once per distinct profile scope, saved as Parquet
tables and loaded back before ranking, so every later step reads the fitted
index instead of recomputing it.  The reports on recommendations share one
saved ranking.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import gaps as G
from ..operators import recommend as R
from ..operators.textindex import TextIndex, load_index
from ..session import as_of_ts, fresh_dir, use_utc, work_root
from ..sources.tables import read_jobs, read_table, table_path, table_version
from ..streaming.store import PartStore


@dataclass
class Context:
    jobs: DataFrame
    profiles: DataFrame
    corpus: DataFrame


def context(spark: SparkSession, root: str, as_of=None) -> Context:
    """Postings, prepared profiles and the recent corpus of a data folder.

    The corpus (recent postings with their city) feeds tokenizing, scoping
    and scoring, so it is written once instead of being rescanned and
    re-tagged by each of them, and each reads only the columns it needs.
    """
    use_utc(spark)
    jobs = read_jobs(spark, root)
    profiles = R.prepare_profiles(read_table(spark, root, "candidate_profiles"))
    corpus = R.recent_corpus(jobs, as_of).select(
        "job_id", "title", "skills", "description", "experience", "location", "city")
    path = fresh_dir(spark, "corpus")
    corpus.write.parquet(path)
    return Context(jobs, profiles, spark.read.schema(corpus.schema).parquet(path))


def fitted_index(spark: SparkSession, ctx: Context, path: str | None = None) -> TextIndex:
    """Fit one index per distinct profile scope, save it and load it back."""
    path = path or fresh_dir(spark, "text-index")
    R.save_scopes(ctx.profiles, ctx.corpus, path)
    return load_index(spark, path)


def ranked(spark: SparkSession, ctx: Context, mode: str = "range") -> DataFrame:
    return R.recommend(ctx.profiles, ctx.corpus, fitted_index(spark, ctx), mode)


def saved_ranking(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ranking of all profiles, made once for each state of the postings and profiles.

    It is kept in the work folder under the application's id, so all reports of one
    application read it, and new code never meets an old ranking.
    """
    inputs = [table_version(spark, table_path(root, name)) for name in ("job_postings", "candidate_profiles")]
    name = hashlib.sha256(" ".join([*inputs, as_of_ts(as_of).isoformat()]).encode()).hexdigest()
    store = PartStore(spark, f"{work_root(spark)}/hirescope/rankings-{spark.sparkContext.applicationId}")
    path = store.path_of(name) or store.write(ranked(spark, context(spark, root, as_of)), name)
    return spark.read.parquet(path)


def report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The recommendation report, with the profile's skills kept for the browser reports."""
    use_utc(spark)
    profiles = R.prepare_profiles(read_table(spark, root, "candidate_profiles"))
    return G.recommendation_report(saved_ranking(spark, root, as_of), profiles, read_jobs(spark, root))


def run_tag_experience_range(spark: SparkSession, root: str) -> DataFrame:
    """Years range of each profile's own experience text (no request default)."""
    use_utc(spark)
    profiles = read_table(spark, root, "candidate_profiles")
    rng = C.experience_range_of(F.col("experience"))
    return profiles.select("profile_id", rng.getField("min_years").alias("min_years"),
                           rng.getField("max_years").alias("max_years"))


def run_candidate_scopes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    members = R.scope_members(ctx.corpus, ctx.profiles.select("scope"))
    return R.candidate_scopes(ctx.profiles, members)


def run_fit_text_index(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The vocabulary per scope; the per-posting weights are written beside it."""
    ctx = context(spark, root, as_of)
    return fitted_index(spark, ctx).vocabulary.select("scope", "term", "total_count", "df", "idf")


def run_persist_text_index(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    path = fresh_dir(spark, "text-index")
    R.save_scopes(ctx.profiles, ctx.corpus, path)
    return load_index(spark, path).vocabulary.select("scope", "term", "total_count", "df", "idf")


def run_text_similarity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    return R.text_similarity(ctx.profiles, fitted_index(spark, ctx))


def run_experience_scores(spark: SparkSession, root: str, mode: str = "range",
                          as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    members = R.scope_members(ctx.corpus, ctx.profiles.select("scope"))
    return R.experience_scores(ctx.profiles, members, ctx.corpus, mode)


def run_location_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    members = R.scope_members(ctx.corpus, ctx.profiles.select("scope"))
    return R.location_scores(ctx.profiles, members, ctx.corpus)


def run_recommend_jobs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ranked(spark, context(spark, root, as_of), "range")


def run_recommend_jobs_as_shipped(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ranked(spark, context(spark, root, as_of), "zero")


def run_recommendation_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return report(spark, root, as_of).select(*G.REPORT_COLUMNS)


def run_filter_recommendations(spark: SparkSession, root: str, min_score: float = 0,
                               location_only: bool = False, skills_only: bool = False,
                               as_of=None) -> DataFrame:
    shown = G.filter_recommendations(report(spark, root, as_of), min_score, location_only,
                                     skills_only)
    return shown.select(*G.FILTER_COLUMNS)


def run_skill_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    use_utc(spark)
    profiles = R.prepare_profiles(read_table(spark, root, "candidate_profiles"))
    rows = (saved_ranking(spark, root, as_of).select("profile_id", "rank", "job_id")
            .join(profiles.select("profile_id", F.col("skills").alias("profile_skills")), "profile_id")
            .join(read_jobs(spark, root).select("job_id", "skills"), "job_id"))
    return G.skill_gaps(rows).select("profile_id", "rank", "job_id", "matched", "missing")


def run_tag_fit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return G.tag_fit(report(spark, root, as_of))


def run_learning_suggestions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    gaps = run_skill_gaps(spark, root, as_of)
    return G.learning_suggestions(gaps, read_table(spark, root, "course_catalog"))


def run_recommendation_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return G.recommendation_metrics(G.filter_recommendations(report(spark, root, as_of)))


def run_skills_to_learn(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return G.skills_to_learn(G.filter_recommendations(report(spark, root, as_of)))


def run_profile_market_size(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ctx = context(spark, root, as_of)
    index = fitted_index(spark, ctx)
    return R.market_size(ctx.profiles, index.postings, ctx.corpus, index)
