"""Moves between roles, and market figures for the questions that people ask in the chat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..session import spread
from .market import exploded_skills, filter_recent, known_salary, midpoint, ranked_within

SKILLS_TO_ADD = 5
# Places that a question can name; the other labels stand for no city in particular.
NAMED_CITIES = [c for c in rules.ALL_CITIES if c not in ("India", rules.OTHER_CITY, rules.UNKNOWN_CITY)]
UNASKED_INTENTS = ["greeting", rules.DEFAULT_INTENT]


def role_transitions(jobs: DataFrame) -> DataFrame:
    """For each ordered pair of roles: demand already covered, skills to add, change in pay.

    A skill's share is the part of a role's postings that list it.  ``covered`` is the part of
    the new role's shares that the old role reaches too; a skill is to be added if its share
    more than doubles.  Only postings with a role of the rules count.  After the first
    aggregation the data has one row for each role and skill, or role and midpoint.
    """
    ruled = spread(jobs.select("title", "skills", "salary_min", "salary_max")).withColumn("role", C.ruled_role_of(F.col("title"), F.col("skills"))).where("role IS NOT NULL")
    pay = (ruled.groupBy("role", F.when(known_salary(), midpoint()).alias("midpoint")).agg(F.count("*").alias("n"))
           .groupBy("role").agg(F.sum("n").cast("double").alias("postings"),
                                F.percentile("midpoint", F.lit(0.5), F.col("n")).alias("pay")))
    listed = (exploded_skills(ruled, distinct_per_posting=True).groupBy("role", "skill")
              .agg(F.count("*").cast("double").alias("listed")))
    labels = F.array(*[F.lit(label) for label in dict.fromkeys(label for label, *_ in rules.ROLE_RULES)])
    pairs = (pay.select(*[F.col(c).alias(f"from_{c}") for c in pay.columns], F.explode(labels).alias("to_role"))
             .where(F.col("from_role") != F.col("to_role"))
             .join(pay.select([F.col(c).alias(f"to_{c}") for c in pay.columns]), "to_role"))
    wanted = (pairs.join(listed.withColumnsRenamed({"role": "to_role", "listed": "to_listed"}), "to_role")
              .join(listed.withColumnsRenamed({"role": "from_role", "listed": "from_listed"}), ["from_role", "skill"], "left")
              .fillna(0.0, ["from_listed"]))
    # Shares of both roles times the postings of both, which keeps them whole numbers.
    old, new = F.col("from_listed") * F.col("to_postings"), F.col("to_listed") * F.col("from_postings")
    key = ["from_role", "to_role"]
    covered = wanted.groupBy(*key).agg((F.sum(F.least(old, new)) / F.sum(new)).alias("covered"))
    lacking = ranked_within(wanted.where(new > 2 * old), key, [F.col("to_listed").desc(), F.col("skill")], SKILLS_TO_ADD)
    added = lacking.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("rank", "skill")))["skill"].alias("skills_to_add"))
    return pairs.join(covered, key, "left").join(added, key, "left").select(
        *key, "covered", F.coalesce("skills_to_add", F.array().cast("array<string>")).alias("skills_to_add"),
        (F.col("to_pay") - F.col("from_pay")).alias("salary_change"))


def _facts() -> Column:
    """What a posting adds to the answers, each as (kind, text, amount)."""
    def fact(kind: str, text: Column | None = None, amount: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None) if text is None else text).cast("string").alias("text"),
                        (F.lit(None) if amount is None else amount).cast("double").alias("amount"))

    single = F.array(fact("opening"), F.when(known_salary(), fact("salary", amount=midpoint())),
                     F.when(F.col("company") != "Unknown", fact("company", F.col("company"))))
    return F.concat(F.array_compact(single), F.transform(C.skill_tokens(F.col("skills")), lambda s: fact("skill", s)))


def market_answers(jobs: DataFrame) -> DataFrame:
    """Figures for every role and city that a question can name; null stands for any.

    Remote postings count for every city.  Postings are counted by role, city and fact before
    each count goes to all questions that it belongs to.  The result has at most one row for
    each pair of a role rule and a city.
    """
    city = C.city_of(F.col("location"))
    counts = (jobs.select(C.ruled_role_of(F.col("title"), F.col("skills")).alias("role"), city.alias("city"),
                          F.explode(_facts()).alias("fact"))
              .groupBy("role", "city", "fact").agg(F.count("*").alias("n")))
    anywhere = F.lit(None).cast("string")
    cities = (F.when(F.col("city") == rules.REMOTE_CITY, F.array(anywhere, *map(F.lit, NAMED_CITIES)))
              .when(F.col("city").isin(NAMED_CITIES), F.array(anywhere, F.col("city"))).otherwise(F.array(anywhere)))
    asked = (counts.withColumn("role", F.explode(F.array_distinct(F.array("role", anywhere))))
             .withColumn("city", F.explode(cities)).groupBy("role", "city", "fact").agg(F.sum("n").alias("n")))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("fact.kind") == kind, value)

    def most(kind: str) -> Column:
        return F.min(of(kind, F.struct((-F.col("n")).alias("order"), F.col("fact.text").alias("text"))))["text"]

    return asked.groupBy("role", "city").agg(
        F.sum(of("opening", F.col("n"))).alias("openings"),
        F.percentile(of("salary", F.col("fact.amount")), F.lit(0.5), F.col("n")).alias("median_salary"),
        most("company").alias("top_company"), most("skill").alias("top_skill"))


def chat_answers(messages: DataFrame, jobs: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """The figures that answer each market question, for the role and city that it names."""
    text = F.col("text")
    city = C.city_of(text)
    asked = messages.select(
        "message_id", C.intent_of(text).alias("intent"), C.ruled_role_of(text, F.lit("")).alias("role"),
        F.when(city.isin(NAMED_CITIES), city).alias("city")).where(~F.col("intent").isin(UNASKED_INTENTS))
    answers = market_answers(spread(filter_recent(jobs, days, as_of))).withColumnsRenamed({"role": "of_role", "city": "of_city"})
    same = F.col("role").eqNullSafe(F.col("of_role")) & F.col("city").eqNullSafe(F.col("of_city"))
    return asked.join(F.broadcast(answers), same, "left").select(
        "message_id", "intent", "role", "city", F.coalesce("openings", F.lit(0).cast("long")).alias("openings"),
        "median_salary", "top_company", "top_skill")
