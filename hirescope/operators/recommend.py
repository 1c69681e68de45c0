"""Recommendations for a whole table of candidate profiles.

Each profile is matched against a scope: the recent postings of its
normalized city plus remote postings, or all recent postings.  A posting's
score blends text similarity (TF-IDF cosine of the profile's skills and role
against the posting), experience fit and location fit:
``match = 100 * (0.7 text + 0.2 experience + 0.1 location)``.

Exact top-n without a profiles x postings product
-------------------------------------------------
Profiles with the same scope, query text, experience floor and location get
the same ranking, so ranking runs once per such *signature*.  A posting with
no term in common with the query scores only on experience and location,
which depend on the posting's (experience text, city) *class*.  So the
candidates of a signature are (a) the best 25 of the postings that have terms,
found block by block (see ``similarity``), and (b) the best 25 postings by the
text-free score, drawn from the first 25 job ids of every class.  Any other
posting is outranked by 25 candidates, and no profile asks for more than 25.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..session import checkpointed, spread
from .market import filter_recent, ranked_within
from .similarity import NO_YEARS, best_matches, count_matches, list_matches, meet, unit_vectors, vector_pieces
from .textindex import (TextIndex, fit_and_save, fit_text_index, job_terms, term_counts,
                        unit_weights)

# Every scope a profile can have: all postings, or one lower-cased city.
SCOPE_VALUES = ("all",) + tuple(c.lower() for c in rules.ALL_CITIES)


def prepare_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with request defaults applied and their scope and ranking keys."""
    loc = F.coalesce(F.col("location"), F.lit(rules.DEFAULT_PROFILE_LOCATION))
    skills = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    role = F.coalesce(F.col("role"), F.lit(rules.DEFAULT_PROFILE_ROLE))
    experience = F.coalesce(F.col("experience"), F.lit(rules.DEFAULT_PROFILE_EXPERIENCE))
    top_n = F.least(F.greatest(F.coalesce(F.col("top_n"), F.lit(rules.DEFAULT_TOP_N)),
                               F.lit(1)), F.lit(rules.MAX_TOP_N))
    every_city = (loc == "") | F.lower(loc).isin([v for v in rules.ANY_LOCATIONS if v])
    out = profiles.select(
        "profile_id", skills.alias("skills"), role.alias("role"),
        experience.alias("experience"), loc.alias("location"), top_n.alias("top_n"))
    return out.select(
        "*",
        F.when(every_city, F.lit("all")).otherwise(F.lower(C.city_of(loc))).alias("scope"),
        F.concat(F.array_join(F.col("skills"), " "), F.lit(" "), F.col("role")).alias(
            "query_text"),
        F.coalesce(C.experience_range_of(F.col("experience")).getField("min_years"),
                   F.lit(NO_YEARS)).alias("p_key"),
        F.lower(F.col("location")).alias("loc_key"))


def recent_corpus(jobs: DataFrame, as_of=None, days: int = rules.RECENT_DAYS) -> DataFrame:
    """Postings of the look-back window with their normalized city."""
    recent = spread(filter_recent(jobs, days, as_of))
    return recent.withColumn("city", C.city_of(F.col("location")))


def scope_options(city: Column) -> Column:
    """Every scope a posting of ``city`` belongs to: ``all`` and its own city, or every
    scope for a remote posting."""
    low = F.lower(city)
    return F.when(low == "remote", F.array(*[F.lit(s) for s in SCOPE_VALUES])
                  ).otherwise(F.array(F.lit("all"), low))


def scope_members(corpus: DataFrame, scopes: DataFrame) -> DataFrame:
    """(scope, job_id) for every requested scope holding the posting.

    ``scopes`` has at most one row per possible scope (eleven), so it is
    broadcast and the join never shuffles the postings.
    """
    candidates = corpus.select("job_id", F.explode(scope_options(F.col("city"))).alias("scope"))
    return candidates.join(F.broadcast(scopes.select("scope").distinct()), "scope")


def city_scopes(corpus: DataFrame, scopes: DataFrame) -> DataFrame:
    """(group, scope): the requested scopes each normalized city belongs to (a few rows)."""
    cities = corpus.select(F.col("city").alias("group")).distinct()
    options = cities.select("group", F.explode(scope_options(F.col("group"))).alias("scope"))
    return options.join(F.broadcast(scopes.select("scope").distinct()), "scope")


def fit_scopes(profiles: DataFrame, corpus: DataFrame) -> TextIndex:
    """One text index per distinct profile scope over the corpus (lazy)."""
    members = scope_members(corpus, profiles.select("scope"))
    return fit_text_index(members, job_terms(corpus))


def save_scopes(profiles: DataFrame, corpus: DataFrame, path: str) -> str:
    """Fit one text index per distinct profile scope and save it under ``path``."""
    return fit_and_save(corpus.withColumn("group", F.col("city")), city_scopes(corpus, profiles.select("scope")), path)


@dataclass
class Signatures:
    """Integer ids for the distinct queries and ranking signatures of a profile table.

    ``queries``: (qid, scope, query_text); ``signatures``: (sid, qid, scope,
    p_key, loc_key); ``profiles``: (profile_id, top_n, qid, sid).  Ids are
    assigned once and the tables are checkpointed, so every later join sees
    the same ids and compares integers instead of query texts.
    """
    queries: DataFrame
    signatures: DataFrame
    profiles: DataFrame


def signatures_of(profiles: DataFrame) -> Signatures:
    queries = checkpointed(profiles.select("scope", "query_text").distinct()
                           .withColumn("qid", F.monotonically_increasing_id()))
    keyed = profiles.join(queries, ["scope", "query_text"])
    sigs = checkpointed(keyed.select("qid", "scope", "p_key", "loc_key").distinct()
                        .withColumn("sid", F.monotonically_increasing_id()))
    mapped = keyed.join(sigs, ["qid", "scope", "p_key", "loc_key"]).select(
        "profile_id", "top_n", "qid", "sid")
    return Signatures(queries, sigs, mapped)


def distinct_vectors(queries: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Term counts of the queries, with those that are equal within the vocabulary merged.

    Skills are often listed in another order, or next to words that no posting uses.  Returns
    ``(scope, vid, term, count)`` and the ``(qid, vid)`` of each query that has a known term.
    """
    known = F.broadcast(vocabulary.select("scope", "term"))
    counts = term_counts(queries, ["qid", "scope"], F.col("query_text")).join(known, ["scope", "term"], "left_semi")
    # At most one entry for each term of the scope's vocabulary.
    vectors = checkpointed(counts.groupBy("scope", "qid").agg(
        F.sort_array(F.collect_list(F.struct("term", "count"))).alias("terms")))
    merged = vectors.groupBy("scope", "terms").agg(F.min("qid").alias("vid"))
    return (merged.select("scope", "vid", F.explode("terms").alias("t")).select("scope", "vid", "t.*"),
            vectors.join(merged, ["scope", "terms"]).select("qid", "vid"))


def query_vectors(queries: DataFrame, index: TextIndex) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors of the queries, and the ``(qid, vid)`` of each query that has one.

    They have unit length before each weight is multiplied by its term's idf, which the vectors
    of postings leave out.
    """
    counts, members = distinct_vectors(queries, index.vocabulary)
    weights = unit_weights(counts, index.vocabulary, ["vid"]).join(
        F.broadcast(index.vocabulary.select("scope", "term", "idf")), ["scope", "term"])
    weights = weights.select("scope", "vid", "term", (F.col("weight") * F.col("idf")).alias("weight"))
    return unit_vectors(weights, index.vocabulary, "vid"), members


def posting_vectors(index: TextIndex) -> DataFrame:
    return vector_pieces(index.weights, index.vocabulary)


def matches_of(ids: DataFrame, queries: DataFrame, index: TextIndex) -> DataFrame:
    """(id, job_id, cosine) for every scoped posting sharing a term with the query of an ``id``.

    ``ids`` is (id, qid).  Each distinct query vector meets the postings once, and its result
    then goes to all its ids.
    """
    vectors, members = query_vectors(queries, index)
    askers = members.join(ids, "qid").groupBy("vid").agg(F.collect_list("id").alias("ids"))
    return meet(index.postings, posting_vectors(index), vectors.join(askers, "vid"), list_matches,
                "id long, job_id string, cosine double")


def cosines(queries: DataFrame, index: TextIndex) -> DataFrame:
    """(qid, job_id, cosine) for every scoped posting sharing a term with the query."""
    ids = queries.select("qid", F.col("qid").alias("id"))
    return matches_of(ids, queries, index).withColumnRenamed("id", "qid")


def experience_score(p_key: Column, blank: Column, a: Column, b: Column) -> Column:
    """Fit of a profile's experience floor to a posting's years range (range mode).

    ``blank`` marks an empty experience text; (a, b) is the posting's range.
    """
    return (F.when(blank, F.lit(0.5))
            .when(p_key == NO_YEARS, F.lit(0.5))
            .when((p_key >= a) & (p_key <= b), F.lit(1.0))
            .when(p_key > b, F.lit(0.9))
            .otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - (a - p_key) * 0.2)))


def shipped_experience_score(all_blank: Column) -> Column:
    """Experience score of the shipped ranking: 0, or 0.5 throughout a scope whose
    postings all have an empty experience text."""
    return F.when(all_blank, F.lit(0.5)).otherwise(F.lit(0.0))


def location_score(loc_key: Column, city: Column, city_key: Column | None = None) -> Column:
    """1 for any-location profiles, the same city or a remote posting; else 0."""
    city_key = F.lower(city) if city_key is None else city_key
    return (F.when((loc_key == "") | (loc_key == "any"), F.lit(1.0))
            .when(loc_key == city_key, F.lit(1.0))
            .when(city == rules.REMOTE_CITY, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def round2(x: Column) -> Column:
    return F.rint(x * 100) / 100


def blended(t: Column, e: Column, loc: Column) -> Column:
    return round2((t * rules.TEXT_WEIGHT + e * rules.EXPERIENCE_WEIGHT
                   + loc * rules.LOCATION_WEIGHT) * 100)


def scoped_attributes(members: DataFrame, corpus: DataFrame, mode: str) -> DataFrame:
    """Per scoped posting: experience text and its parsed range, city, and scope flags.

    The range is parsed here once per posting, so scoring a candidate is
    plain arithmetic on integer columns.
    """
    rng = C.experience_range_of(F.coalesce(F.col("experience"), F.lit("None")))
    postings = corpus.select(
        "job_id", "experience", "city", F.lower("city").alias("city_key"),
        (F.col("experience") == "").alias("exp_blank"),
        rng.getField("min_years").alias("exp_min"), rng.getField("max_years").alias("exp_max"))
    attrs = members.join(postings, "job_id")
    if mode == "zero":
        blank = attrs.groupBy("scope").agg(
            (F.count_if(F.col("experience").isNull() | (F.col("experience") != "")) == 0
             ).alias("all_blank"))
        attrs = attrs.join(F.broadcast(blank), "scope")
    return attrs


def experience_part(mode: str) -> Column:
    if mode == "zero":
        return shipped_experience_score(F.col("all_blank"))
    return experience_score(F.col("p_key"), F.col("exp_blank"), F.col("exp_min"),
                            F.col("exp_max"))


def _scores(t: Column, e: Column, loc: Column) -> list[Column]:
    return [blended(t, e, loc).alias("match_score"),
            round2(t * 100).alias("text_score"),
            round2(e * 100).alias("experience_score"),
            round2(loc * 100).alias("location_score")]


def best_by_text(ids: Signatures, attrs: DataFrame, index: TextIndex, mode: str) -> DataFrame:
    """The best postings of each signature among those with terms, from every block."""
    vectors, members = query_vectors(ids.queries, index)
    askers = members.join(ids.signatures, "qid").groupBy("vid").agg(
        F.collect_list(F.struct("sid", "p_key", "loc_key")).alias("signatures"))
    fixed = shipped_experience_score(F.col("all_blank")) if mode == "zero" else F.when(F.col("exp_blank"), 0.5)
    facts = attrs.select("scope", "job_id", "city_key", fixed.alias("exp_fixed"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("exp_min", "exp_max")])
    postings = posting_vectors(index).unionByName(facts, allowMissingColumns=True)
    return meet(index.postings, postings, vectors.join(askers, "vid"), best_matches,
                "sid long, job_id string, cosine double, experience double, location double")


def recommend(profiles: DataFrame, corpus: DataFrame, index: TextIndex,
              mode: str = "range") -> DataFrame:
    """Top-n postings per prepared profile; see the module notes for the candidate rule.

    Text candidates are cut to their best 25 per signature and block, and text-free
    candidates to 25 per signature; the union of the two lists holds every posting of
    the true top 25 with its real score, because a posting missing from a
    list is outranked by 25 postings inside it.
    """
    attrs = scoped_attributes(index.postings, corpus, mode)
    ids = signatures_of(profiles)
    sigs = ids.signatures
    order = [F.col("match_score").desc(), F.col("job_id").asc()]

    text = best_by_text(ids, attrs, index, mode).select(
        "sid", "job_id", "cosine", *_scores(F.col("cosine"), F.col("experience"), F.col("location")))

    classes = ranked_within(attrs, ["scope", "experience", "city"], [F.col("job_id").asc()],
                            rules.MAX_TOP_N, "_class_rank")
    keys = ids.signatures.select("scope", "p_key", "loc_key").distinct()
    plain = keys.join(classes, "scope").select(
        "scope", "p_key", "loc_key", "job_id", F.lit(0.0).alias("cosine"),
        *_scores(F.lit(0.0), experience_part(mode),
                 location_score(F.col("loc_key"), F.col("city"), F.col("city_key"))))
    plain = ranked_within(plain, ["scope", "p_key", "loc_key"], order, rules.MAX_TOP_N, "_r")
    plain = plain.join(sigs, ["scope", "p_key", "loc_key"])

    score_cols = ["cosine", "match_score", "text_score", "experience_score", "location_score"]
    both = (text.select("sid", "job_id", *score_cols)
            .unionByName(plain.select("sid", "job_id", *score_cols)))
    # Dealt by signature alone, the candidates stay where they are for the ranking.
    best = both.repartition("sid").groupBy("sid", "job_id").agg(F.max(F.struct(*score_cols)).alias("_s")).select(
        "sid", "job_id", *[F.col(f"_s.{c}").alias(c) for c in score_cols])
    top = ranked_within(best, ["sid"], order, rules.MAX_TOP_N)
    winners = ids.profiles.join(top, "sid")
    return winners.filter(F.col("rank") <= F.col("top_n")).select(
        "profile_id", F.col("rank").cast("int"), "job_id", "match_score", "text_score",
        "experience_score", "location_score")


def candidate_scopes(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """(profile_id, scope, job_id) for every posting in each profile's scope."""
    side = profiles.select("profile_id", "scope")
    return side.join(members, "scope").select("profile_id", "scope", "job_id")


def text_similarity(profiles: DataFrame, index: TextIndex) -> DataFrame:
    ids = signatures_of(profiles)
    return matches_of(ids.profiles.select("qid", F.col("profile_id").alias("id")), ids.queries, index
                      ).withColumnRenamed("id", "profile_id")


def experience_scores(profiles: DataFrame, members: DataFrame, corpus: DataFrame,
                      mode: str = "range") -> DataFrame:
    """Score of each profile against each distinct posting experience text in its scope."""
    attrs = scoped_attributes(members, corpus, mode)
    cols = ["scope", "experience", "exp_blank", "exp_min", "exp_max"]
    texts = attrs.select(*cols, *(["all_blank"] if mode == "zero" else [])).distinct()
    joined = profiles.select("profile_id", "scope", "p_key").join(texts, "scope")
    return joined.select("profile_id", "experience", experience_part(mode).alias("score"))


def location_scores(profiles: DataFrame, members: DataFrame, corpus: DataFrame) -> DataFrame:
    cities = scoped_attributes(members, corpus, "range").select("scope", "city").distinct()
    joined = profiles.select("profile_id", "scope", "loc_key").join(
        cities, "scope")
    return joined.select("profile_id", "city",
                         location_score(F.col("loc_key"), F.col("city")).alias("score"))


def market_size(profiles: DataFrame, members: DataFrame, corpus: DataFrame,
                index: TextIndex) -> DataFrame:
    """Per profile: its scope, scoped postings, postings sharing a term, remote postings."""
    attrs = scoped_attributes(members, corpus, "range")
    per_scope = attrs.groupBy("scope").agg(
        F.count(F.lit(1)).alias("scoped_jobs"),
        F.count_if(F.col("city") == rules.REMOTE_CITY).alias("remote_jobs"))
    ids = signatures_of(profiles)
    vectors, members = query_vectors(ids.queries, index)
    matches = (meet(index.postings, posting_vectors(index), vectors, count_matches, "vid long, text_matches long")
               .groupBy("vid").agg(F.sum("text_matches").alias("text_matches")).join(members, "vid"))
    out = (profiles.select("profile_id", "scope")
           .join(ids.profiles.select("profile_id", "qid"), "profile_id")
           .join(per_scope, "scope", "left").join(matches, "qid", "left"))
    has_jobs = F.col("scoped_jobs").isNotNull()
    return out.select(
        "profile_id", F.when(has_jobs, F.col("scope")).alias("scope"),
        F.coalesce("scoped_jobs", F.lit(0)).cast("long").alias("scoped_jobs"),
        F.coalesce("text_matches", F.lit(0)).cast("long").alias("text_matches"),
        F.coalesce("remote_jobs", F.lit(0)).cast("long").alias("remote_jobs"))
