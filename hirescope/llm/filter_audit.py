"""Shows how corpus filters interact, for every order in which they can be applied.

Which filter removes a document depends on the filters before it.  The sets of filters
applied so far form a lattice: an order of the filters is a path from the empty set to the
full one, and each step of a path is an edge.  What an edge removes depends on the edge
alone, so it is counted once and read by all orders that pass it.  The number of such orders
is the number of paths that reach the edge times the number that leave it.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.store import saved

# All orders are listed, so their number must stay small: 8 filters have 40,320 orders.
MAX_FILTERS = 8
# Limits of the text filters.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Edges of the subset lattice as ``(before, filter, orders)``.

    ``before`` is the set of filters applied so far, one bit each; ``orders`` counts the orders
    that apply ``filter`` right after exactly these.
    """
    full = (1 << filters) - 1
    edges = [(state, f) for state in range(full + 1) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    # A set always has a smaller number than the sets that contain it.
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def _steps(names: list[str]) -> list[tuple[str, int, int, int]]:
    """Each step of each order: the order's name, the step from 1, and its edge."""
    rows = []
    for order in permutations(range(len(names))):
        name, before = "".join(names[f] for f in order), 0
        for step, f in enumerate(order, 1):
            rows.append((name, step, before, f))
            before |= 1 << f
    return rows


def audit_filters(rows: DataFrame, filters: list[str], part: str = "part",
                  losses: tuple[str, ...] = ()) -> DataFrame:
    """Effect of every filter at every step of every order, for each part of the rows.

    ``filters`` names boolean columns that tell whether a row fails; null counts as passing.
    ``losses`` names boolean columns of rows whose removal is reported on its own.  Returns
    one row per part, ``filter_order`` (the names joined) and ``step`` with the rows
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing no other filter), ``<loss>_lost`` for each
    loss, and ``shapley`` (rows removed by the filter summed over all orders, wherever it
    stands in them).  A null part is the empty string; an empty table has no parts.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters are needed")
    spark, n = rows.sparkSession, len(filters)
    failed = F.lit(0)
    for f, name in enumerate(filters):
        failed = failed.bitwiseOR(F.when(F.col(name), F.lit(1 << f)).otherwise(F.lit(0)))
    # Per part, at most one row for each set of failed filters.
    cells = saved(rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                               failed.alias("failed"))
                  .agg(F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(f"{c}_lost") for c in losses]),
                  "failed-filters")
    bit = F.expr("shiftleft(1, filter)")
    crossings = (cells.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
                 .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                 .where(F.col("before").bitwiseAND(bit) == 0))
    present = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(bit) != 0

    def total(amount: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(amount)).otherwise(F.lit(0)))

    edges = crossings.groupBy("part", "before", "filter").agg(
        total("n", present & ~fails).alias("kept"), total("n", present & fails).alias("removed"),
        *[total(f"{c}_lost", present & fails).alias(f"{c}_lost") for c in losses])

    # The lattice and the steps depend on the number of filters alone.
    lattice = spark.createDataFrame(lattice_edges(n), "before int, filter int, orders long")
    steps = spark.createDataFrame(_steps(filters), "filter_order string, step int, before int, filter int")
    others = F.lit((1 << n) - 1) - bit
    overall = (edges.join(F.broadcast(lattice), ["before", "filter"]).groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("all_fails"),
        F.sum(F.when(F.col("before") == others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("orders") * F.col("removed")).alias("shapley")))
    return (edges.join(overall, ["part", "filter"]).join(F.broadcast(steps), ["before", "filter"])
            .select("part", "filter_order", "step", "kept", "removed",
                    (F.col("all_fails") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[f"{c}_lost" for c in losses], "shapley"))


def failed_text_filters(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """Which text filters every document fails, with its key and part.

    ``short``: too few words.  ``repetitive``: too few distinct words.  ``shouting``: too many
    capitals among its characters.  ``symbols``: holds one of ``SYMBOLS``.  ``copy``: another
    document with a smaller key has the same text; rows without a key come after all others.
    A null text is an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.col("body"), r"[\x20\x09-\x0D]+"), "")
    figures = (docs.select(F.col(key).alias("key"), F.col(part).alias("part"), body.alias("body"))
               .withColumn("words", words)
               .select("key", "part", F.sha2("body", 256).alias("digest"),
                       (F.size("words") < MIN_WORDS).alias("short"),
                       (100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * F.size("words"))
                       .alias("repetitive"),
                       (100 * F.regexp_count("body", F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length("body"))
                       .alias("shouting"),
                       F.col("body").rlike(SYMBOLS).alias("symbols")))
    figures = saved(figures, "text-filter-figures")
    copied = (figures.groupBy(F.col("digest").alias("of_digest"))
              .agg(F.min("key").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    copy = F.col("first").isNotNull() & (F.col("key").isNull() | (F.col("first") < F.col("key")))
    return (figures.join(copied, F.col("digest") == F.col("of_digest"), "left")
            .select("key", "part", "short", "repetitive", "shouting", "symbols", copy.alias("copy")))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each order, per source, with good and toxic losses."""
    labels = (spark.read.parquet(f"{root}/labels.parquet").groupBy(F.col("doc_id").alias("key"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failed = failed_text_filters(spark.read.parquet(f"{root}/documents.parquet"))
    named = failed.join(labels, "key", "left").withColumnsRenamed(
        {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"})
    return audit_filters(named, list("ABCDE"), "part", ("good", "toxic"))
