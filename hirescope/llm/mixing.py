"""Mixes sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times.
The whole part is given to each; the fraction is a probability.  Two documents at a
time, probability moves at random from one to the other until one of them is 0 or
1, which decides it, and the other goes on to meet the next.  What a block leaves
over goes up a tree of blocks, so the number of copies of a source is its expected
number to within one, and no task sees more than one block.  Blocks hold documents
of similar size, which keeps the number of words close to the target as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.store import saved
from hirescope.llm.words import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2.0
# Documents that a block holds on average, and blocks joined at each level above.
BLOCK = 64
SIZE_CLASSES = 4      # per doubling of the size


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """Target size of each source.

    ``totals`` has one row per ``source`` with its ``source_size``.  Sources in code
    point order, null last, take the weights in turn and share ``share`` of the total
    size by weight.  No target exceeds ``max_copies`` times its source; the excess goes
    to the others by weight.  The result adds ``target``.
    """
    # With every source's ratio of capacity to weight in ascending order, the capped
    # sources come first: the level is where the rest can share what is left.
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", "place")
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*map(F.lit, weights))
    ranked = (totals.withColumn("place", F.row_number().over(order) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("room", max_copies * F.col("source_size"))
              .withColumn("ratio", F.col("room") / F.col("weight")))
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("room").over(upto), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("free_level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("room", F.coalesce(
                F.col("weight") * F.col("free_level"), "room")))
            .select("source", "source_size", "target"))


def _draw(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on its arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(2.0 ** 53)


def _pair_off(units: Column, seed: int) -> Column:
    """Let the units of one block meet in order: the chosen ones and what is left over."""
    def meet(state: Column, b: Column) -> Column:
        a = state["rest"]
        mass, luck = a["p"] + b["p"], _draw(seed, a["unit"], b["unit"])

        def rest(of: Column, p: Column) -> Column:
            return F.struct(of["size"].alias("size"), of["unit"].alias("unit"), p.alias("p"))

        def went(left: Column, chosen: Column) -> Column:
            return F.struct(left.alias("rest"), chosen.alias("chosen"))

        def add(of: Column) -> Column:
            return F.concat(state["chosen"], F.array(of["unit"]))

        return (F.when((mass < 1) & (luck * mass < a["p"]), went(rest(a, mass), state["chosen"]))
                .when(mass < 1, went(rest(b, mass), state["chosen"]))
                .when(luck * (2 - mass) < 1 - b["p"], went(rest(b, mass - 1), add(a)))
                .otherwise(went(rest(a, mass - 1), add(b))))

    start = F.struct(units[0].alias("rest"), F.array().cast("array<bigint>").alias("chosen"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, meet)


def _round_fractions(units: DataFrame, widest: int, seed: int) -> DataFrame:
    """Units chosen so that each source's count is its sum of probabilities.

    ``units`` has ``source, size_class, block, size, unit, p``; ``widest`` is the
    largest number of blocks of one size class.
    """
    place = ["source", "size_class", "block"]
    levels = []
    while True:
        level = saved(
            units.groupBy(*place)
            .agg(F.sort_array(F.collect_list(F.struct("size", "unit", "p"))).alias("units"))
            .select(*place, _pair_off(F.col("units"), seed + len(levels)).alias("met"))
            .select(*place, "met.chosen", "met.rest"), "mixing-level")
        levels.append(level.select(F.explode("chosen").alias("chosen_unit")))
        units = level.select(*place, "rest.*")
        if widest > 1:
            widest = -(-widest // BLOCK)
            units = units.withColumn("block", F.floor(F.col("block") / BLOCK))
        elif widest == 1:
            widest = 0
            units = units.withColumn("size_class", F.lit(0))
        else:
            break
    last = units.where(_draw(seed, "unit") < F.col("p")).select(F.col("unit").alias("chosen_unit"))
    for level in levels:
        last = last.union(level)
    return last


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_copies: float = MAX_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``key``, ``size`` in words, ``source_size`` and
    ``target`` of its source, ``copies``, ``taken`` (copies times size) and ``unit``.
    Null and blank texts have size 0 and are not taken; documents without a source
    form a source of their own; rows that repeat key, source and text are one unit and
    are taken equally often.  The same input and seed give the same mix.
    """
    rows = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                             word_count(F.col(text)).alias("size"),
                             unit_key(text, source, key).alias("unit")), "document-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = saved(source_targets(totals, weights, share, max_copies).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)), "source-rates")

    classes = (F.log2(F.col("size")) * SIZE_CLASSES).cast("int").alias("size_class")
    units = (rows.where("size > 0").select("source", classes, "size", "unit").distinct())
    blocks = (units.groupBy("source", "size_class")
              .agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
              .join(rates.select(F.col("source").alias("of"), (F.col("rate") % 1).alias("p")),
                    F.col("source").eqNullSafe(F.col("of"))).where("p > 0")
              .select("of", F.col("size_class").alias("of_class"), "blocks", "p"))
    blocks = saved(blocks, "mixing-blocks")
    units = (units.join(blocks, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("size_class") == F.col("of_class")))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "unit"), "blocks"))
             .select("source", "size_class", "block", "size", "unit", "p"))
    widest = blocks.agg(F.max("blocks")).first()[0] or 1
    chosen = _round_fractions(units, widest, seed)

    copies = (F.floor("rate") + F.when(F.col("chosen_unit").isNotNull(), 1).otherwise(0))
    return (rows.join(rates.withColumnRenamed("source", "of"),
                      F.col("source").eqNullSafe(F.col("of")))
            .join(chosen.distinct(), F.col("unit") == F.col("chosen_unit"), "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("long"))
            .select(F.col("key").alias(key), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "unit"))


def unit_key(text: str, source: str, key: str) -> Column:
    """Hash that tells documents apart."""
    return F.xxhash64(F.col(key), F.col(source), F.col(text), F.length(text))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source",
                    key: str = "doc_id", **options: object) -> DataFrame:
    """The mix itself: every document with all its columns, as often as it is taken."""
    copies = (mix_sources(docs, text, source, key, **options).where("copies > 0")
              .select("unit", "copies").distinct())
    rows = docs.select(F.struct(*docs.columns).alias("row"), unit_key(text, source, key).alias("unit"))
    return (rows.join(copies, "unit")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
