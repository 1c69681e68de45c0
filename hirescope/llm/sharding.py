"""Assigns rows to shards by jump consistent hashing.

A key walks through the shard counts at which it would move and stays in the last
one below the wanted count.  Where it jumps depends only on the key, so adding a
shard moves just the rows that land in the new one, and no ring table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Hash steps tried before the walk goes on up to the shard count, which few keys need.
QUICK_STEPS = 16
# Groups over which the positions of rows inside their shards are counted.
SLOT_GROUPS = 1 << 17


def _walk(state: Column, steps: Column, key: Column, shards: int) -> Column:
    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(2.0 ** 53)
        landing = F.least((at["next"] + 1) / draw, F.lit(float(shards))).cast("long")
        return F.when(at["next"] < shards, F.struct(
            at["next"].alias("shard"), landing.alias("next"))).otherwise(at)

    return F.aggregate(steps, state, jump)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a key, from 0 to ``shards - 1``; null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    quick = _walk(start, F.sequence(F.lit(1), F.lit(min(shards, QUICK_STEPS))), key, shards)
    if shards <= QUICK_STEPS:
        return quick["shard"].cast("int")
    rest = F.sequence(F.lit(QUICK_STEPS + 1), F.lit(shards))
    return F.when(quick["next"] >= shards, quick["shard"]).otherwise(
        _walk(quick, rest, key, shards)["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, and ``grown_shard``
    is the shard after one more is appended.  Rows with equal keys share a shard;
    repeated and null keys get slots of their own.  Input columns of these three names are
    replaced, and all others are kept, whatever their names.
    """
    groups = max(1, SLOT_GROUPS // shards)
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    # The whole row decides on the slot, so that rows of one hot key are numbered by many
    # tasks.  Maps have no hash.
    hashed = [rows[c] for c, kind in rows.dtypes if "map<" not in kind]
    placed = rows.select(
        F.struct(*[rows[c] for c in kept]).alias("row"), rows[key].alias("key"),
        jump_hash(rows[key], shards).alias("shard"), jump_hash(rows[key], shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), *hashed), F.lit(groups)).alias("slot_group"))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(
        Window.unboundedPreceding, -1)
    # At most SLOT_GROUPS rows, whatever the number of documents.
    starts = (placed.groupBy("shard", "slot_group").count()
              .select("shard", "slot_group",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "slot_group").orderBy("key")
    return (placed.withColumn("position", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "slot_group"])
            .select(*[F.col("row").getField(c).alias(c) for c in kept], "shard",
                    (F.col("start") + F.col("position")).alias("slot"), "grown_shard"))


def run_document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and position of every document, with its size and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    body = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"))
    return assign_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
