"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian verification.

Documents are compared as sets of word shingles.  Documents with equal sets form one
class, and only one of each class goes on.  Classes that agree on a band of their
MinHash signature meet in that band's bucket.  Signatures are compared batch by batch,
and a pair is dropped as soon as the posterior chance that it is similar enough falls
below a set miss probability; the shingle sets of the rest are compared in full.

A bucket's members are first compared with one hub, the member that meets most others
in all its buckets, which joins a group of copies in linear time.  Only members of
different groups then still have to be compared with each other, so no link between
two groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.graph import connected_components
from hirescope.llm.store import saved, small_batches
from hirescope.llm.words import mixed, windows, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares no band with probability (1 - 0.8^5)^32 = 3e-6.
BANDS, ROWS = 32, 5
# Signature values compared before each decision to drop a pair.
BATCH = 32
MISS_PROBABILITY = 1e-5
# Documents compared in one task group.
GROUP_ROWS = 256

_random = np.random.default_rng(20240229)
_XOR = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_ODD = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending; A-Z count as a-z."""
    return np.unique(windows(word_hashes((text or "").encode().lower()), width))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the signature's hash functions."""
    values = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_ODD), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 2048):
        part = values[i:i + 2048, None] ^ _XOR
        part *= _ODD
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(out, part.min(axis=0), out=out)
    return out


def _summaries(width: int) -> Callable:
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, width)
                bands = []
                if len(shingles):
                    values = signature(shingles).reshape(BANDS, ROWS)
                    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63)
                             for i, band in enumerate(values)]
                rows.append((key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "bands"])

    return summarise


def _sets(width: int) -> Callable:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "signature": [signature(s).tobytes() for s in found],
                                "shingles": [s.tobytes() for s in found]})

    return sets


@lru_cache
def fewest_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """Fewest equal signature values after each batch for which a pair stays.

    Under a uniform prior, after m of n values agree the similarity exceeds t with
    probability P(Binomial(n + 1, t) <= m).
    """
    limits = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        limits.append(m)
    return tuple(limits)


def linked_pairs(probes: pd.DataFrame, others: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """Links between probes and others of different groups, one for each group reached.

    Both have ``id``, ``part`` (the group it already belongs to), ``signature`` and
    ``shingles``.
    """
    if probes.empty or others.empty:
        return []
    limits = fewest_matches(similarity, MISS_PROBABILITY)
    left = np.stack([np.frombuffer(s, np.uint32) for s in probes["signature"]])
    right = np.stack([np.frombuffer(s, np.uint32) for s in others["signature"]])
    sets = [np.frombuffer(s, np.uint64) for s in others["shingles"]]
    sizes = np.array([len(s) for s in sets])
    parts, ids = others["part"].to_numpy(), others["id"].to_numpy()
    links = []
    for row, (own, part, shingles) in enumerate(zip(probes["id"], probes["part"], probes["shingles"])):
        alive = np.flatnonzero(parts != part)
        matches = np.zeros(len(alive), np.int64)
        for batch, least in enumerate(limits):
            span = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (right[alive, span] == left[row, span]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        shingles = np.frombuffer(shingles, np.uint64)
        reached = set()
        for other in alive[np.argsort(-matches, kind="stable")]:
            if parts[other] in reached:
                continue
            small, large = min(len(shingles), sizes[other]), max(len(shingles), sizes[other])
            if small < similarity * large * (1 - 1e-12):
                continue
            both = len(np.intersect1d(shingles, sets[other], assume_unique=True))
            if both >= (similarity - 1e-12) * (len(shingles) + sizes[other] - both):
                links.append((int(own), int(ids[other])))
                reached.add(parts[other])
    return links


def _compare(similarity: float) -> Callable:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = linked_pairs(group[group["probe"]], group[~group["probe"]], similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _links(groups: DataFrame, sets: DataFrame, similarity: float, name: str) -> DataFrame:
    """Compare the probes of each group with its other rows."""
    rows = groups.join(sets, "id")
    return saved(rows.groupBy("group", "chunk").applyInPandas(_compare(similarity), "a long, b long"), name)


def _hub_groups(members: DataFrame) -> DataFrame:
    """Each bucket's hub, as a probe, with chunks of the members it has to be compared with."""
    weights = members.groupBy("id").agg(F.sum("bucket_size").alias("weight"))
    hubs = saved(members.join(weights, "id").groupBy("bucket")
                 .agg(F.max(F.struct("weight", F.col("id").alias("hub")))["hub"].alias("hub")), "bucket-hubs")
    pairs = saved(members.join(hubs, "bucket").where("id != hub").select("hub", "id").distinct(), "hub-pairs")
    chunks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("chunks"))
    chunks = saved(chunks, "hub-chunks")
    spokes = pairs.join(chunks, "hub").select(
        F.col("hub").alias("group"), F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "id",
        F.col("id").alias("part"), F.lit(False).alias("probe"))
    centres = chunks.select(
        F.col("hub").alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
        F.col("hub").alias("id"), F.col("hub").alias("part"), F.lit(True).alias("probe"))
    return spokes.union(centres)


def _remaining_groups(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Chunks of what is left to compare where a bucket's members are in several parts.

    Members outside the bucket's largest part are probes and meet every member.
    """
    placed = saved(members.join(parts, members["id"] == parts["node"], "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("part")), "bucket-parts")
    sizes = placed.groupBy("bucket", "part").count()
    mixed_buckets = saved(
        sizes.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("count").alias("members"),
                                    F.max(F.struct("count", "part")).alias("largest"))
        .where("parts > 1")
        .select("bucket", F.col("largest.part").alias("largest"),
                F.ceil(F.col("members") / GROUP_ROWS).alias("all_chunks"),
                F.ceil((F.col("members") - F.col("largest.count")) / GROUP_ROWS).alias("probe_chunks")),
        "mixed-buckets")
    rows = placed.join(mixed_buckets, "bucket")

    def dealt(rows: DataFrame, own: str, across: str, probe: bool) -> DataFrame:
        one = F.pmod(F.xxhash64("id"), own)
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1))
        dealt = rows.withColumn("one", one).withColumn("other", other)
        i, j = ("one", "other") if probe else ("other", "one")
        return dealt.select(F.col("bucket").alias("group"),
                            (F.col(i) * F.col("all_chunks") + F.col(j)).alias("chunk"),
                            "id", "part", F.lit(probe).alias("probe"))

    return dealt(rows.where("part != largest"), "probe_chunks", "all_chunks", True).union(
        dealt(rows, "all_chunks", "probe_chunks", False))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Component of near-duplicates that each document belongs to.

    ``key`` is a whole number.  Returns, for every input row, ``key``, ``n_shingles``,
    ``component_id`` (the smallest key reachable over links, its own included) and
    ``kept`` (whether it is that one).  Null and blank texts have no shingles and link
    with nothing.  Rows without a key link with nothing and are kept; repeated rows
    share a component.  Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    summary = saved(rows.mapInPandas(_summaries(width), "id long, n_shingles long, set_key binary, bands array<long>"),
                    "shingle-summaries")
    full = summary.where("id is not null and n_shingles > 0")
    classes = saved(full.groupBy("set_key").agg(F.min("id").alias("first")), "equal-sets")

    firsts = full.join(classes.select(F.col("first").alias("id"), "set_key"), ["id", "set_key"])
    buckets = firsts.dropDuplicates(["id", "set_key"]).select("id", F.explode("bands").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
                   .where("bucket_size > 1"), "shared-buckets")
    members = saved(buckets.join(shared, "bucket"), "bucket-members")
    needed = members.select("id").distinct()
    sets = saved(rows.join(needed, "id").join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
                 .mapInPandas(_sets(width), "id long, signature binary, shingles binary")
                 .dropDuplicates(["id"]), "shingle-sets")

    near = _links(_hub_groups(members), sets, similarity, "hub-links")
    parts = saved(connected_components(near), "hub-parts")
    rest = _links(_remaining_groups(members, parts), sets, similarity, "remaining-links")
    merged = connected_components(near.union(rest))

    roots = (classes.join(merged, F.col("first") == F.col("node"), "left")
             .select(F.col("set_key").alias("of_set"), F.coalesce("component", "first").alias("root")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "id")).otherwise(F.col("id"))
    return (summary.join(roots, F.col("set_key") == F.col("of_set"), "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                            width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each near-duplicate group left, with all their columns.

    The smallest key stays.  Repeated rows count once, whatever their key.  Rows without a
    key form groups of their own.
    """
    row_key = F.xxhash64(F.col(key), F.col(text), F.length(text))
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), row_key.alias("row_key"))
    groups = near_duplicates(narrow, "text", "row_key", width, similarity).select(
        F.col("row_key").alias("of_row"), F.col("component_id").alias("group")).distinct()
    kept = (narrow.select("id", "row_key").join(groups, F.col("row_key") == F.col("of_row"))
            .groupBy("group", F.col("id").isNull()).agg(F.min(F.struct("id", "row_key"))["row_key"].alias("kept_key")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key.alias("row_key"))
    return (rows.join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
            .dropDuplicates(["row_key"]).select("row.*"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)
