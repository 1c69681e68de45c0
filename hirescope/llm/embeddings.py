"""Links near-duplicate embeddings, with binary codes deciding what to compute exactly.

Unit vectors are turned by a random rotation and reduced to the signs of their
coordinates, with the correction factor that makes the code's inner product an unbiased
estimate of the true one.  Codes of further rotations, cut into bands, bring likely
neighbours together.  Within a bucket, only pairs whose estimate could still reach the
wanted cosine, by its confidence bound, are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.graph import connected_components
from hirescope.llm.store import saved, small_batches

SIMILARITY = 0.98
# Chance that a pair at the wanted cosine shares no bucket, and width of the confidence
# bound in standard deviations of the estimate.
MISS_PROBABILITY = 1e-6
BOUND_WIDTH = 5.0
# Vectors on each side of one comparison.
BLOCK_ROWS = 1024

_MADE = ("id long, label long, vec_key binary, vector binary, code binary, factor double, "
         "bands array<long>")


def band_plan(vectors: int, similarity: float, miss: float = MISS_PROBABILITY) -> tuple[int, int]:
    """Bits of a band and number of bands for a table of this many vectors.

    Bands are as wide as it takes to tell the vectors apart; a sign differs with
    probability angle / pi, which gives the number of bands.
    """
    bits = max(8, ceil(log2(max(vectors, 2))))
    agree = (1 - acos(similarity) / pi) ** bits
    return bits, ceil(log(miss) / log(1 - agree))


@lru_cache
def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    noise = np.random.default_rng((dimensions, seed)).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(noise)
    return q * np.sign(np.diag(r))


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and each one's inner product with its own code."""
    turned = unit @ rotation(unit.shape[1], 0)
    return turned >= 0, np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def _described(bits: int, bands: int) -> Callable:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in _MADE.split(", ")]
        for batch in batches:
            vectors = [None if v is None else np.asarray(v, np.float64) for v in batch["vector"]]
            lengths = np.array([0 if pd.isna(label) or v is None or not np.isfinite(v).all() or not v.any()
                                else len(v) for label, v in zip(batch["label"], vectors)], np.int64)
            if alone := [(key, *[None] * 6) for key in batch["id"][lengths == 0]]:
                yield pd.DataFrame(alone, columns=columns, dtype=object)
            for size in sorted(set(lengths.tolist()) - {0}):
                at = np.flatnonzero(lengths == size)
                raw = np.stack([vectors[i] for i in at])
                unit = raw / np.abs(raw).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                code, factor = binary_codes(unit)
                turns = [unit @ rotation(size, 1 + i) >= 0 for i in range(ceil(bits * bands / size))]
                signs = np.concatenate(turns, axis=1)[:, :bits * bands].reshape(len(at), bands, bits)
                packed = np.packbits(signs, axis=2)
                rows = []
                for j, i in enumerate(at):
                    label = int(batch["label"].iloc[i])
                    seed = label & (1 << 63) - 1
                    rows.append((
                        batch["id"].iloc[i], label, xxhash.xxh3_128_digest(raw[j].tobytes(), seed=seed),
                        unit[j].tobytes(), np.packbits(code[j]).tobytes(), factor[j],
                        [xxhash.xxh3_64_intdigest(bytes([size & 255, b & 255, b >> 8]) + packed[j, b].tobytes(), seed=seed)
                         - (1 << 63) for b in range(bands)]))
                yield pd.DataFrame(rows, columns=columns)

    return describe


def candidate_pairs(left: pd.DataFrame, right: pd.DataFrame, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose cosine could be ``similarity`` or more by its estimate.

    The left side's rotated vectors meet the right side's codes.  The estimate's error is
    that of the code, sqrt((1 - f^2) / f^2), spread over the other dimensions.
    """
    a = np.stack([np.frombuffer(v) for v in left["vector"]])
    size = a.shape[1]
    code = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in right["code"]]), axis=1, count=size)
    signs = (2.0 * code - 1) / np.sqrt(size)
    factor = right["factor"].to_numpy()
    estimate = (a @ rotation(size, 0)) @ signs.T / factor
    bound = BOUND_WIDTH * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / np.sqrt(max(size - 1, 1))
    return np.nonzero(estimate + bound >= similarity)


def _compare(similarity: float) -> Callable:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links found in a block pair: for each vector its new links, and a neighbour of each part."""
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        if right.empty and not left.empty and left["own"].iloc[0]:
            right = left
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        i, j = candidate_pairs(left, right, similarity)
        ids_a, ids_b = left["id"].to_numpy(), right["id"].to_numpy()
        if right is left:
            i, j = i[ids_a[i] < ids_b[j]], j[ids_a[i] < ids_b[j]]
        a = np.stack([np.frombuffer(v) for v in left["vector"]])
        b = np.stack([np.frombuffer(v) for v in right["vector"]])
        bands_a, bands_b = np.stack(left["bands"]), np.stack(right["bands"])
        # A pair that shares several buckets belongs to the first band that it shares.
        band = np.flatnonzero(bands_a[0] == group["bucket"].iloc[0])[0]
        linked = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(i), 1 << 14):
            x, y = i[at:at + (1 << 14)], j[at:at + (1 << 14)]
            new = ~(bands_a[x, :band] == bands_b[y, :band]).any(axis=1)
            x, y = x[new], y[new]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= similarity
            linked.append(np.stack([x[near], y[near]]))
        i, j = np.concatenate(linked, axis=1)
        ids, ends = np.concatenate([ids_a, ids_b]), (i, j + len(ids_a))
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, ends[0], right["copies"].to_numpy()[j])
        np.add.at(links, ends[1], left["copies"].to_numpy()[i])
        has = links > 0
        return pd.DataFrame({"a": ids[has], "b": smallest_reachable(ids, *ends)[has], "links": links[has]})

    return compare


def smallest_reachable(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each node the smallest id that it reaches over edges between positions."""
    least = ids.copy()
    while True:
        edge = np.minimum(least[i], least[j])
        after = least.copy()
        np.minimum.at(after, i, edge)
        np.minimum.at(after, j, edge)
        if (after == least).all():
            return least
        least = after


def link_embeddings(rows: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Links and component of every vector, among vectors of equal label.

    ``key`` and ``label`` are whole numbers.  Returns, for every input row, ``key``,
    ``n_links`` (other vectors whose cosine is at least ``similarity``), ``component_id``
    (the smallest key reachable over links, its own included) and ``kept`` (whether it is
    that one).  Vectors that are null, empty, zero or hold null or non-finite numbers, and
    vectors without a label or key, link with nothing; vectors of different length are never
    compared.  Repeated rows count as vectors of their own.  Other columns are ignored.
    """
    small_batches(rows.sparkSession, 4096)
    plain = rows.select(F.col(key).cast("long").alias("id"),
                        F.when(F.col(key).isNotNull(), F.col(label)).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    bits, bands = band_plan(rows.count(), similarity)
    described = saved(plain.mapInPandas(_described(bits, bands), _MADE), "embedding-codes")
    usable = described.where("vec_key is not null")
    classes = saved(usable.groupBy("vec_key").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                    "equal-vectors")

    firsts = usable.join(classes.withColumnRenamed("first", "id"), ["id", "vec_key"]).dropDuplicates(["id"])
    buckets = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
                                                 F.count("*").alias("members"))
                   .where("members > 1").drop("members"), "shared-buckets")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (buckets.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", other)
             .select("id", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"),
                     (F.col("block") == F.col("other")).alias("own")))
    payload = firsts.select("id", "vector", "code", "factor", "bands", "copies")
    found = saved(dealt.join(payload, "id").groupBy("bucket", "i", "j")
                  .applyInPandas(_compare(similarity), "a long, b long, links long"), "embedding-links")

    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    merged = connected_components(found.select("a", "b"))
    results = (classes.join(links, F.col("first") == F.col("linked"), "left")
               .join(merged, F.col("first") == F.col("node"), "left")
               .select(F.col("vec_key").alias("of_vector"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("root")))
    return (described.join(results, F.col("vec_key") == F.col("of_vector"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def run_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return link_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
