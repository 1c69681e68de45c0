"""Mines hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Vectors are indexed by an inverted multi-index.  Each half of a vector goes to the nearest of a
few centres, and the pair of centres is its cell.  A half's inner product with an anchor is at
most that of its centre plus the centre's radius times the anchor's length, so the sum of two such
bounds holds for every row of a cell.  Anchors visit cells in descending order of that sum, which a
heap over the two sorted lists yields without sorting all pairs, and stop once no further cell
can hold a row that they still need.  Results are therefore exact.

Where that point lies depends on what has been found, so a search has two passes: the best few cells
give every anchor a score to beat, and the second pass visits the cells that could beat it.  Vectors
without any structure give bounds that exclude nothing; then all rows are compared, in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.store import saved, small_batches

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Negatives score between these percentages of their positive's score.
BAND = (80, 100)
# Rows from which the centres are learned; all rows are indexed.
INDEX_SAMPLE = 20_000
# Centres of each half: enough for cells of about CELL_ROWS rows, within these bounds.
CENTRES = (4, 64)
CELL_ROWS = 2048
# The first pass ends after cells with this many rows.
FIRST_ROWS = 8192
# Rows and anchors of one comparison, and scores held at once.
BLOCK_ROWS = 8192
HELD_SCORES = 1 << 21
# Larger components would make inner products inexact.
MAX_COMPONENT = 1 << 20

_POINT = "id long, label long, size int, vector binary"
_INDEXED = "id long, label long, vector binary, cell int, first_distance double, second_distance double"
_WINDOWS = "array<struct<low:bigint,high:bigint>>"
_HIT = "query long, slot int, score long, id long"


@dataclass
class MultiIndex:
    """Indexed rows, the centres of both halves, and each cell's number of rows."""

    rows: DataFrame
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    cell_rows: np.ndarray


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, "<i4") for v in column]).astype(np.float64)


def _quantised(scale: int) -> Callable:
    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, label, vector in zip(batch["id"], batch["label"], batch["vector"]):
                if pd.isna(key) or pd.isna(label) or vector is None or not len(vector):
                    continue
                values = np.asarray(vector, np.float64) * scale
                if (np.abs(values) < MAX_COMPONENT).all():
                    rows.append((key, label, len(values), np.floor(values).astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["id", "label", "size", "vector"])

    return quantise


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point, and the distance to it."""
    at = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return at, np.linalg.norm(points - centres[at], axis=1)


def learn_centres(points: np.ndarray, count: int, turns: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of a sample by k-means; at most as many as there are points."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:count]]
    for _ in range(turns):
        at, _ = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, points)
        members = np.bincount(at, minlength=len(centres))[:, None]
        centres = np.where(members > 0, sums / np.maximum(members, 1), centres)
    return centres


def _indexed(centres: tuple[np.ndarray, np.ndarray]) -> Callable:
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            points, half = _vectors(batch["vector"]), centres[0].shape[1]
            (first, near), (second, far) = nearest(points[:, :half], centres[0]), nearest(points[:, half:], centres[1])
            yield batch[["id", "label", "vector"]].assign(
                cell=first * len(centres[1]) + second, first_distance=near, second_distance=far)

    return index


def build_index(points: DataFrame) -> MultiIndex | None:
    """Index of all points of the most frequent size; none for an empty table.

    ``points`` has ``id, label, size, vector``.
    """
    sizes = points.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    points = points.where(F.col("size") == sizes["size"])
    sample = _vectors(points.orderBy(F.xxhash64("id"), "id").limit(INDEX_SAMPLE).select("vector").toPandas()["vector"])
    count = min(max(round(sqrt(sizes["count"] / CELL_ROWS)), CENTRES[0]), CENTRES[1])
    half = sample.shape[1] // 2
    centres = learn_centres(sample[:, :half], count), learn_centres(sample[:, half:], count)
    rows = saved(points.mapInPandas(_indexed(centres), _INDEXED), "multi-index")
    # At most one row for each pair of centres.
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("first_distance").alias("near"),
                                     F.max("second_distance").alias("far")).toPandas()
    first, second = np.divmod(cells["cell"].to_numpy(), len(centres[1]))
    radii = np.zeros(len(centres[0])), np.zeros(len(centres[1]))
    np.maximum.at(radii[0], first, cells["near"].to_numpy())
    np.maximum.at(radii[1], second, cells["far"].to_numpy())
    cell_rows = np.zeros(len(centres[0]) * len(centres[1]), np.int64)
    cell_rows[cells["cell"]] = cells["n"]
    return MultiIndex(rows.select("id", "label", "vector", "cell"), centres, radii, cell_rows)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Every pair of half bounds as their sum and the cell's number, largest sums first."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(rows[i]) * len(b) + int(columns[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _visited(index: Broadcast, first_pass: bool, first_rows: int) -> Callable:
    """Cells that each query visits in a pass; the second pass goes on where the first ended."""
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, radii, cell_rows = index.value
        half = centres[0].shape[1]
        for batch in batches:
            queries, cells = [], []
            for query, vector, needed in zip(batch["query"], batch["vector"], batch["needed"]):
                point = np.frombuffer(vector, "<i4").astype(np.float64)
                bounds = [part @ c.T + np.linalg.norm(part) * r
                          for part, c, r in zip((point[:half], point[half:]), centres, radii)]
                seen = 0
                for bound, cell in cells_by_bound(*bounds):
                    # Scores are whole numbers, so half a point covers rounding errors.
                    if seen >= first_rows and (first_pass or bound + 0.5 < needed):
                        break
                    if cell_rows[cell] and (seen < first_rows) == first_pass:
                        queries.append(query)
                        cells.append(cell)
                    seen += cell_rows[cell]
            yield pd.DataFrame({"query": queries, "cell": cells}).astype("int64")

    return visit


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _compare(count: int, same_label: bool) -> Callable:
    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The best rows of a block for each window of each query."""
        found = [np.zeros((4, 0), np.int64)]
        if len(rows) and len(queries):
            vectors, ids, labels = _vectors(rows["vector"]), rows["id"].to_numpy(), rows["label"].to_numpy()
            step = max(1, HELD_SCORES // len(rows))
            for start in range(0, len(queries), step):
                part = queries.iloc[start:start + step]
                scores = _vectors(part["vector"]) @ vectors.T
                for query, label, windows, line in zip(part["query"], part["label"], part["windows"], scores):
                    wanted = (labels == label) & (ids != query) if same_label else labels != label
                    for slot, window in enumerate(windows):
                        at = np.flatnonzero(wanted & (line >= window["low"]) & (line <= window["high"]))
                        at = at[_best(line[at], ids[at], count)]
                        found.append(np.stack([np.full(len(at), query), np.full(len(at), slot),
                                               line[at].astype(np.int64), ids[at]]))
        found = np.concatenate(found, axis=1)
        return pd.DataFrame(dict(zip(("query", "slot", "score", "id"), found))).astype({"slot": "int32"})

    return compare


def _hits(index: MultiIndex, queries: DataFrame, visits: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best rows of every visited cell.

    Rows and queries of a cell are dealt into blocks, and each pair of blocks is compared once.
    """
    place = ["cell", "label"] if same_label else ["cell"]
    visits = visits.join(queries, "query")

    def blocks(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    dealt = saved(blocks(index.rows, "row_blocks").join(blocks(visits, "query_blocks"), place), "compared-cells")

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    rows = (index.rows.join(dealt, place)
            .withColumn("i", F.pmod(F.xxhash64("id"), "row_blocks").cast("int")).withColumn("j", each("query_blocks"))
            .select("cell", "i", "j", "label", "id", "vector"))
    asked = (visits.join(dealt, place)
             .withColumn("j", F.pmod(F.xxhash64("query"), "query_blocks").cast("int")).withColumn("i", each("row_blocks"))
             .select("cell", "i", "j", "label", "query", "vector", "windows"))
    keys = [*place, "i", "j"]
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_compare(count, same_label), _HIT)


def first_in_windows(index: MultiIndex, queries: DataFrame, count: int, same_label: bool,
                     first_rows: int = FIRST_ROWS) -> DataFrame:
    """The first rows of each score window of each query, by score and then by smaller id.

    ``queries`` has ``query`` (the id of its own row), ``label, vector`` and ``windows``, each from
    ``low`` to ``high``.  Searches other rows of the same label, or rows of other labels.
    Returns ``query, slot`` (position of the window), ``rank`` from 1, ``score`` and ``id``.
    """
    bounds = queries.sparkSession.sparkContext.broadcast((index.centres, index.radii, index.cell_rows))
    best = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")

    def ranked(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    def visits(of: DataFrame, first_pass: bool) -> DataFrame:
        return saved(of.select("query", "vector", "needed").mapInPandas(
            _visited(bounds, first_pass, first_rows), "query long, cell int"), "visited-cells")

    start = visits(queries.withColumn("needed", F.lit(0.0)), True)
    found = saved(ranked(_hits(index, queries, start, count, same_label)), "first-hits")
    # A full window needs only what reaches its last score, any other all rows above its lower end.
    full = (found.where(F.col("rank") == count).groupBy("query")
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("last")))
    needed = F.array_min(F.transform("windows", lambda w, i: F.when(
        w["low"] <= w["high"], F.coalesce(F.col("last")[i], w["low"]))))
    rest = visits(queries.join(full, "query", "left").withColumn(
        "needed", F.coalesce(needed.cast("double"), F.lit(float("inf")))), False)
    more = _hits(index, queries, rest, count, same_label)
    return ranked(found.drop("rank").union(more))


def mine_hard_negatives(rows: DataFrame, anchor: Column, vector: str = "embedding", label: str = "label",
                        key: str = "vec_id", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        band: tuple[int, int] = BAND, scale: int = SCALE, first_rows: int = FIRST_ROWS) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels
    whose score lies in a band below the positive's.

    ``anchor`` is a condition on the input columns; ``key`` and ``label`` are whole numbers.  Components
    are scaled and rounded down, and a score is their integer inner product; higher scores come first,
    ties by smaller key.  ``band`` gives the lowest and highest negative score in percent of the
    positive's, so a positive below 0 has none.  Returns ``anchor_id, positive_id, rank`` from 1,
    ``negative_id, positive_score, negative_score``.

    Rows take no part if their key, label or vector is null, if a component is null, not finite or
    ``MAX_COMPONENT`` or more once scaled, or if their vector has another size than most.  Repeated rows
    each count, but for an anchor itself.  Other columns are ignored.
    """
    spark = rows.sparkSession
    small_batches(spark, 4096)
    low, high = band
    narrow = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"), anchor.alias("anchor"))
    anchors = narrow.where("anchor").select(F.col("id").alias("anchor_id")).distinct()
    points = saved(narrow.drop("anchor").mapInPandas(_quantised(scale), _POINT), "quantised-vectors")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    index = build_index(points)
    if index is None:
        return spark.createDataFrame([], columns)
    queries = saved(index.rows.join(anchors, F.col("id") == F.col("anchor_id"), "left_semi")
                    .groupBy(F.col("id").alias("query")).agg(F.min(F.struct("label", "vector")).alias("row"))
                    .select("query", "row.*"), "anchors")
    everything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))).cast(_WINDOWS)
    near = saved(first_in_windows(index, queries.withColumn("windows", everything), positives, True, first_rows), "positives")

    window = F.struct(F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"))
    windows = (near.withColumn("window", window)
               .groupBy("query").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "window"))),
                                                 lambda s: s["window"]).cast(_WINDOWS).alias("windows")))
    hard = first_in_windows(index, queries.join(windows, "query"), negatives, False, first_rows)
    of = near.select(F.col("query").alias("anchor_id"), F.col("rank").alias("of_rank"),
                     F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (hard.join(of, (F.col("query") == F.col("anchor_id")) & (F.col("slot") == F.col("of_rank") - 1))
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def run_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, some of whose labels are wrong on purpose."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
