"""Scores documents for quality with a linear model over n-grams, learned from labelled ones.

Every n-gram a text holds counts once, scaled by the log of the ratio of its shares in good
and bad documents, so that naive Bayes tells the model where to look.  A hinge-loss model is
then fitted to these features by dual coordinate descent.  Words count both as written and as
forms ("Aa", "A!!", "0-0"), which also describe words that no labelled document has.

The ratios come from all labelled documents.  The hinge-loss fit takes a sample of bounded
size, as more rows hardly move a linear model.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.store import saved, small_batches
from hirescope.llm.words import REMEMBERED_WORDS, windows, word_hashes

# N-grams are hashed into this many features.
FEATURE_BITS = 18
FORM_WINDOWS = (1, 2, 3)
# Bounds of the sample that the hinge-loss model is fitted to: documents, and their n-grams.
TRAINING_ROWS = 20_000
TRAINING_FEATURES = 20_000_000
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 5

# A word that repeats the one before it.
_AGAIN = np.uint64(1)
_FORMS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa"),
          (re.compile(r"\d+"), "0"))


class _FormHashes(dict):
    def __missing__(self, word: bytes) -> int:
        form = word.decode()
        for pattern, name in _FORMS:
            form = pattern.sub(name, form)
        self[word] = value = xxhash.xxh3_64_intdigest(form)
        return value


_forms = _FormHashes()


def text_features(text: str | None) -> np.ndarray:
    """Features of a text, each once, in ascending order; a text without words has none."""
    data = (text or "").encode()
    if len(_forms) > REMEMBERED_WORDS:
        _forms.clear()
    words = word_hashes(data)
    forms = np.fromiter(map(_forms.__getitem__, data.split()), np.uint64, len(words))
    forms[1:][words[1:] == words[:-1]] = _AGAIN
    grams = np.concatenate([words, *[windows(forms, width) for width in FORM_WINDOWS]])
    return np.unique((grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "place": batch["place"],
                            "features": [text_features(text).tobytes() for text in batch["text"]]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of a task that hold each feature, by class: at most one row a feature."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for good, features in zip(batch["good"], batch["features"]):
            counts[int(good), np.frombuffer(features, np.int32)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": used, "bad_rows": counts[0, used], "good_rows": counts[1, used]})


def log_count_ratios(bad: np.ndarray, good: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Log ratio of each feature's share in good documents to its share in bad ones."""
    good, bad = good + smoothing, bad + smoothing
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, penalty: float = PENALTY,
              epochs: int = EPOCHS, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights per feature and bias of a hinge-loss model over ratio-scaled unit rows.

    Dual coordinate descent: each row in turn takes the weight that is best for it while
    those of the other rows stand, between 0 and ``penalty``.
    """
    lengths = np.array([np.linalg.norm(ratios[features]) for features in rows])
    signs = np.where(good, 1.0, -1.0)
    # The bias is the weight of one more feature that every row has.
    squares = (lengths > 0) + 1.0
    scales = 1 / np.maximum(lengths, 1e-12)
    duals, weights, bias = np.zeros(len(rows)), np.zeros(len(ratios)), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            value = ratios[at] * scales[i]
            gradient = signs[i] * (weights[at] @ value + bias) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), penalty)
            if dual != duals[i]:
                step = signs[i] * (dual - duals[i])
                weights[at] += step * value
                bias += step
                duals[i] = dual
    return weights, bias


def fit_quality_model(labelled: DataFrame, text: str = "text", good: str = "good",
                      rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Ratios, weights and bias learned from labelled texts.

    ``good`` is boolean; rows where it is null are left out.  Unless both classes occur, all
    weights are 0 and every text scores one half.
    """
    small_batches(labelled.sparkSession)
    place = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    featured = saved(labelled.where(F.col(good).isNotNull())
                     .select(F.col(good).alias("good"), place.alias("place"), F.col(text).alias("text"))
                     .mapInPandas(_featured, "good boolean, place long, features binary"), "text-features")
    counts = (featured.select("good", "features")
              .mapInPandas(_counted, "feature int, bad_rows long, good_rows long")
              .groupBy("feature").agg(F.sum("bad_rows").alias("bad"), F.sum("good_rows").alias("good")).toPandas())
    both = np.zeros((2, 1 << FEATURE_BITS))
    both[:, counts["feature"]] = counts["bad"], counts["good"]
    ratios = log_count_ratios(*both)

    # The sample: distinct texts in order of their hash, up to either bound.
    distinct = featured.dropDuplicates(["place", "good"])
    sizes = (distinct.select("place", (F.length("features") / 4).alias("n")).orderBy("place", "n").limit(rows)
             .toPandas())
    within = sizes[sizes["n"].cumsum() <= TRAINING_FEATURES]
    last = int(within["place"].max()) if len(within) else None
    sample = distinct.where(F.col("place") <= F.lit(last)).select("place", "good", "features").collect()
    sample.sort(key=lambda row: (row["place"], row["good"]))
    truth = np.array([row["good"] for row in sample], bool)
    if truth.all() or not truth.any():
        return ratios, np.zeros(len(ratios)), 0.0
    weights, bias = fit_hinge([np.frombuffer(row["features"], np.int32) for row in sample], truth, ratios)
    return ratios, weights, bias


def _scored(model: Broadcast) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratios, weights, bias = model.value
        for batch in batches:
            margins = np.empty(len(batch))
            for i, text in enumerate(batch["text"]):
                features = text_features(text)
                scaled = ratios[features]
                margins[i] = weights[features] @ scaled / max(np.sqrt(scaled @ scaled), 1e-12) + bias
            yield pd.DataFrame({"key": batch["key"], "score": 1 / (1 + np.exp(-2 * margins))})

    return score


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` of every row: 0 to 1, higher for texts more like good ones.

    Null texts score like empty ones.  Repeated rows are scored each; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(_scored(docs.sparkSession.sparkContext.broadcast(model)),
                            f"key {kind}, score double").withColumnRenamed("key", key)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the keys is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select(
        F.col("doc_id").alias("of_doc"), (F.col("quality") == 1).alias("good"))
    # Labels grow with the documents, so they are never broadcast.
    labelled = docs.where(~held_out).join(labels.hint("merge"), F.col("doc_id") == F.col("of_doc"))
    return score_quality(docs, fit_quality_model(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
