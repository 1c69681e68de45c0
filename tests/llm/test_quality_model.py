"""The quality model: held-out accuracy, its optimum, and odd input."""

import random

import numpy as np

from hirescope.llm.quality_model import (
    FEATURE_BITS, fit_hinge, fit_quality_model, log_count_ratios, run_quality_scores, score_quality, text_features)


def made_up_text(rng, good):
    """Invented words; bad texts shout or repeat a word many times."""
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
    if good:
        return " ".join(words) + "."
    if rng.random() < 0.5:
        return " ".join(word.upper() + "!!" for word in words)
    return " ".join(word for word in words for _ in range(20))


def test_held_out_accuracy(spark, tmp_path):
    rng = random.Random(3)
    docs = [(i, made_up_text(rng, i % 4 > 0), i % 4 > 0) for i in range(1200)] + [(1200, None, True), (1201, "", True)]
    spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    # Held-out labels are turned round, so learning from them would show.
    from zlib import crc32
    labels = [(i, int(good != (crc32(str(i).encode()) % 3 == 1))) for i, _, good in docs]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = run_quality_scores(spark, str(tmp_path)).toPandas()
    assert list(found.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert len(found) == len(docs) and found["score"].between(0, 1).all()
    assert all(found["held_out"] == [crc32(str(i).encode()) % 3 == 1 for i in found["doc_id"]])
    assert all(found["predicted"] == (found["score"] >= 0.5))
    truth = {i: int(good) for i, _, good in docs[:1200]}
    held = found[found["held_out"] & (found["doc_id"] < 1200)]
    assert np.mean(held["predicted"] == held["doc_id"].map(truth)) > 0.98


def test_hinge_fit_reaches_the_optimum():
    rng = np.random.default_rng(5)
    rows = [np.unique(rng.integers(0, 30, 8)) for _ in range(200)]
    good = np.array([(row < 12).sum() + rng.normal() > 3 for row in rows])
    ratios = log_count_ratios(*(np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=30)
                                for side in (False, True)))
    weights, bias = fit_hinge(rows, good, ratios, epochs=400)
    x = np.zeros((200, 31))
    for i, row in enumerate(rows):
        x[i, row] = ratios[row] / np.linalg.norm(ratios[row])
    x[:, 30] = 1
    sign = np.where(good, 1, -1)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - sign * (x @ w)).sum()

    best = np.append(weights, bias)
    for _ in range(300):
        assert loss(best) <= loss(best + rng.normal(size=31) * rng.choice([1e-3, 1e-2, 0.1])) + 1e-3


def test_odd_rows(spark):
    assert len(text_features(None)) == len(text_features(" \n")) == 0
    long = " ".join(str(i) + "é" for i in range(300_000))
    assert 0 < len(text_features(long)) <= 1 << FEATURE_BITS
    rows = spark.createDataFrame([("a", "x y", 1), ("a", "x y", 1), (None, None, 2), ("b", long, 3)],
                                 "doc_id string, text string, score int")
    one_class = rows.selectExpr("text", "true as good")
    for labelled in (one_class, one_class.limit(0), one_class.selectExpr("text", "cast(null as boolean) as good")):
        scores = score_quality(rows, fit_quality_model(labelled)).collect()
        assert [row.score for row in scores] == [0.5] * 4
    assert sorted(map(str, (row.doc_id for row in scores))) == ["None", "a", "a", "b"]
