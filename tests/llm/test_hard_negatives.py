"""Hard negatives equal a search over all pairs, and anchors skip cells that cannot matter."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirescope.llm.hard_negatives import _visited, cells_by_bound, learn_centres, mine_hard_negatives, nearest


def all_pairs(rows, every=10):
    """Anchors, positives and negatives by plain Python."""
    points = [(key, label, np.floor(np.asarray(v, float) * 256)) for key, label, v in rows
              if key is not None and label is not None and v is not None and len(v) == 8
              and None not in v and np.isfinite(np.asarray(v, float)).all()]
    out = set()
    for key, label, v in {p[0]: p for p in reversed(points)}.values():
        if key % every:
            continue
        scored = sorted((-int(w @ v), other, kind) for other, kind, w in points)
        near = [(-s, other) for s, other, kind in scored if kind == label and other != key][:5]
        for top, positive in near:
            hard = [(-s, other) for s, other, kind in scored if kind != label and 80 * top <= -100 * s <= 100 * top]
            out |= {(key, positive, rank, other, top, s) for rank, (s, other) in enumerate(hard[:5], 1)}
    return out


@pytest.mark.parametrize("first_rows", [50, 8192])
def test_equals_all_pairs(spark, first_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) / 3
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 12] + rng.normal(size=8) * 0.05).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[5][2]) for i in range(40)]
    rows += [(700, 9, rows[0][2]), (710, None, rows[0][2]), (720, 1, None), (730, 1, [0.1] * 7), (740, 1, []),
             (750, 1, [float("nan")] * 8), (760, 1, [None] * 8), (None, 1, rows[0][2]), (770, 1, [0.0] * 8)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, rank string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, first_rows=first_rows).collect()
    assert len(found) == len(set(found)) > 500
    assert set(map(tuple, found)) == all_pairs(rows)


def test_tables_without_results(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(0, 1, None)], [(0, 1, [1.0, 2.0])], [(0, 1, [1.0]), (1, 2, [1.0])]):
        found = mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
        assert found.columns[:3] == ["anchor_id", "positive_id", "rank"] and found.count() == 0


def test_cells_come_in_order_of_their_bounds():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=7), rng.normal(size=5)
    found = list(cells_by_bound(first, second))
    assert sorted(cell for _, cell in found) == list(range(35))
    assert [bound for bound, _ in found] == sorted(((a + b) for a in first for b in second), reverse=True)


def test_anchors_skip_far_cells():
    rng = np.random.default_rng(4)
    points = np.floor((rng.integers(0, 2, (4000, 2)).repeat(4, axis=1) * 2 - 1) * 200 + rng.normal(size=(4000, 8)) * 5)
    centres = learn_centres(points[:, :4], 4), learn_centres(points[:, 4:], 4)
    (a, near), (b, far) = nearest(points[:, :4], centres[0]), nearest(points[:, 4:], centres[1])
    radii = tuple(np.array([d[at == c].max(initial=0) for c in range(4)]) for at, d in ((a, near), (b, far)))
    counts = np.bincount(a * 4 + b, minlength=16)
    batch = pd.DataFrame({"query": [1], "vector": [points[0].astype("<i4").tobytes()],
                          "needed": [np.sort(points @ points[0])[-5]]})
    index = SimpleNamespace(value=(centres, radii, counts))
    cells = [cell for first in (True, False) for cell in next(_visited(index, first, 10)(iter([batch])))["cell"]]
    assert len(cells) == len(set(cells))
    assert set((a * 4 + b)[np.argsort(points @ points[0])[-5:]]) <= set(cells)
    assert counts[cells].sum() < 2000
