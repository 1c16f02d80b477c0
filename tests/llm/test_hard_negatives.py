import math

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, every=10):
    kept = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for key, (label, vector) in kept.items():
        if key % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, near) for k, (near, other) in kept.items() if k != key)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(k, -s) for s, k, near in scored if near != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(key, positive, rank, k, -score, s) for rank, (k, s) in enumerate(fits[:10], 1)]
    return sorted(out)


def vectors(number, seed=5, size=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, size))
    return [(k, (centres[k % 7] + 0.3 * rng.normal(size=size)).astype(np.float32).tolist(), int(rng.integers(0, 4))) for k in range(number)]


def test_equals_all_pairs_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "CELL_ROWS", 8)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 20)
    rows = vectors(600)
    rows += [(700 + k, rows[3][1], k % 3) for k in range(80)]  # equal vectors: ties
    rows += [(1000, None, 1), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 2),
             (1040, rows[1][1], None), (1050, [0.0] * 6, 1), (1060, [0.5, 0.5], 2), (1070, [], 3)]
    for parts in (1, 5):
        table = spark.createDataFrame(rows + rows[:50], ROWS).withColumn("rank", F.lit("clash")).repartition(parts)
        got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_large_components_stay_exact(spark):
    rows = [(k, [x * 1000 for x in v], label) for k, v, label in vectors(120)]
    assert hn.exact_type(6, 256 * 4000) == "float64"
    got = hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(vectors(20), ROWS), F.lit(False)).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=9), rng.normal(size=13)
    visited = list(hn.cells_by_bound(first, second))
    assert len({(i, j) for _, i, j in visited}) == 9 * 13
    assert [b for b, _, _ in visited] == sorted((a + b for a in first for b in second), reverse=True)


def test_certified_windows_leave_cells_out():
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (40, 8))
    rows = np.repeat(centres, 50, axis=0) + rng.integers(-4, 5, (2000, 8))
    books = tuple(hn.train_codebook(rows[:, part].astype(float), 40) for part in (slice(0, 4), slice(4, 8)))
    codes = np.c_[hn.nearest_codeword(rows[:, :4], books[0]), hn.nearest_codeword(rows[:, 4:], books[1])]
    index = hn.MultiIndex(np.arange(2000), np.zeros(2000, int), rows, codes, hn.Shape(8, 4, "float64", books))
    anchors = hn.Anchors(np.arange(20), np.zeros(20, int), rows[:20])
    best = hn.Best(np.full((20, 1), hn.LOWEST), np.full((20, 1), hn.HIGHEST), 5)
    index.search(anchors, best, True)
    scores = rows[:20] @ rows.T
    scores[np.arange(20), np.arange(20)] = -10**12
    assert best.rows[:, 2].reshape(20, 5).tolist() == (-np.sort(-scores, axis=1)[:, :5]).tolist()
    assert index.scored < 0.25 * scores.size
