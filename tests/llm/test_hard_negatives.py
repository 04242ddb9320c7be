"""Hard negatives against scores computed by multiplication."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives


def brute_force(rows, is_anchor):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    ids, label = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    width = max(len(r[1]) for r in rows)
    values = np.array([[math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in rows])
    out = []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = values @ values[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if label[i] == label[a] and ids[i] != ids[a]][:5]:
            near = [n for n in order if label[n] != label[a] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]][:3]
            out += [(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(near)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("at_once", [3, 500_000])
def test_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    dice = np.random.default_rng(3)
    centers = dice.normal(size=(3, 13))
    rows = [(i, [float(np.float32(x)) for x in centers[i % 3] + dice.normal(size=13)], int((i + (i % 5 == 0)) % 3)) for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(20)]  # equal vectors tie
    rows += [(500, None, 1), (501, rows[0][1], None), (None, rows[0][1], 1), (502, [None] * 13, 1), (503, [math.nan] * 13, 1),
             (504, [math.inf] * 13, 2), (505, [], 2), (510, rows[1][1][:7], 0), (515, [0.0] * 13, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("clash"))
    got = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 15 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 15 == 0)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 15 == 0).count() == 0


def test_lookups_give_the_inner_product():
    dice = np.random.default_rng(4)
    anchors, rows = dice.integers(-300, 300, (5, 24)), dice.integers(-1000, 7, (50, 24))
    assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows)) == rows @ anchors.T).all()
