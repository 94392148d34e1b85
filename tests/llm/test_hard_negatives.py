"""Hard negatives against plain inner products, on vectors made up for the test."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import Planes, mine_hard_negatives, scaled

SCHEMA = "vec_id long, label int, embedding array<float>"


def _expected(rows, is_anchor, positives, negatives, least):
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    width = max((len(v) for _, v in usable.values()), default=0)
    ids = sorted(usable)
    q = np.array([[math.floor(256 * float(np.float32(x))) for x in usable[i][1]] + [0] * (width - len(usable[i][1])) for i in ids], dtype=object)
    out = []
    for a, i in enumerate(ids):
        if not is_anchor(i):
            continue
        ranked = sorted(((-int((q[a] * q[b]).sum()), j) for b, j in enumerate(ids) if j != i))
        same = [(j, -s) for s, j in ranked if usable[j][0] == usable[i][0]][:positives]
        for p, top in same:
            hard = [(j, -s) for s, j in ranked if usable[j][0] != usable[i][0] and least * top <= -100 * s <= 100 * top]
            out += [(i, p, r + 1, j, top, s) for r, (j, s) in enumerate(hard[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("reach", [1.0, 300.0, 2.0 ** 20])
def test_scores_are_inner_products(reach):
    rnd = np.random.default_rng(1)
    vectors = (rnd.uniform(-reach, reach, (300, 19))).tolist()
    q = scaled(pa.array(vectors, pa.list_(pa.float64())))
    assert (Planes(q).scores(q[:7], slice(0, 300)) == q @ q[:7].T).all()


@pytest.mark.parametrize("shard_rows", [40, 32_768])
def test_against_plain_ranking(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 16)
    rnd = np.random.default_rng(2)
    centre = rnd.normal(size=16)
    # Coarse values give many ties; a third of the rows share one vector and most have label 1.
    rows = [(i, int(rnd.choice([1, 1, 1, 2, 3])), np.round((centre + rnd.normal(size=16) * (i % 3 > 0)) * 2).tolist()) for i in range(400)]
    rows += [(1000, None, [1.0]), (1001, 1, None), (1002, 1, [math.nan]), (1003, 1, [math.inf]), (1004, 2, [None, 1.0]),
             (1010, 1, []), (1020, 4, [1.0] * 16), (1021, 2, [1.0, 2.0]), (None, 1, [1.0]), rows[10], rows[20], (20, 9, [3.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash"))
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, least_percent=70)
    want = _expected(rows, lambda i: i % 10 == 0, 3, 4, 70)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
