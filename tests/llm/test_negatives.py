"""Hard negatives against a brute-force search over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmetrics.llm import negatives


def brute_force(rows, step, positives, most):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, label, v in usable:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other)
                        for i, other, w in usable if len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            close = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:most]
            found += [(a, i, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(close)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 0.4])
def test_mine_negatives(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 30)).repeat(10, axis=0)
    vectors = centres[rng.integers(0, 60, 1500)] + spread * rng.normal(size=(1500, 30))
    rows = [(i, [float(x) for x in v / np.linalg.norm(v)], int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    # Odd rows: missing parts, other lengths, ties.
    rows += [(2000, None, 1), (2020, [None] * 30, 1), (2040, [float("nan")] * 30, 1), (2060, rows[3][1], None),
             (2080, [1.0, 2.0], 1), (2081, [1.0, 2.0], 1), (2082, [0.5, 1.0], 2), (2083, [0.5, 1.0], 2), (2100, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    rows = [tuple(r)[:3] for r in table.collect()]
    found = negatives.mine_negatives(table.repartition(3), F.col("vec_id") % 20 == 0, 4, 6)
    want = brute_force(rows, 20, 4, 6)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 300
    assert negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_never_rule_out_a_pair():
    rng = np.random.default_rng(6)
    # Smooth vectors, so that the means say much.
    vectors = np.floor(256 * np.cumsum(rng.normal(size=(400, 64)), axis=1))
    one, other = negatives.Segments(vectors[:40]), negatives.Segments(vectors[40:])
    exact = vectors[:40] @ vectors[40:].T
    needed = np.sort(exact, axis=1)[:, -3]
    a, r, score = negatives.close_pairs(one, other, needed)
    assert sorted(zip(a, r, strict=True)) == sorted(zip(*np.nonzero(exact >= needed[:, None]), strict=True))
    assert (score == exact[a, r]).all()
    assert (one.levels[0] @ other.levels[0].T >= needed[:, None]).mean() < negatives.DENSE
