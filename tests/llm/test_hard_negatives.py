"""Hard negatives against a comparison of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pageflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchor_id string"


def vectors(seed, n=400, size=13):
    """Made-up vectors with many equal scores, and rows that take no part."""
    pick = random.Random(seed)
    rows = [(i * 3, [pick.choice([-0.5, -0.003, 0.0, 0.25, 0.7]) for _ in range(size)], pick.randrange(4), 1, "x") for i in range(n)]
    rows += [(9001, [0.1, None] + [0.2] * 11, 1, 1, "x"), (9002, None, 1, 1, "x"), (9005, [math.nan] * size, 1, 1, "x")]
    rows += [(9010, [math.inf] * size, 1, 1, "x"), (9020, [0.5] * size, None, 1, "x"), (None, [0.5] * size, 2, 1, "x")]
    return rows + [(9030, [0.5, 0.5], 77, 1, "x"), (9040, [], 1, 1, "x")]


def expected(rows):
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k, *_ in rows if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, v, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, k) for i, w, k in usable if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once, packed_rows, table_anchors", [(50_000, 2048, 128), (25, 7, 3)])
def test_equal_a_comparison_of_all_rows(spark, monkeypatch, anchors_at_once, packed_rows, table_anchors):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(hn, "PACKED_ROWS", packed_rows)
    monkeypatch.setattr(hn, "TABLE_ANCHORS", table_anchors)
    rows = vectors(anchors_at_once)
    found = hn.hard_negatives(spark.createDataFrame(rows + rows[:50], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_large_components_keep_exact_scores(spark):
    pick = random.Random(2)
    rows = [(i, [pick.uniform(-90_000, 90_000) for _ in range(9)], i % 3, 1, "x") for i in range(120)]
    frame = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    assert sorted(tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()) == expected(rows)


def test_empty_table_and_no_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(vectors(1), SCHEMA), F.lit(False)).count() == 0
