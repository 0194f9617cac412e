"""Hard negatives against plain inner products of all pairs."""

import math
import random

import numpy as np
import pytest
from tidemark.llm import negatives

DRAW = random.Random(11)
SCHEMA = "id long, label int, vector array<double>, rank int, wanted string"


def plain(rows, every):
    """Anchors, positives and negatives by sorting all scores."""
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in whole.items() if i != anchor)
        for score, positive in [s for s in scores if whole[s[1]][0] == label][:5]:
            near = [s for s in scores if whole[s[1]][0] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            for rank, (other, negative) in enumerate(near[:5], 1):
                yield anchor, positive, rank, negative, -score, -other


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [(2048, 1 << 17, 1024), (7, 50, 16)])
def test_negatives_match_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("PACK_ANCHORS", "LOT_ROWS", "BLOCK_ROWS"), sizes):
        monkeypatch.setattr(negatives, name, size)
    centres = [[DRAW.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, DRAW.randrange(3), [x + DRAW.gauss(0, 0.4) for x in DRAW.choice(centres)]) for i in range(300)]
    # Equal vectors, so that ids decide.
    rows += [(300 + i, i % 4, rows[i % 5][2]) for i in range(60)]
    found = negatives.hard_negatives(table(spark, rows), anchor_every=10).collect()
    assert found and sorted(map(tuple, found)) == sorted(plain(rows, 10))


def test_odd_rows_take_no_part(spark):
    good = [(i, i % 2, [1.0, i / 50]) for i in range(40)]
    bad = [(None, 1, [1.0, 1.0]), (50, None, [1.0, 1.0]), (60, 1, None), (70, 1, []), (80, 1, [1.0]), (90, 0, [None, 1.0]),
           (100, 0, [float("nan"), 1.0]), (110, 0, [float("inf"), 1.0]), (120, 0, [1e30, 1.0])]
    found = negatives.hard_negatives(table(spark, good + bad + good[:5]), anchor_every=10).collect()
    assert sorted(map(tuple, found)) == sorted(plain(good, 10))
    assert negatives.hard_negatives(table(spark, good).filter("false")).count() == 0
    assert negatives.hard_negatives(table(spark, good[:1])).count() == 0


@pytest.mark.parametrize("most", [1, 3, 200, 1 << 20, (1 << 27) - 1])
def test_packed_scores_are_exact(most):
    draw = np.random.default_rng(most)
    anchors, rows = (draw.integers(-most, most, size=(n, 16), endpoint=True) for n in (9, 31))
    want = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows] for x in anchors]
    assert negatives.packed_scores(anchors, rows).tolist() == want
