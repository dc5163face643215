"""Nearest vectors against brute force."""

import math
import random

import numpy as np
import pytest

from rivulet.operators import neighbours

SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>, label INT"


def brute(rows, k):
    fine = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    out = {}
    for i, v, label in fine:
        near = sorted((float(np.sqrt(((np.array(v) - np.array(w)) ** 2).sum())), j, other) for j, w, other in fine
                      if j != i and other is not None and len(w) == len(v))[:k]
        labels = [other for _, _, other in near]
        out[i] = (label, [j for _, j, _ in near], min(labels, key=lambda x: (-labels.count(x), x), default=None))
    return out


def made(seed):
    """Clusters, a vector that a third of all rows have, several lengths, and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 5) for _ in range(12)] for _ in range(6)]
    rows = [[rng.gauss(x, 1) for x in rng.choice(centres)] for _ in range(300)]
    rows += [centres[0]] * 200 + [[rng.choice([0.0, 1.0]) for _ in range(3)] for _ in range(60)]
    rows += [[1.0], [], [], None, [None, 1.0, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1e200] * 3, [-0.0, 0.0, 1.0]]
    rng.shuffle(rows)
    return [(i * 7, v, rng.choice([None, 1, 2, 3, 3])) for i, v in enumerate(rows)]


@pytest.mark.parametrize("block_bytes", [neighbours.BLOCK_BYTES, 900])
def test_equal_to_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(neighbours, "PIVOTS", 20)
    rows = made(4)
    found = neighbours.classify(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert {r.id: (r.label, r.neighbours, r.predicted_label) for r in found} == brute(rows, 4)
    assert len(found) == len(brute(rows, 4))


def test_few_or_no_labels(spark):
    rows = [(1, [0.0], None), (2, [1.0], 5), (3, [2.0], None)]
    found = {r.id: (r.neighbours, r.predicted_label) for r in neighbours.classify(spark.createDataFrame(rows, SCHEMA), 4).collect()}
    assert found == {1: ([2], 5), 2: ([], None), 3: ([2], 5)}
    none = neighbours.classify(spark.createDataFrame([(1, [0.0], None)], SCHEMA), 4).collect()
    assert [(r.id, r.neighbours, r.predicted_label) for r in none] == [(1, [], None)]
    assert neighbours.classify(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_far_blocks_are_skipped():
    rng = np.random.default_rng(1)
    pivots = rng.normal(size=(8, 16)) * 20
    facts = {"block": np.arange(8), "cell": np.arange(8), "low": np.zeros(8), "high": np.full(8, 6.0), "n": np.full(8, 100)}
    where = neighbours.Map({16: pivots}, {16: facts})
    queries = np.repeat(pivots, 3, axis=0) + rng.normal(size=(24, 16))
    first = {(block, int(q)) for block, some in where.needed(queries, 5, None) for q in some}
    assert first == {(q // 3, q) for q in range(24)}
    assert list(where.needed(queries, 5, np.full(24, 6.0))) == []
    assert sum(len(some) for _, some in where.needed(queries, 5, np.full(24, np.inf))) == 24 * 7


def test_a_query_is_sent_to_a_block_once():
    rng = np.random.default_rng(2)
    pivots = rng.normal(size=(8, 16))
    facts = {"block": np.arange(8) // 4, "cell": np.arange(8), "low": np.zeros(8), "high": np.full(8, 6.0), "n": np.full(8, 100)}
    where = neighbours.Map({16: pivots}, {16: facts})
    sent = [(block, int(q)) for reach in (None, np.full(24, np.inf)) for block, some in where.needed(np.repeat(pivots, 3, axis=0), 5, reach) for q in some]
    assert sorted(sent) == [(block, q) for block in range(2) for q in range(24)]
