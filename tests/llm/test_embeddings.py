import os

import numpy as np
import pytest

from rivulet.llm import embeddings


def brute(rows):
    """Links and components of (vec_id, vector, label) by comparing all pairs."""
    units = [None if r[2] is None or r[1] is None or None in r[1] else embeddings.unit(r[1]) for r in rows]
    n = len(rows)
    links, root = [0] * n, list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i in range(n):
        least[find(i)] = min(least.get(find(i), rows[i][0]), rows[i][0])
    return {rows[i][0]: (links[i], least[find(i)]) for i in range(n)}


def made(count=300, size=64):
    """Vectors around a few directions, at cosines on both sides of the threshold, and odd ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, size))
    vectors = [c / np.linalg.norm(c) + rng.standard_normal(size) * rng.choice([0.0, 0.01, 0.03]) for c in centres for _ in range(count // 20)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    return rows + [(900, rows[0][1], None), (901, None, 0), (902, [0.0] * size, 0), (903, [0.0] * size, 0), (904, [float("nan")] * size, 0),
                   (905, [float("inf")] + [1.0] * (size - 1), 0), (906, [None] + [1.0] * (size - 1), 0),
                   (907, [x * 5 for x in rows[0][1]], 0)]


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 4)  # buckets of several blocks
    rows = made()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS unit", "2 AS node")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(table).collect()}
    want = brute(rows)
    assert len(found) == len(rows)
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.97 * sum(n for n, _ in want.values()) > 1000


@pytest.mark.parametrize("size", [64, 384, 768])
def test_recall_at_the_threshold(size):
    rng = np.random.default_rng(5)
    one = rng.standard_normal((4000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = rng.standard_normal((4000, size))
    other -= one * np.einsum("ij,ij->i", one, other)[:, None]
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    met = (embeddings.band_keys(one) == embeddings.band_keys(near)).any(axis=1)
    assert met.mean() >= 0.95
    kept = sum(len(embeddings.close_pairs(a[None], b[None], least=0.9299)[0]) for a, b in zip(one[:500], near[:500]))
    assert kept >= 495


def test_table(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "odd", "embeddings.parquet"))
    found = embeddings.near_vectors(table).collect()
    assert len(found) == table.count() and all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    assert embeddings.near_vectors(table.limit(0)).count() == 0
