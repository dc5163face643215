import os
import re

import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import mixing, queries


def targets(rows):
    """Targets by filling one source after the other, from the fullest down."""
    sizes = {}
    for source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, out = 1.5 * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in order if s not in out]
        level = left / sum(weight[s] for s in open_sources) if open_sources else 0
        full = [s for s in open_sources if weight[s] * level > 2 * sizes[s]]
        if not full:
            return sizes, out | {s: weight[s] * level for s in open_sources}
        for s in full:
            out[s] = 2.0 * sizes[s]
            left -= out[s]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_table_meets_its_targets(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = docs.select("doc_id", "text", "source").collect()
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes, want = targets((r.source, size(r.text)) for r in rows)
    assert sorted(r.size for r in found) == sorted(size(r.text) for r in rows)
    taken = {}
    for r in found:
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken.setdefault((r.source_size, round(r.target, 3)), []).append(r.taken)
    assert set(taken) == {(sizes[s], round(want[s], 3)) for s in sizes}
    for (_, target), parts in taken.items():
        assert abs(sum(parts) - target) <= max(10, 0.01 * target)
    again = queries.source_mix(spark, folder).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in again) == sorted((r.doc_id or -1, r.taken) for r in found)


def test_balancing_keeps_words_and_is_fair():
    import random
    rng = random.Random(4)
    sizes = sorted((int(rng.paretovariate(1.1) * 20) for _ in range(1000)), reverse=True)
    picked = [0] * 1000
    for _ in range(200):
        picks = mixing.balanced(sizes, [rng.random() for _ in sizes], 0.3)
        assert abs(sum(s * p for s, p in zip(sizes, picks)) - 0.3 * sum(sizes)) <= 15
        assert abs(sum(picks) - 300) <= 30
        picked = [a + b for a, b in zip(picked, picks)]
    assert 0.25 < sum(picked[20:500]) / 200 / 480 < 0.35


def test_very_long_documents_are_taken_as_often_as_others():
    import random
    rng = random.Random(7)
    sizes = [20_000, 19_000] + sorted((rng.randint(50, 150) for _ in range(1500)), reverse=True)
    runs = [mixing.balanced(sizes, [rng.random() for _ in sizes], 0.3) for _ in range(300)]
    assert all(0.2 < sum(picks[i] for picks in runs) / 300 < 0.4 for i in (0, 1))
    assert all(abs(sum(s * p for s, p in zip(sizes, picks)) - 0.3 * sum(sizes)) <= 75 for picks in runs)


def test_mix_repeats_whole_rows(spark):
    docs = docs_frame(spark)
    out = mixing.mixed(docs)
    assert out.dtypes == docs.dtypes
    copies = sum(r.copies for r in mixing.mix(docs).collect())
    assert out.count() == copies and {r.text for r in out.collect()} <= {r[1] for r in odd_docs()}


def test_empty_table(spark):
    assert mixing.mix(docs_frame(spark, [])).count() == 0
