import os
import zlib

import numpy as np
from tables import docs_frame, odd_docs

from rivulet.llm import sharding


def test_differencing_beats_greedy_dealing():
    rng = np.random.default_rng(1)
    parts = np.zeros((500, 8), dtype=np.int64)
    parts[:, 0] = rng.pareto(1.5, 500) * 1000 + 1
    place = sharding.difference(parts)[:, 0]
    spread = np.ptp(np.bincount(place, parts[:, 0], 8))
    greedy = np.zeros(8)
    for size in sorted(parts[:, 0], reverse=True):
        greedy[greedy.argmin()] += size
    assert spread <= max(np.ptp(greedy), 2)
    both = sharding.difference(rng.integers(1, 99, (20, 8)))
    assert all(sorted(row) == list(range(8)) for row in both)


def test_shards_are_even_and_whole(spark, data_root, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK", 20)  # several blocks of small texts
    monkeypatch.setattr(sharding, "RUN", 10)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    found = sharding.shard(docs).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    bytes_of, slots, homes = {}, {}, {}
    for r in found:
        assert r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id])
        bytes_of[r.shard] = bytes_of.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert sorted(bytes_of) == list(range(24))
    assert max(bytes_of.values()) - min(bytes_of.values()) <= 0.01 * max(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_and_empty_table(spark):
    found = sharding.shard(docs_frame(spark), 3).collect()
    assert len(found) == len(odd_docs())
    assert len({r.shard for r in found if r.text_crc32 == 0}) == 1
    assert sharding.shard(docs_frame(spark, [])).count() == 0
