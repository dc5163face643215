import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import phrases
from rivulet.llm.tries import Trie

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(rows, least, top=phrases.TOP, longest=phrases.LONGEST):
    """The phrases of (lang, text) rows by counting every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= often[p[i:j]]}
        ranked = []
        for phrase, a in often.items():
            if len(phrase) > 1 and phrase not in inner:
                score, cut = min((1000 * a * total[lang] // (often[phrase[:k]] * often[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), often[phrase[:cut]], often[phrase[cut:]]))
        result += [(lang, i, p.decode(), -a, x, y, total[lang], -score) for i, (score, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def found(docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


def test_table_equals_counting_every_run(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    want = brute([(r.lang, r.text) for r in docs.select("lang", "text").collect()], phrases.LEAST)
    assert want and found(docs) == want


def test_odd_rows(spark):
    assert found(docs_frame(spark), least=2) == brute([(r[2], r[1]) for r in odd_docs()], 2)
    assert found(docs_frame(spark), least=10**6) == []
    assert found(docs_frame(spark, [])) == []


def test_repeats_ties_and_marks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES", 7)  # several tries for one length
    rng = random.Random(5)
    words = ["a", "B", "a b", "é", "日本", "c-d", "\t", ".", "\v", "e"]
    rows = [(i, " ".join(rng.choices(words, weights=[9, 5, 3, 2, 2, 2, 1, 1, 1, 1], k=60)), rng.choice(["en", None, "de"]), "s", 0) for i in range(60)]
    rows += rows[:5] + [(99, "a a a a a a a", "en", "s", 0)]
    docs = docs_frame(spark, rows).repartition(3)
    assert found(docs, least=4, top=40) == brute([(r[2], r[1]) for r in rows], 4, top=40)


def test_tries_are_built_in_tasks(spark, monkeypatch):
    """The phrases of a large corpus are too many for one machine to build their tries."""
    monkeypatch.setattr(Trie, "of", None)  # here only, not in the tasks
    rows = [(1, "a b c d " * 9, "en", "s", 0)]
    assert found(docs_frame(spark, rows), least=5) == brute([("en", rows[0][1])], 5)


def test_a_batch_of_texts_is_read_in_slices():
    text = "some words " * 300_000
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": [text] * 4})
    out = list(phrases._read([batch]))
    assert [len(b) for b in out] == [1, 1, 1, 1, 2]
    assert dict(zip(out[-1]["word"].to_pylist(), out[-1]["n"].to_pylist())) == {"some": 1_200_000, "words": 1_200_000}


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_trie_finds_its_phrases_only(depth):
    rng = np.random.default_rng(depth)
    text = rng.integers(1, 30, 5000)
    held = np.unique(text[rng.integers(0, 4900, 400)[:, None] + np.arange(depth)], axis=0)
    state = Trie.of(held).walk(text)
    known = {tuple(p) for p in held}
    there = [tuple(text[i:i + depth]) for i in range(len(text))]
    assert [s >= 0 for s in state] == [p in known for p in there]
    assert len({(s, p) for s, p in zip(state, there) if s >= 0}) == len(known) == len(set(state[state >= 0]))
