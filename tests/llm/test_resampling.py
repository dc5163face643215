import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import resampling

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(rows, target, percent=resampling.PERCENT):
    """The result for (doc_id, text) rows and target texts, run by run."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)], len(words)

    read = [runs(text) for _, text in rows]
    corpus, wanted = Counter(b for found, _ in read for b in found), Counter(b for text in target for b in runs(text)[0])
    s_all, t_all = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    result, enough = [], []
    for (doc_id, _), (found, words) in zip(rows, read, strict=True):
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        result.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))), None])
        if words >= 20:
            enough.append(result[-1])
    enough.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(enough[:percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, result), key=repr)


def found(docs, target, **options):
    return sorted((tuple(r) for r in resampling.resample(docs, target, **options).collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_table_equals_counting_run_by_run(spark, data_root, folder):
    docs, target = (spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert found(docs, target) == want


def test_odd_rows_and_line_ends(spark):
    # Made-up texts whose lines hold no, one or two words, so that runs go across several lines.
    broken = ["a\nb\nc d\n\n \ne", "\n\na b\nc", "a b c\nd e f\r\ng", "\n", "a\n\n!?\nb"] * 3 + ["One two\nthree " * 12]
    rows = odd_docs() + [(100 + i, text, "en", "a", 0) for i, text in enumerate(broken)]
    target = ["a b c d e f", None, "", "one two three one\ntwo"]
    texts = spark.createDataFrame([(t, 1) for t in target], "text string, times int")
    assert found(docs_frame(spark, rows), texts, percent=60) == brute([r[:2] for r in rows], target, 60)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    assert found(docs_frame(spark, []), none) == []
    assert found(docs_frame(spark), none) == brute([r[:2] for r in odd_docs()], [])
