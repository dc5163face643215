import hashlib
import os

import numpy as np
import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import bpe


def facts(tokenizer, text):
    ids = tokenizer.encoding.encode_ordinary(text or "")
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_odd_rows(spark, ranks):
    tokenizer = bpe.Tokenizer(ranks)
    found = sorted(((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.encode(docs_frame(spark), ranks).collect()), key=repr)
    assert found == sorted(((r[0], *facts(tokenizer, r[1])) for r in odd_docs()), key=repr)
    assert bpe.encode(docs_frame(spark, []), ranks).count() == 0


def test_table_in_small_chunks(spark, data_root, ranks):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    tokenizer = bpe.Tokenizer(ranks)
    want = sorted(((r.doc_id, *facts(tokenizer, r.text)) for r in docs.collect()), key=repr)
    assert sorted((tuple(r)[1:] for r in bpe.encode(docs, ranks).collect()), key=repr) == want


@pytest.mark.parametrize("text", ["a" * 3000, " " * 3000, "word " * 900, "one  two\n\n\n three's 12345 !!! " * 90, "日本語🙂 é\t\r\n" * 300, "\n\n" * 900 + "x"])
def test_stitched_chunks_equal_one_reading(ranks, monkeypatch, text):
    monkeypatch.setattr(bpe, "OVERLAP", 40)
    tokenizer = bpe.Tokenizer(ranks)
    chunks = []
    for at in range(0, len(text), 200):
        bounds, ids = tokenizer.reading(text[at:at + 240])
        chunks.append({"at": at, "bounds": bounds, "ids": ids})
    assert bpe.stitch(tokenizer, chunks) == tokenizer.encoding.encode_ordinary(text)
