"""Byte-level BPE encoding of a corpus, long texts in overlapping chunks.

The split pattern reads a text from left to right, so two readings that start at different
places agree from the first boundary they share. A long text is cut into overlapping chunks that
are split and encoded in parallel; where the readings of neighbouring chunks meet, they are
stitched. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.rows import from_files, text_or_empty, with_address
from rivulet.session import ship_package

#: How the public rank files split a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK = 1 << 16  # characters; longer texts are cut
OVERLAP = 1 << 10


class Tokenizer:
    """A rank file's tokenizer, with its tokens' bytes at hand."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.token = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.token[rank] = token

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))

    def reading(self, text: str) -> tuple[np.ndarray, list[list[int]]]:
        """Boundaries of ``text`` near its two ends, with 0 and the end, and the ids between them.

        Only boundaries after a character that isn't white space count: there, the text before
        splits alike whether more follows or not.
        """
        ends = (m.end() for m in self.split.finditer(text))
        near = [e for e in ends if (e <= OVERLAP or e >= len(text) - OVERLAP) and e < len(text) and not text[e - 1].isspace()]
        bounds = [0, *near, len(text)]
        return np.array(bounds), [self.encode(text[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file ``name`` of ``folder`` (default: the folder named by ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def stitch(tokenizer: Tokenizer, chunks: list[dict]) -> list[int]:
    """The ids of a text from the readings of its overlapping chunks, in order.

    Each chunk has ``at`` (its first character), ``bounds`` (from there) and the ``ids`` between
    them. A chunk is read rightly from the first boundary that it shares with the one before;
    its last boundary is only where it was cut. If two readings share none, their text is put
    together from the tokens and read again.
    """
    done: list[int] = []
    bounds, ids = chunks[0]["at"] + np.asarray(chunks[0]["bounds"]), list(chunks[0]["ids"])
    for chunk in chunks[1:]:
        next_bounds, next_ids = chunk["at"] + np.asarray(chunk["bounds"]), list(chunk["ids"])
        shared = np.intersect1d(bounds[1:-1], next_bounds[1:-1])
        if len(shared):
            cut, skip = np.searchsorted(bounds, shared[0]), np.searchsorted(next_bounds, shared[0])
            done += [i for part in ids[:cut] for i in part]
            bounds, ids = next_bounds[skip:], next_ids[skip:]
        else:
            one, other = (tokenizer.decode([i for part in parts for i in part]).decode() for parts in (ids, next_ids))
            start = bounds[0]
            bounds, ids = tokenizer.reading(one[:chunk["at"] - start] + other)
            bounds = start + bounds
    return done + [i for part in ids for i in part]


_FACTS = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("ids", pa.binary())])
_FACT_KINDS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"


def _facts(tokenizer: Tokenizer, ids: list[int], keep: bool) -> dict:
    packed = np.array(ids, dtype="<u4").tobytes()
    return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(packed).hexdigest(),
            "decoded_sha256": hashlib.sha256(tokenizer.decode(ids)).hexdigest(), "ids": packed if keep else None}


def _whole(ranks: bytes, keep: bool):
    """Encodes texts in one go."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        for batch in batches:
            facts = [_facts(tokenizer, tokenizer.encode(t.as_py()), keep) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.select(["_row", "doc_id"]).columns, *pa.RecordBatch.from_pylist(facts, _FACTS).columns],
                                             ["_row", "doc_id", *_FACTS.names])
    return encoded


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The overlapping chunks of each text."""
    for batch in batches:
        for i, value in enumerate(batch.column("text")):
            text = value.as_py()
            starts = range(0, len(text), CHUNK)
            rows = pa.array([i] * len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(rows), batch.column("doc_id").take(rows), pa.array(starts, pa.int64()),
                 pa.array([text[at:at + CHUNK + OVERLAP] for at in starts], pa.string())], ["_row", "doc_id", "at", "text"])


def _read(ranks: bytes):
    """Splits and encodes each chunk."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        for batch in batches:
            readings = [tokenizer.reading(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("_row", "doc_id", "at")),
                 pa.array([bounds for bounds, _ in readings], pa.list_(pa.int64())),
                 pa.array([ids for _, ids in readings], pa.list_(pa.list_(pa.int32())))], ["_row", "doc_id", "at", "bounds", "ids"])
    return read


def _stitched(ranks: bytes, keep: bool):
    """Joins the chunks of one text."""
    def joined(chunks: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(ranks)
        facts = _facts(tokenizer, stitch(tokenizer, chunks.sort_by("at").select(["at", "bounds", "ids"]).to_pylist()), keep)
        row = chunks.select(["_row", "doc_id"]).slice(0, 1).combine_chunks()
        return pa.table([*row.columns, *pa.Table.from_pylist([facts], _FACTS).columns], ["_row", "doc_id", *_FACTS.names])
    return joined


def encode(docs: DataFrame, ranks: bytes, keep_ids: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``), decode it again and report both.

    ``n_tokens`` counts the ids; ``ids_sha256`` is the digest of the ids as little-endian
    unsigned 32-bit integers, ``decoded_sha256`` that of the decoded bytes. With ``keep_ids``, the
    column ``ids`` holds these integers, packed. Null counts as an
    empty text, which has no tokens. Texts of up to ``CHUNK`` characters are encoded where they
    are read; longer ones are spread over the cluster in chunks. An empty table gives an empty
    result. Other columns are ignored.

    Result: ``_row``, ``doc_id`` and these.
    """
    ship_package(docs.sparkSession)
    rows = with_address(from_files(docs).select("doc_id", "text")).withColumn("text", text_or_empty())
    row = f"_row {rows.schema['_row'].dataType.simpleString()}, doc_id bigint"
    long = F.length("text") > CHUNK
    short = rows.where(~long).mapInArrow(_whole(ranks, keep_ids), f"{row}, {_FACT_KINDS}")
    chunks = rows.where(long).mapInArrow(_cut, f"{row}, at bigint, text string")
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = chunks.repartition(spread).mapInArrow(_read(ranks), f"{row}, at bigint, bounds array<bigint>, ids array<array<int>>")
    found = short.unionByName(read.groupBy("_row").applyInArrow(_stitched(ranks, keep_ids), f"{row}, {_FACT_KINDS}"))
    return found if keep_ids else found.drop("ids")
