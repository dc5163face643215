"""Phrases whose words stand together far more often than chance would have it.

Frequent phrases are found by length, from pairs on. Those of one length are dealt by their hash to
double-array tries, which tasks build side by side and save to the shared folder. A longer phrase can
only be frequent where a frequent phrase starts and another one starts at the next word. A filter of
fixed size tells nearly all of these places; each of them walks the one trie that may hold its phrase,
so a place costs the same however many tries there are. The counts of all tasks are added up.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.files import read_bytes, write_bytes
from rivulet.llm.rows import dealt, store, text_or_empty
from rivulet.llm.tries import Trie
from rivulet.llm.words import mix
from rivulet.session import run_folder, ship_package

LEAST = 100  # occurrences of a frequent phrase
LONGEST = 5  # words
TOP = 2000  # phrases listed for each language
PHRASES = 1 << 17  # phrases in one trie, on average

_BYTES = np.arange(256)
_ENDS = np.isin(_BYTES, list(b".,;:!?\n\v\f\r"))  # no phrase goes across these
_WORD = ~_ENDS & ~np.isin(_BYTES, list(b" \t"))
_FOLDED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_WINDOW = 1 << 18  # bytes hashed at once
_SLICE = 1 << 22  # bytes of texts handled at once, unless one text is longer
_PLACES = 1 << 20  # words at which phrases are counted at once
_FILTER = 1 << 26  # marks that tell most infrequent phrases from frequent ones

_TOKENS = "lang string, tokens array<bigint>, id bigint, word string, n bigint"


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=2)
def _scales(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def _window(data: np.ndarray, at: int) -> int:
    """The end of the window that starts at ``at``; it cuts no word."""
    end = at + _WINDOW
    while end < len(data):
        gaps = np.flatnonzero(~_WORD[data[end - _WINDOW:end]])
        if len(gaps):
            return end - _WINDOW + int(gaps[-1]) + 1
        end += _WINDOW
    return len(data)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in UTF-8 bytes, and which of them begin a new stretch.

    Bytes are read in windows, so beside the results memory is bounded by a window or the longest word.
    """
    found, at, apart = [], 0, True
    while at < len(data):
        end = _window(data, at)
        part = data[at:end]
        edges = np.flatnonzero(np.diff(_WORD[part], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        marks = np.cumsum(_ENDS[part], dtype=np.int32)
        if len(starts):
            up, down = _scales(max(_WINDOW, len(part)))
            values = np.append(_VALUES[part] * up[:len(part)], np.uint64(0))
            sums = np.add.reduceat(values, edges)[::2]
            new = np.diff(marks[starts], prepend=0) > 0
            new[0] |= apart
            found.append((starts + at, ends + at, mix(sums * down[starts]), new))
            apart = bool(marks[-1] > marks[starts[-1]])
        else:
            apart |= bool(marks[-1])
        at = end
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE, side="right")))
        yield batch.slice(at, end - at)
        at = end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of word ids for each text, and a row for each different word of a batch.

    Ids differ between languages. A 0 stands before every stretch that phrases may not leave.
    """
    for batch in batches:
        words = []
        for part in _slices(batch):
            tokens, found = _read_slice(part)
            yield tokens
            words.append(found)
        if words:
            total = pa.Table.from_batches(words).group_by(["lang", "id", "word"]).aggregate([("n", "sum")]).combine_chunks()
            for found in total.to_batches():
                yield _rows(found.column("lang"), id=found.column("id"), word=found.column("word"), n=found.column("n_sum"))


def _read_slice(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    texts = [t.as_py() for t in batch.column("text").cast(pa.binary())]
    data = _FOLDED[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    langs = batch.column("lang").dictionary_encode()
    keys = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()],
                    dtype=np.uint64)

    starts, ends, hashes, apart = _words(data)
    of = np.searchsorted(starts, begins)  # the first word of each text
    lang = np.repeat(langs.indices.to_numpy(), np.diff(of))
    ids = np.maximum(mix(hashes ^ keys[lang]), np.uint64(1)).view(np.int64)
    place = np.arange(len(ids)) + np.cumsum(apart)
    tokens = np.zeros(len(ids) + np.count_nonzero(apart), dtype=np.int64)
    tokens[place] = ids
    rows = np.append(place - apart, len(tokens))[of].astype(np.int32)
    texts = _rows(batch.column("lang"), tokens=pa.ListArray.from_arrays(pa.array(rows), pa.array(tokens)))

    ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
    sizes = (ends - starts)[first]
    offsets = np.append(0, np.cumsum(sizes))
    spelled = data[np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], sizes)]
    words = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelled)])
    return texts, _rows(langs.dictionary.take(pa.array(lang[first])), id=pa.array(ids), word=words, n=pa.array(counts))


def _rows(lang: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"tokens": pa.list_(pa.int64()), "id": pa.int64(), "word": pa.string(), "n": pa.int64()}
    rest = [columns.get(name, pa.nulls(len(lang), kind)) for name, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([lang, *rest], ["lang", *kinds])


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each row of ``size`` neighbouring words."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        total = mix(total + words[i:i + len(total)].view(np.uint64))
    return total


def _mark(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(_FILTER)).astype(np.int64)


def _part(runs: np.ndarray, parts: int) -> np.ndarray:
    return ((runs >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _marked(marks: np.ndarray, runs: np.ndarray) -> np.ndarray:
    at = _mark(runs)
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _windows(batch: pa.RecordBatch, more: int) -> Iterator[np.ndarray]:
    """The words of a batch in windows, each with the first ``more`` words of the next."""
    words = batch.column("tokens").flatten().to_numpy()
    for start in range(0, len(words), _PLACES):
        yield words[start:start + _PLACES + more]


def _lean(step):
    """``step`` for a worker that gives its free memory back at the end, as it may stay idle for long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
    return run


def _paired(marks: np.ndarray):
    """A function that counts all pairs of neighbouring words that are frequent by themselves."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _windows(batch, 1):
                often = (words != 0) & _marked(marks, _runs(words, 1))
                at = np.flatnonzero(often[1:] & often[:-1])
                _, first, counts = np.unique(_joined(words[at], words[at + 1]), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words[at[first]]), pa.array(words[at[first] + 1]), pa.array(counts)], ["one", "other", "n"])
    return step


def _joined(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(start.astype(np.uint64) * np.uint64(_BASE) + word.view(np.uint64))


def _matrix(phrases: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return pc.list_flatten(phrases).to_numpy().reshape(-1, size)


def _placed(size: int, parts: int):
    """A function that adds each phrase's mark in the filter and the number of its trie."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _runs(_matrix(batch.column("phrase"), size).ravel(), size)[::size]
            yield pa.RecordBatch.from_arrays([batch.column("phrase"), pa.array(_mark(runs)), pa.array(_part(runs, parts))], ["phrase", "mark", "part"])
    return step


def _saved(size: int, folder: str):
    """A function that saves the trie of one part's phrases, and tells where."""
    def build(phrases: pa.Table) -> pa.Table:
        trie, path, data = Trie.of(_matrix(phrases["phrase"], size)), f"{folder}/{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(data, alphabet=trie.alphabet, base=trie.base, owner=trie.owner)
        write_bytes(path, data.getvalue())
        return pa.table({"part": phrases["part"][:1], "path": [path]})
    return build


def _loaded(path: str, size: int) -> Trie:
    with np.load(io.BytesIO(read_bytes(path))) as saved:
        return Trie(saved["alphabet"], saved["base"], saved["owner"], size)


def _extended(paths: dict[int, str], parts: int, marks: np.ndarray, size: int):
    """A function that counts the phrases of one more word than the ``size`` of those in the tries."""
    def places(tries: dict[int, Trie], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where such a phrase may start, and a hash of it."""
        runs = _runs(words, size)
        known = _marked(marks, runs)
        at = np.flatnonzero(known[:-1] & known[1:] & (words[size:] != 0))
        part = _part(runs[at], parts)
        order = np.argsort(part, kind="stable")
        at, cuts = at[order], np.searchsorted(part[order], np.arange(parts + 1))
        state = np.full(len(at), -1, dtype=np.int64)
        for i, trie in tries.items():
            reached = trie.walk(words, at[cuts[i]:cuts[i + 1]])
            state[cuts[i]:cuts[i + 1]] = np.where(reached >= 0, reached * parts + i, -1)
        at, state = at[state >= 0], state[state >= 0]
        return at, _joined(state, words[at + size])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {i: _loaded(path, size) for i, path in paths.items()}
        for batch in batches:
            for words in _windows(batch, size):
                if len(words) <= size:
                    continue
                at, ends = places(tries, words)
                _, first, counts = np.unique(ends, return_index=True, return_counts=True)
                phrases = words[at[first][:, None] + np.arange(size + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * (size + 1)), pa.array(phrases.ravel())),
                     pa.array(counts)], ["phrase", "n"])
    return step


def _placed_rows(phrases: DataFrame, size: int, parts: int) -> DataFrame:
    return phrases.select("phrase").mapInArrow(_placed(size, parts), "phrase array<bigint>, mark bigint, part bigint")


def _filter(placed: DataFrame) -> np.ndarray:
    """The marks of phrases as bits, built in tasks."""
    marks = np.zeros((_FILTER >> 15, 4096), dtype=np.uint8)
    # Spark's bitmaps count from 1, in buckets of 4096 bytes.
    bits = placed.groupBy(F.bitmap_bucket_number(F.col("mark") + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("mark") + 1)).alias("bits"))
    for bucket, found in bits.collect():
        marks[bucket - 1] = np.frombuffer(found, dtype=np.uint8)
    return marks.ravel()


def _longer(tokens: DataFrame, phrases: DataFrame, size: int, least: int) -> DataFrame:
    """Frequent phrases of ``size + 1`` words, given those of ``size`` words."""
    parts = math.ceil(phrases.count() / PHRASES)
    if not parts:
        return phrases
    placed = _placed_rows(phrases, size, parts)
    saved = placed.groupBy("part").applyInArrow(_saved(size, run_folder(phrases.sparkSession, "tries")), "part bigint, path string")
    counted = tokens.mapInArrow(_lean(_extended(dict(map(tuple, saved.collect())), parts, _filter(placed), size)), "phrase array<bigint>, n bigint")
    return store(counted.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stand together most strongly, for each language.

    Words are what spaces and tabs separate, with A-Z in lower case; sentence marks and line ends
    bound phrases. ``a``, ``l`` and ``r`` count a phrase and the two parts of its weakest cut, ``n``
    all words of the language; the score is 1000 a n / (l r), rounded down. Phrases with fewer than
    ``least`` occurrences don't count, nor do those that only occur inside one longer phrase.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); repeated rows count again, other
    columns are ignored, and an empty table gives an empty result. Ties are ordered by ``a`` and
    then by the phrase. Words are told apart by 64-bit hashes.

    Result: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    ship_package(docs.sparkSession)
    read = store(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text")).mapInArrow(_lean(_read), _TOKENS), "tokens")
    tokens, words = read.where("tokens IS NOT NULL").select("tokens"), read.where("id IS NOT NULL")
    names = store(words.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")
    singles = names.select(F.array("id").alias("phrase"), "n")
    # In a large corpus nearly all words are frequent ones, so pairs aren't worth a trie.
    pairs = tokens.mapInArrow(_lean(_paired(_filter(_placed_rows(singles, 1, 1)))), "one bigint, other bigint, n bigint").groupBy("one", "other").agg(F.sum("n").alias("n"))
    pairs = store(pairs.where(F.col("n") >= least).select(F.array("one", "other").alias("phrase"), "n"), "phrases")

    lengths = [singles, pairs]
    for size in range(2, longest):
        lengths.append(_longer(tokens, lengths[-1], size, least))
    shorter, phrases = lengths[0], lengths[1]
    for i in range(2, longest):
        shorter, phrases = shorter.union(lengths[i - 1]), phrases.union(lengths[i])

    parts = dealt(shorter.withColumnRenamed("n", "count"))
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(parts.select(F.col("phrase").alias(side), F.col("count").alias(side[0])).hint("merge"), side).drop(side)

    inner = phrases.select("n", F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    whole = phrases.join(inner.distinct().hint("merge"), ["phrase", "n"], "left_anti").select("phrase")
    spelled = whole.select("phrase", F.posexplode("phrase").alias("at", "id")).join(dealt(names.drop("n")).hint("merge"), "id")
    spelled = spelled.groupBy("phrase").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("phrase", "lang", F.array_join("words.word", " ").alias("spelled"))

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    exact = "decimal(19,0)"
    scored = cuts.join(spelled.hint("merge"), "phrase").join(dealt(totals), "lang").withColumn(
        "score", F.expr(f"(CAST(1000 * a AS {exact}) * CAST(n AS {exact})) div (CAST(l AS {exact}) * CAST(r AS {exact}))"))
    weakest = scored.groupBy("lang", "spelled", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "spelled")
    return weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", F.col("spelled").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
