"""Drawing documents so that their words are spread like those of a target set.

Every run of one to three words falls into one of many buckets. A bucket is worth the more, the more
frequent it is in the target texts against the corpus, and a document is worth the sum of its runs.
Lines repeat a lot in a corpus, so the runs inside a line are found once for each different line;
only runs that go across line ends are found in every document.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import islice
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import dealt, from_files, store, text_or_empty, with_address
from rivulet.session import ship_package

BUCKETS = 10_000
PERCENT = 5  # of the documents with enough words are drawn
WORDS = 20  # enough words
SEED = 42

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _inside(line: bytes) -> array:
    """The CRC-32 of every run of one to three words of a line."""
    words = _WORD.findall(line.lower())
    spaced = [b" " + word for word in words]
    found = array("I", map(crc32, words))
    pairs = array("I", map(crc32, spaced[1:], found))
    return found + pairs + array("I", map(crc32, spaced[2:], pairs))


def _across(text: bytes) -> array:
    """The CRC-32 of every run of two or three words that goes across a line end."""
    found, before = array("I"), []
    for line in text.lower().split(b"\n"):
        first = [word.group() for word in islice(_WORD.finditer(line), 2)]
        if not first:
            continue
        if before:
            joined = [before[-1:] + first[:1]]
            if len(before) == 2:
                joined.append(before + first[:1])
            if len(first) == 2:
                joined.append(before[-1:] + first)
            found.extend(crc32(b" ".join(run)) for run in joined)
        last = [word.group()[::-1] for word in islice(_WORD.finditer(line[::-1]), 2)]
        before = (before + last[::-1])[-2:]
    return found


def _bucketed(runs: Callable[[bytes], array], text: str):
    """A function that puts the buckets of the runs in place of column ``text``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = array("I"), [0]
            for value in batch.column(text).cast(pa.binary()):
                found.extend(runs(value.as_py()))
                ends.append(len(found))
            buckets = np.frombuffer(found, dtype=np.uint32) % BUCKETS if found else np.empty(0)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets.astype(np.int32)))
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, lists], [*rest.schema.names, "buckets"])
    return step


def _with_buckets(rows: DataFrame, runs: Callable[[bytes], array], text: str) -> DataFrame:
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != text]
    return rows.mapInArrow(_bucketed(runs, text), ", ".join([*kinds, "buckets array<int>"]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        lists = batch.column("buckets")
        times = np.repeat(batch.column("times").to_numpy(), np.diff(lists.offsets.to_numpy()))
        total += np.bincount(lists.flatten().to_numpy(), weights=times, minlength=BUCKETS).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "n"])


def _sizes(*runs: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket, all repeats of the lines counted."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for rows in runs:
        for bucket, n in rows.select("times", "buckets").mapInArrow(_counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
            total[bucket] += n
    return total


def _weighed(gains: np.ndarray):
    """A function that puts the number of runs and their worth in place of their buckets."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            before = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            rest = batch.drop_columns(["buckets"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(before[ends]))],
                                             [*rest.schema.names, "runs", "worth"])
    return step


def _worth(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "buckets"]
    return rows.mapInArrow(_weighed(gains), ", ".join([*kinds, "runs bigint, worth bigint"]))


def _lines(texts: DataFrame) -> DataFrame:
    """Every line that isn't empty, with the other columns."""
    rest = [c for c in texts.columns if c != "text"]
    return texts.select(*rest, F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")


def _key() -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64("line").alias("key"), F.xxhash64(F.lit(SEED), "line").alias("other")]


def _segments(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different lines of ``texts`` with how often they occur and their runs, and the runs across lines."""
    lines = _lines(texts.select("text")).groupBy("line").agg(F.count("*").alias("times")).select(*_key(), "times", "line")
    across = _with_buckets(texts.withColumn("times", F.lit(1).cast("long")), _across, "text")
    return store(_with_buckets(lines, _inside, "line"), "lines"), store(across, "across")


def _ranked(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with their ``rank`` by falling score up to ``most``; no task sees more than a range of scores."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    ranges = store(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    starts = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    rank = (F.col("start") + F.col("place")).cast("long")
    return ranges.withColumn("place", place).join(starts, "range").withColumn("rank", F.when(rank <= most, rank))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` with its worth and, if it is drawn, its rank.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; null texts count as empty, other
    columns are ignored. Words are runs of letters a-z, digits and non-ASCII characters, A-Z
    counting as a-z. ``score`` adds noise to the weight that depends on the id alone, so the highest
    scores are a weighted draw without replacement, and the same in every run. ``percent`` of the
    documents with at least ``WORDS`` words are drawn; ties go to the smaller id (null last), then
    by place in the file. Empty tables are allowed.

    Result: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.
    """
    ship_package(docs.sparkSession)
    rows = with_address(from_files(docs).select("doc_id", "text")).select("_row", "doc_id", text_or_empty().alias("text"))
    lines, across = _segments(rows)
    corpus, wanted = _sizes(lines, across), _sizes(*_segments(target.select(text_or_empty().alias("text"))))
    share = (wanted + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (wanted.sum() + float(BUCKETS)))
    gains = np.floor(1000 * np.log(share)).astype(np.int64)

    worth = _worth(lines.drop("times"), gains)
    met = _lines(rows.select("_row", "text")).select("_row", *_key()).join(dealt(worth).hint("merge"), ["key", "other"])
    parts = met.select("_row", F.lit(None).cast("long").alias("doc_id"), "runs", "worth").union(
        _worth(across.drop("times"), gains).select("_row", "doc_id", "runs", "worth"))
    whole = parts.groupBy("_row").agg(F.max("doc_id").alias("doc_id"), F.sum("runs").alias("n_features"), F.sum("worth").alias("weight"))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = store(whole.withColumn("score", F.col("weight") + noise), "scored")

    enough = F.col("n_features") >= 3 * WORDS - 3
    most = percent * scored.where(enough).count() // 100
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    return _ranked(scored.where(enough), most).select(*result).union(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")).select(*result))
