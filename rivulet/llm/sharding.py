"""Dealing a corpus into shards of nearly equal bytes, copies of a text together.

Karmarkar-Karp differencing: a partial partition holds the bytes it would add to each shard.
The two with the largest spread are joined again and again, the fullest part of one with the
emptiest of the other. The largest texts are dealt first; the rest is joined in blocks, each
together with its share of what the largest left uneven.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import dealt, from_files, store, text_or_empty, with_address
from rivulet.session import ship_package

SHARDS = 24
ROW_BYTES = 8  # added to the text's bytes for every document
BLOCK = 4096  # texts joined in one task
LARGE = 500  # a text of over 1/500 of an even shard is dealt with the largest
RUN = 1 << 16  # documents numbered together


def difference(parts: np.ndarray) -> np.ndarray:
    """The shard of every part of every partial partition.

    ``parts[i, p]`` are the bytes of part ``p`` of partition ``i``. The parts of one partition
    always get different shards.
    """
    count, shards = parts.shape
    sums = np.zeros((max(1, 2 * count - 1), shards), dtype=np.int64)
    sums[:count] = parts
    heap = [(-int(s), i) for i, s in enumerate(np.ptp(parts, axis=1))]
    heapq.heapify(heap)
    joined = []
    for new in range(count, 2 * count - 1):
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        falling, rising = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        sums[new] = sums[a][falling] + sums[b][rising]
        joined.append((new, a, falling, b, rising))
        heapq.heappush(heap, (-int(sums[new].max() - sums[new].min()), new))
    place = np.tile(np.arange(shards, dtype=np.int32), (len(sums), 1))
    for new, a, falling, b, rising in reversed(joined):
        place[a, falling] = place[new]
        place[b, rising] = place[new]
    return place[:count]


def _dealt_around(laid: list[int], rest: int):
    """Deals a block of texts, with ``laid`` already in the shards and ``rest`` bytes in all blocks."""
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        share = int(rows["bytes"].sum()) / max(rest, 1)
        parts = np.zeros((len(rows) + 1, len(laid)), dtype=np.int64)
        parts[0] = [round(share * size) for size in laid]
        parts[1:, 0] = rows["bytes"]
        place = difference(parts)
        shard_of = np.argsort(place[0])  # where the part laid in each shard went
        return pd.DataFrame({"node": rows["node"], "shard": shard_of[place[1:, 0]]})
    return block


def _partition(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of each group: ``node``, ``shard`` from ``node``, ``bytes``.

    At most ``LARGE * shards`` groups are large, so one task can deal them.
    """
    kinds = "node bigint, shard int"
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * LARGE * shards > total
    first = store(groups.where(large).withColumn("task", F.lit(0)).groupBy("task").applyInPandas(_dealt_around([0] * shards, 0), kinds), "large")
    sums = dict(groups.join(first, "node").groupBy("shard").agg(F.sum("bytes")).collect())
    laid = [sums.get(i, 0) for i in range(shards)]
    small = groups.where(~large)
    block = F.pmod(F.xxhash64("node"), F.lit(max(1, math.ceil(small.count() / BLOCK))))
    return first.union(small.withColumn("block", block).groupBy("block").applyInPandas(_dealt_around(laid, total - sum(laid)), kinds))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each row of ``docs`` (``doc_id``, ``text``) and its place there.

    ``size`` is the text's UTF-8 bytes (null: none) plus ``ROW_BYTES``. Equal texts go to one
    shard; a text whose copies outweigh an even share fills a shard of its own. ``slot`` numbers
    the rows of a shard from 0 without gaps. An empty table gives an empty result. Other columns
    are ignored.

    Result: ``_row``, ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.
    """
    ship_package(docs.sparkSession)
    text = text_or_empty()
    rows = store(with_address(from_files(docs).select("doc_id", "text")).select(
        "_row", "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("node")), "texts")
    groups = store(rows.groupBy("node").agg(F.sum("size").alias("bytes")), "groups")
    placed = dealt(_partition(groups, shards))
    runs = max(1, math.ceil(rows.count() / RUN / shards))
    rows = store(rows.join(placed.hint("merge"), "node").select(
        "_row", "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("_row"), F.lit(runs)).alias("run")), "sharded")
    counts = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = counts.select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "_row")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).select(
        "_row", "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))
