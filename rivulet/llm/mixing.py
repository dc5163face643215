"""Mixing the sources of a corpus to target weights by balanced (cube) sampling.

Every document of a source starts with the same fraction of being taken. Fractions then move to 0 or 1,
at least one with each step, while the expected numbers of words and of documents stay as they were.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import dealt, free_name, from_files, store, text_or_empty, with_address
from rivulet.session import ship_package

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_COPIES = 2
BLOCK = 4096  # documents of a source that are balanced together
LANDING = 8  # documents left when balancing ends


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: ``source``, ``number``, ``docs``, ``source_size``, ``target``.

    Sources in code-point order (null last) take the ``weights`` in turn and share ``share``
    times all words by them. A target stops at ``MOST_COPIES`` times its source's words; what is
    over goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.monotonically_increasing_id()
    sources = store(sources.orderBy(F.col("source").asc_nulls_last()).select(
        "*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("at")), "sources")
    parts = sources.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.join(parts, "part").withColumn("number", F.col("before") + F.col("at")).select(
        "source", "number", "docs", "source_size", weight.alias("weight"))
    sources = store(sources.withColumn("most", F.col("source_size") * float(MOST_COPIES)), "weighted")

    level, before = 0.0, None
    while level != before:  # words for each unit of weight, rising until no further source is full
        before = level
        full = F.col("most") <= F.lit(level) * F.col("weight")
        words, filled, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if open_weight:
            level = max(level, (share * words - (filled or 0.0)) / open_weight)
    return sources.select("source", "number", "docs", "source_size",
                          F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def _direction(size: np.ndarray) -> np.ndarray | None:
    """Raise the first fraction and shift all others so that the expected count and words stay.

    The words alone are kept where one document is so long that the others can hardly make up for both.
    None if not even that can be done.
    """
    first = np.zeros(len(size))
    first[0] = 1
    apart = size - size.mean()
    spread = apart @ apart
    both = first - 1 / len(size) - (apart * (apart[0] / spread) if spread else 0)
    if both[0] > 0.1:
        return both
    words = first - size * (size[0] / max(size @ size, 1))
    return words if words[0] > 1e-9 else None


def balanced(sizes: list[int], draws: list[float], fraction: float) -> list[int]:
    """Pick documents (1 or 0 each), each with probability ``fraction``.

    ``sizes`` must fall. Each step moves the fractions of all open documents up or down along one
    direction, until the first of them reaches 0 or 1; the chances of the two ways keep every document's
    expected fraction. The few documents left open then land as near to the wanted words as they can, and
    where they are too long for that, single settled documents change over.
    """
    size, chance, place = np.array(sizes, float), np.full(len(sizes), float(fraction)), np.arange(len(sizes))
    picks = np.zeros(len(sizes), dtype=int)
    every, wanted = size, fraction * size.sum()
    for draw in draws:
        settled = (chance < 1e-9) | (chance > 1 - 1e-9)
        picks[place[settled]] = chance[settled] > 0.5
        size, chance, place = size[~settled], chance[~settled], place[~settled]
        move = _direction(size) if len(size) > LANDING else None
        if move is None:
            break
        rising, falling = np.maximum(move, 1e-300), np.maximum(-move, 1e-300)
        up = np.minimum((1 - chance) / rising, chance / falling).min()
        down = np.minimum(chance / rising, (1 - chance) / falling).min()
        chance = chance + move * (up if draw * (up + down) < down else -down)
    for at in range(0, len(place), LANDING):
        some = size[at:at + LANDING]
        choices = np.arange(1 << len(some))[:, None] >> np.arange(len(some)) & 1
        missing = wanted - picks @ every - size[at + LANDING:] @ chance[at + LANDING:]
        off = np.abs(choices @ some - missing) + 1e-3 * np.abs(choices.sum(axis=1) - chance[at:at + LANDING].sum())
        picks[place[at:at + LANDING]] = choices[off.argmin()]
    while len(place):
        missing = wanted - picks @ every
        after = np.abs(missing - (1 - 2 * picks) * every)
        if after.min() >= abs(missing) - 0.5:
            break
        picks[after.argmin()] ^= 1
    return picks.tolist()


def _taken(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable")
    ratio = float(block["ratio"].iloc[0])
    whole = math.floor(ratio)
    picks = balanced(block["size"].tolist(), block["draw"].tolist(), ratio - whole)
    return block[["file", "index"]].assign(copies=[whole + p for p in picks])


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A document's size is its number of words between white space, null texts having none. It is
    taken whole, up to ``MOST_COPIES`` times. The choice depends on ids and sizes alone, so
    reruns agree. Large sources are balanced in blocks of about ``BLOCK`` documents. An empty
    table gives an empty result. Other columns are ignored.

    Result: ``_row``, ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.
    """
    ship_package(docs.sparkSession)
    sizes = store(with_address(from_files(docs).select("doc_id", "text", "source")).select(
        "_row", "doc_id", "source", F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")), "sizes")
    targets = store(source_targets(sizes, weights, share), "targets")
    spread = F.xxhash64("doc_id", "size")
    facts = store(sizes.join(dealt(targets).hint("merge"), sizes["source"].eqNullSafe(targets["source"])).select(
        "_row", "doc_id", "size", "source_size", "target", "number",
        F.pmod(F.shiftright(spread, 8), F.ceil(F.col("docs") / BLOCK)).alias("block"),
        (F.pmod(F.xxhash64(spread), F.lit(1 << 52)) / float(1 << 52)).alias("draw"),
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES))))
        .otherwise(0.0).alias("ratio")), "shares")
    drawn = facts.select("_row.file", "_row.index", "doc_id", "size", "number", "block", "draw", "ratio")
    copies = drawn.groupBy("number", "block").applyInPandas(_taken, "file bigint, index bigint, copies bigint")
    copies = copies.select(F.struct("file", "index").alias("_row"), "copies")
    return facts.join(copies.hint("merge"), "_row").select(
        "_row", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` takes it, with the same columns."""
    docs = from_files(docs)
    row, times = free_name(docs, "_row"), free_name(docs, "_copies")
    taken = mix(docs, weights, share).where("copies > 0").select(F.col("_row").alias(row), F.col("copies").alias(times))
    every = with_address(docs, row).join(taken.hint("shuffle_hash"), row)
    return every.withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)
