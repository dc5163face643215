"""Near-duplicate documents by ordered min-hash sketches and banded alignment.

Every text is a sequence of five-word shingles, made distinct by their occurrence number. One
sketch value takes the two shingles with the smallest hashes and keeps them in text order, so
two texts agree on it the more often the smaller the edits between them are. Texts that share
sketch values are candidates; an alignment of their shingles decides.

In a group of texts that share much but are not all linked, a comparison with one leader settles
little. Such texts are joined once more on their rarest shingles, which linked texts must share:
first with the most central text that has such a shingle, then with all others still apart from them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.rows import dealt, from_files, keep_rows, store, with_address
from rivulet.llm.words import labelled, mix, shingles, spaced, word_hashes
from rivulet.session import cut_lineage, ship_package

SIMILARITY = 0.8
SKETCHES = 16
#: Candidates agree on at least this many sketch values. Texts at the least similarity agree on
#: each with probability 0.64, so fewer than 4 of 16 with probability 0.0001.
AGREEING = 4
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK = 1 << 15  # shingles hashed at once
_SLOTS = 1 << 20  # counters of shingles; the counts only order shingles, so sharing one is harmless
#: Texts of m and n shingles are linked if they share at least this part of m + n.
_SHARED = SIMILARITY / (1 + SIMILARITY)


def sketch(grams: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values for distinct shingles in text order; none for a text without words."""
    if not len(grams):
        return np.empty(0, dtype=np.int64)
    rows = np.arange(SKETCHES)
    least, at = np.empty((SKETCHES, 0), dtype=np.uint64), np.empty((SKETCHES, 0), dtype=np.int64)
    for start in range(0, len(grams), _CHUNK):
        hashed = _SEEDS[:, None] * grams[start:start + _CHUNK]
        hashed ^= hashed >> np.uint64(32)
        for _ in range(min(2, hashed.shape[1])):
            place = hashed.argmin(axis=1)
            least = np.column_stack((least, hashed[rows, place]))
            at = np.column_stack((at, start + place))
            hashed[rows, place] = np.uint64(2**64 - 1)
        order = np.argsort(least, axis=1)[:, :2]
        least, at = np.take_along_axis(least, order, 1), np.take_along_axis(at, order, 1)
    first, last = grams[at.min(axis=1)], grams[at.max(axis=1)]
    return mix(first * np.uint64(3) + mix(last + _SEEDS)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of distinct shingles that two texts have in common in the same order.

    Shared shingles are aligned within a band around the diagonal: at similarity ``least`` no
    aligned pair can be further off it than the shingles left unaligned. The longest run of
    pairs rising in both texts is counted. Below ``least`` the value may be too small, never
    too large.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    order = np.argsort(b)
    found = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[found]
    band = total * (1 - least) / (1 + least)
    at = np.arange(len(a))
    pairs = places[(b[places] == a) & (np.abs(places - at) <= band)]
    if len(pairs) < 2 or (np.diff(pairs) > 0).all():
        common = len(pairs)
    else:
        tails: list[int] = []
        for place in pairs.tolist():
            spot = bisect_left(tails, place)
            tails[spot:spot + 1] = [place]
        common = len(tails)
    return common / (total - common)


def _grams(text: bytes | None) -> np.ndarray:
    return labelled(shingles(word_hashes(spaced(text))))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sketches = [], []
        for value in batch.column("text").cast(pa.binary()):
            text = value.as_py() or b""
            words = word_hashes(spaced(text))
            digests.append(hashlib.blake2b(words.tobytes() if len(words) else b"-" + text, digest_size=16).digest())
            sketches.append(sketch(labelled(shingles(words))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), batch.column("doc_id"), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64()))], ["_row", "doc_id", "digest", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (batch.column(c).cast(pa.binary()) for c in ("text_a", "text_b"))
        last, grams = None, None
        linked = []
        for x, y in zip(one, other, strict=True):
            text = x.as_py()
            if text != last:
                last, grams = text, _grams(text)
            linked.append(similarity(grams, _grams(y.as_py())) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SLOTS, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            np.add.at(counts, _slots(_grams(text.as_py())), 1)
    slots = np.flatnonzero(counts)
    for start in range(0, len(slots), _CHUNK):
        part = slots[start:start + _CHUNK]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["slot", "n"])


def rarest(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The rarest of a text's distinct shingles, rarest first, and how many of them count for it as
    the shorter text of a pair.

    Of two linked texts, the first shingle in this order that both have is among these of the
    longer text, and among the first so many of the shorter one.
    """
    size = len(grams)
    ordered = grams[np.lexsort((grams, counts[_slots(grams)]))]
    longer, shorter = (size - int(np.ceil(part * size - 1e-6)) + 1 for part in (SIMILARITY, 2 * _SHARED))
    return ordered[:longer], shorter


def _rarest(counts: np.ndarray):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, text in zip(*(batch.column(c) for c in ("node", "component", "text")), strict=True):
                grams = _grams(text.cast(pa.binary()).as_py())
                if not len(grams):
                    continue
                own = float((1 / counts[_slots(grams)]).mean())  # small for a text that others are made from
                found, shorter = rarest(grams, counts)
                place = np.flatnonzero(counts[_slots(found)] > 1)  # others have no second holder
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[place].view(np.int64)), pa.array(np.full(len(place), node.as_py())),
                     pa.array(np.full(len(place), component.as_py())), pa.array(np.full(len(place), len(grams))),
                     pa.array(place), pa.array(place < shorter), pa.array(np.full(len(place), own))],
                    ["gram", "node", "component", "size", "place", "shorter", "own"])
    return step


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that may be near-duplicates.

    Texts that share a sketch value, or two neighbouring ones, form a group. Each member is
    paired with the group's leader, not with every member. Leaders differ between groups (the
    first node, or the first by one of four random orders), so that in a wide group each text
    meets several others, and neighbouring values together keep texts that only share a common
    passage out of each other's groups.
    """
    value = F.col("sketch")
    members = texts.where(F.size(value) > 0).select("node", F.explode(F.flatten(F.array(
        F.transform(value, lambda v, i: F.struct(F.xxhash64(i, v).alias("key"), F.lit(-1).alias("order"))),
        F.transform(value, lambda v, i: F.struct(
            F.xxhash64(i, v, F.element_at(value, (i + 1) % SKETCHES + 1)).alias("key"), (i % 4).alias("order"))),
    ))).alias("g")).select("node", "g.key", "g.order")
    rank = F.when(F.col("order") < 0, F.lit(0)).otherwise(F.xxhash64("node", "order"))
    leaders = (members.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(rank.alias("rank"), "node")).alias("first"))
               .where("n > 1").select("key", F.col("first.node").alias("leader")))
    pairs = members.join(dealt(leaders).hint("merge"), "key").where("node <> leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    sides = texts.select("node", "sketch", F.size("sketch").alias("length"))
    known = pairs.join(sides.select(F.col("node").alias("a"), F.col("sketch").alias("x")).hint("merge"), "a")
    known = known.join(sides.select(F.col("node").alias("b"), F.col("sketch").alias("y")).hint("merge"), "b")
    agreeing = F.size(F.filter(F.zip_with("x", "y", lambda p, q: p == q), lambda same: same))
    return known.where(agreeing >= AGREEING).select("a", "b")


def _bodies(rows: DataFrame, wanted: DataFrame, job: str) -> DataFrame:
    """The texts at the places ``_row`` of ``wanted``, with its other columns."""
    return store(rows.select("_row", "text").join(wanted.hint("shuffle_hash"), "_row").drop("_row"), job)


def _links(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    met = pairs.select("a", "b").join(bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
    met = met.join(bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
    return met.mapInArrow(_similar, "a bigint, b bigint")


def _unsettled(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that may have a link which no leader showed: ``node``, ``component``, ``_row``.

    Two such texts are in different components and agree on ``AGREEING`` sketch values, each with a
    third text as the leader.
    """
    placed = texts.join(groups.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.col("rank._row").alias("_row"), "sketch")
    members = placed.select("node", "component", F.explode(F.transform("sketch", lambda v, i: F.xxhash64(i, v))).alias("key"))
    mixed = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = dealt(mixed.where("n > 2 AND low <> high").select("key"))
    nodes = members.join(mixed.hint("merge"), "key").groupBy("node").count().where(F.col("count") >= AGREEING)
    return placed.drop("sketch").join(nodes.select("node").hint("merge"), "node")


def _sharing(rarest_grams: DataFrame) -> DataFrame:
    """Pairs of different components that share a rare shingle and are long enough after it to be linked."""
    one = rarest_grams.where("shorter").select("gram", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "size", "place")])
    other = rarest_grams.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "place")])
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    met = one.join(other.hint("merge"), "gram").where(
        (F.col("component_a") != F.col("component_b")) & (F.col("size_a") <= F.col("size_b"))
        & (left >= _SHARED * (F.col("size_a") + F.col("size_b")) - 1e-6))
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _central(rarest_grams: DataFrame) -> DataFrame:
    """Texts that share a rare shingle, each paired with the one that has least of its own.

    Many near copies of one text differ from each other, but not from that text.
    """
    first = dealt(rarest_grams.groupBy("gram").agg(F.min(F.struct("own", "node", "component", "size")).alias("first")))
    met = rarest_grams.join(first.hint("merge"), "gram").where(
        (F.col("component") != F.col("first.component"))
        & (F.least("size", "first.size") >= SIMILARITY * F.greatest("size", "first.size")))
    return met.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with the components that ``links`` connect made one."""
    links = cut_lineage(links)
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _settled(rows: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` joined by the links that no leader showed."""
    unsettled = store(_unsettled(texts, groups), "unsettled")
    if unsettled.isEmpty():
        return groups
    bodies = _bodies(rows, unsettled, "unsettled_bodies")
    found = bodies.mapInArrow(_counted, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    grams = store(bodies.mapInArrow(
        _rarest(counts), "gram bigint, node bigint, component bigint, size bigint, place bigint, shorter boolean, own double"), "rarest")
    groups = _joined(groups, _links(store(_central(grams), "central"), bodies))
    now = grams.drop("component").join(groups.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    return _joined(groups, _links(store(_sharing(now), "sharing"), bodies))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its group of near-duplicates and whether it stays.

    Two texts are linked if they have at least ``SIMILARITY`` of their five-word shingles in
    common, in order; texts with the same words are always together. A group holds all texts
    that links connect. Its row with the smallest ``doc_id`` stays (null ids last, repeated ids
    by place in the file). Texts without words, empty and null ones too, are only grouped with
    equal texts. An empty table gives an empty result. Other columns are ignored.

    Result: ``_row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = from_files(docs)
    rows = with_address(docs.select("doc_id", "text"))
    row_type = rows.schema["_row"].dataType.simpleString()
    rows = rows.select("_row", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = store(rows.mapInArrow(
        _sketched, f"_row {row_type}, doc_id bigint, digest binary, sketch array<bigint>"), "sketches")
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    texts = sketched.groupBy("digest").agg(
        F.min(F.struct(*[ranked.alias("rank"), "sketch"])).alias("first"), F.count("*").alias("copies"))
    texts = store(texts.select("digest", "copies", F.col("first.rank").alias("rank"), F.col("first.sketch").alias("sketch"),
                               F.monotonically_increasing_id().alias("node")), "texts")

    pairs = store(_candidates(texts), "candidates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = texts.select("node", F.col("rank._row").alias("_row")).join(needed, "node")
    groups = _settled(rows, texts, components(_links(pairs, _bodies(rows, wanted, "bodies"))))

    placed = texts.join(groups.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = store(placed.select("digest", "copies", "rank", "component"), "placed")
    whole = placed.groupBy("component").agg(F.min("rank").alias("first"), F.sum("copies").alias("group_size"))
    decided = store(placed.select("digest", "component").join(dealt(whole).hint("merge"), "component")
                    .select("digest", "first", "group_size"), "decided")
    return sketched.select("_row", "doc_id", "digest").join(decided.hint("merge"), "digest").select(
        "_row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("first._row")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, and the same columns."""
    docs = from_files(docs)
    return keep_rows(docs, near_duplicates(docs).where("kept"))
