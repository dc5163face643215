"""Near-duplicate vectors by randomised-rotation binary codes.

Vectors that point to the same corner of two random rotations share a bucket, once for each of
several pairs of rotations. Within a bucket, one bit for each rotated component and a stored
correction factor give an unbiased estimate of every inner product with a known spread. Pairs
whose estimate could reach the threshold are computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.rows import dealt, from_files, store, with_address
from rivulet.session import ship_package

COSINE = 0.93
MISSED = 0.03  # share of pairs at the threshold that may miss each other in all bands
SPREADS = 4.0  # standard deviations that an estimate may be off
BLOCK = 1024  # vectors of a large bucket compared at once with as many others
TOGETHER = 512  # vectors of small buckets handled at once


@lru_cache(maxsize=8)
def rotations(size: int, count: int) -> np.ndarray:
    """``count`` fixed random rotations of vectors with ``size`` components."""
    drawn = np.random.default_rng(size).standard_normal((count, size, size))
    return np.linalg.qr(drawn)[0]


@lru_cache(maxsize=8)
def band_count(size: int) -> int:
    """How many pairs of rotations vectors with ``size`` components need to keep to ``MISSED``.

    Rotated vectors look like normal draws, so drawn pairs tell how often two at the threshold share a corner.
    """
    rng = np.random.default_rng(size)
    met = 0
    for _ in range(20):
        one, other = rng.standard_normal((2, 1000, size))
        other = COSINE * one + np.sqrt(1 - COSINE**2) * other
        axis = np.abs(one).argmax(axis=1)
        at = np.arange(len(one)), axis
        met += ((np.abs(other).argmax(axis=1) == axis) & (one[at] * other[at] > 0)).sum()
    both = (met / 20_000) ** 2
    return 1 if both >= 1 else int(np.ceil(np.log(MISSED) / np.log1p(-both)))


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """``vector`` at length 1 in double precision; none if it is null, zero or not all finite."""
    if vector is None:
        return None
    values = np.array(vector, dtype=np.float64)
    top = np.abs(values).max(initial=0.0)
    if not np.isfinite(top) or top == 0:
        return None
    values = values / top
    return values / np.sqrt(values @ values)


def band_keys(units: np.ndarray) -> np.ndarray:
    """One number per row and band: the corners that two rotations of the vector point to."""
    size = units.shape[1]
    keys = []
    for turn in rotations(size, 2 * band_count(size) + 1)[:-1]:
        turned = units @ turn
        axis = np.abs(turned).argmax(axis=1)
        keys.append(2 * axis + (turned[np.arange(len(units)), axis] > 0))
    corners = np.stack(keys, axis=1)
    return corners[:, ::2] * (2 * size) + corners[:, 1::2]


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary codes of unit vectors (1 or -1 over the root of the size), their correction factors
    (the code's inner product with its own vector), and the rotated vectors."""
    size = units.shape[1]
    turned = units @ rotations(size, 2 * band_count(size) + 1)[-1]
    signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(size)
    return signs, np.einsum("ij,ij->i", signs, turned), turned


def close_pairs(one: np.ndarray, other: np.ndarray, met: np.ndarray | bool = True,
                least: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``one`` and ``other`` (unit vectors) of the pairs in ``met`` with a cosine of ``least`` or more."""
    signs, factor, _ = codes(one)
    _, _, turned = codes(other)
    estimate = (signs @ turned.T) / factor[:, None]
    # The error comes from the part of the other vector that is at right angles to this one.
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(one.shape[1] - 1, 1)) / factor * np.sqrt(1 - least**2)
    i, j = np.nonzero((estimate >= least - SPREADS * spread[:, None] - 1e-9) & met)
    exact = np.concatenate([np.einsum("ij,ij->i", one[i[at:at + BLOCK * 64]], other[j[at:at + BLOCK * 64]])
                            for at in range(0, len(i), BLOCK * 64)] or [np.empty(0)])
    return i[exact >= least], j[exact >= least]


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, values, bands, sizes = [], [], [None] * len(batch), {}
        for vector, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist(), strict=True):
            found = None if label is None or vector is None or None in vector else unit(vector)
            if found is not None:
                sizes.setdefault(len(found), []).append(len(values))
            digests.append(None if found is None else hashlib.blake2b(found.tobytes(), digest_size=16, key=str(label).encode()).digest())
            values.append(found)
        for places in sizes.values():  # vectors of one length are rotated together
            for place, keys in zip(places, band_keys(np.stack([values[i] for i in places])), strict=True):
                bands[place] = keys
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), batch.column("vec_id"), batch.column("label").cast(pa.int64()), pa.array(digests, pa.binary()),
             pa.array(values, pa.list_(pa.float64())), pa.array(bands, pa.list_(pa.int64()))],
            ["_row", "vec_id", "label", "digest", "unit", "bands"])


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within small buckets, within a block of a large one, or between two blocks of it.

    A pair that also meets in an earlier band is left to that band. Gives each vector's links and
    the smallest vector that links within these rows lead to.
    """
    units, bands = np.stack(rows["unit"].to_list()), np.stack(rows["bands"].to_list())
    node, copies, own, bucket = (rows[c].to_numpy() for c in ("node", "copies", "own", "bucket"))
    low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
    one, other = np.flatnonzero(own == low), np.flatnonzero(own == high)
    i, j = close_pairs(units[one], units[other], bucket[one][:, None] == bucket[other])
    i, j = one[i], other[j]
    new = (bands[i] == bands[j]).argmax(axis=1) == rows["band"].to_numpy()[i]
    if low == high:
        new &= i < j
    i, j = i[new], j[new]
    links = np.zeros(len(rows), dtype=np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    reached = node.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
        np.minimum.at(reached, j, before[i])
        if (reached == before).all():
            break
    return pd.DataFrame({"node": node, "links": links, "reached": reached})[links > 0]


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``) with its links.

    Vectors with equal labels and a cosine of ``COSINE`` or more are linked. ``n_links`` counts a
    vector's links, ``component_id`` is the smallest ``vec_id`` that links lead to, and the
    vector with that id is ``kept``. A null label and a vector that is null, zero or has null or
    non-finite components link with nothing. Vectors with the same direction are compared once
    and counted by their copies. An empty table gives an empty result. Other columns are ignored.

    Result: ``vec_id``, ``n_links``, ``component_id``, ``kept``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = with_address(from_files(vectors).select("vec_id", "embedding", "label"))
    row = rows.schema["_row"].dataType.simpleString()
    kinds = f"_row {row}, vec_id bigint, label bigint, digest binary, unit array<double>, bands array<bigint>"
    rows = store(rows.mapInArrow(_prepared, kinds), "vectors")
    groups = rows.where("digest is not null").groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.min(F.struct("label", "unit", "bands")).alias("v"))
    groups = store(groups.select("digest", "copies", "first_id", "v.*", F.monotonically_increasing_id().alias("node")), "directions")

    placed = groups.select("node", "copies", "unit", "bands", "label", F.posexplode("bands").alias("band", "corner"))
    placed = placed.withColumn("bucket", F.xxhash64("label", F.size("unit"), "band", "corner"))
    buckets = store(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    blocks = F.ceil(F.col("n") / BLOCK)
    calls = 1 + (buckets.where(blocks == 1).agg(F.sum("n")).first()[0] or 0) // TOGETHER
    met = placed.join(buckets.hint("merge"), "bucket").select(
        "bucket", "band", "node", "copies", "unit", "bands", F.size("unit").alias("size"),
        F.when(blocks == 1, F.pmod("bucket", F.lit(calls))).otherwise(F.col("bucket")).alias("call"),
        F.pmod(F.xxhash64("node"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("partner"))
    met = met.withColumn("low", F.least("own", "partner")).withColumn("high", F.greatest("own", "partner"))
    linked = store(met.groupBy("call", "size", "low", "high").applyInPandas(_linked, "node bigint, links bigint, reached bigint"), "links")

    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(linked.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    facts = groups.select("node", "digest", "copies", "first_id").join(counts, "node", "left").join(joined, "node", "left")
    facts = store(facts.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first_id",
                               F.coalesce("component", "node").alias("component")), "placed")
    first = facts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = store(facts.join(dealt(first).hint("merge"), "component").select("digest", "n_links", "component_id"), "linked")
    alone = F.col("n_links").isNull()
    found = rows.select("vec_id", "digest").join(facts.hint("merge"), "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
