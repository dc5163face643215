"""Exact k-nearest neighbours of vectors of any length, with distances to pivots to skip most of them.

Training vectors are ordered by their nearest pivot and the distance to it, and packed into blocks of
similar ones, and neighbouring pieces into blocks. From its own distances to the pivots, a query knows how
near a piece's vectors can be at best. It first reads the most promising blocks, and then only those that
can still hold something nearer than what it has found. A query is sent to a block once, however many of
its pieces it needs, so blocks are as large as a task can well hold. Distances are computed between whole
matrices, and each block is copied to several tasks that share its queries.

Equal training vectors are equally far from everything, so only those with the smallest ids are kept,
and equal queries share one search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import cut_lineage, ship_package

PIVOTS = 256  # sampled from the training vectors
PIECE_BYTES = 1 << 20  # of vectors packed together
PIECES = 1 << 16  # about so many at most; in larger tables they hold more
BLOCK_BYTES = 1 << 26  # of vectors that a task holds at once
TASKS = 64  # that compare vectors, at least
PACK = 1 << 10  # queries sent together
_CELLS = 1 << 22  # distances held at once
_SLACK = 1e-9  # relative error allowed for in bounds

_FOUND = "array<struct<distance: double, id: bigint, label: int>>"


def usable(vector: Column) -> Column:
    """The vector in double precision; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, vector.cast("array<double>"))


def _place(vector: Column) -> Column:
    """A value that equal vectors share."""
    return F.struct(F.size(vector).alias("size"), F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def _matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between the rows of two matrices, good to about eight digits."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _pivots_of(pivots: dict[int, np.ndarray], size: int) -> np.ndarray:
    return pivots.get(size, np.zeros((1, size)))


def _celled(pivots: dict[int, np.ndarray]):
    """Adds the nearest pivot and the distance to it."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = np.zeros(len(batch), dtype=np.int32), np.zeros(len(batch))
            for rows, points in _matrices(batch.column("vector")):
                found = _distances(points, _pivots_of(pivots, points.shape[1]))
                cell[rows] = found.argmin(axis=1)
                far[rows] = found.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], [*batch.schema.names, "cell", "far"])
    return step


def _packed(least: int):
    """Neighbouring rows of one cell as one row."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector")
            sizes, cells = np.diff(vectors.offsets.to_numpy()), batch.column("cell").to_numpy()
            starts = np.flatnonzero((np.diff(sizes, prepend=-1) != 0) | (np.diff(cells, prepend=-1) != 0))
            for start, end in zip(starts, np.append(starts[1:], len(batch)), strict=True):
                rows = max(least, min(PIECE_BYTES, BLOCK_BYTES) // (8 * max(int(sizes[start]), 1)), 1)
                for at in range(start, end, rows):
                    part = batch.slice(at, min(rows, end - at))
                    far = part.column("far").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([sizes[start]], pa.int32()), pa.array([cells[start]], pa.int32()), pa.array([far.min()]), pa.array([far.max()]),
                         pa.array([len(part)], pa.int32()), pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                         pa.array([part.column("label").to_pylist()], pa.list_(pa.int32())),
                         pa.ListArray.from_arrays(pa.array([0, len(part) * sizes[start]], pa.int32()), part.column("vector").flatten())],
                        ["size", "cell", "low", "high", "n", "ids", "labels", "points"])
    return step


@dataclass
class Map:
    """Where the training vectors are: the pivots, and what is known of each piece, in the order of their blocks."""

    pivots: dict[int, np.ndarray]
    blocks: dict[int, dict[str, np.ndarray]]  # by vector length

    def needed(self, points: np.ndarray, wanted: int, reach: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks with the queries that must read them.

        Without ``reach``, these are the nearest blocks that hold ``wanted`` vectors together; with
        it, all others that may hold a vector within that distance.
        """
        known = self.blocks.get(points.shape[1])
        if known is None:
            return
        pivots = _pivots_of(self.pivots, points.shape[1])
        between = _distances(pivots, pivots)
        step = max(1, _CELLS // len(known["n"]))
        for start in range(0, len(points), step):
            far = _distances(points[start:start + step], pivots)
            own = far.argmin(axis=1)
            to = far[:, known["cell"]]
            apart = between[own][:, known["cell"]]
            with np.errstate(all="ignore"):  # vectors of a piece are nearer to its pivot than to the query's
                nearest = np.where(apart > 0, (to * to - far.min(axis=1)[:, None] ** 2) / (2 * apart), 0)
            nearest = np.fmax(np.fmax(nearest, 0), np.fmax(to - known["high"], known["low"] - to))
            order = np.argsort(nearest, axis=1, kind="stable")
            counts = known["n"][order]
            first = np.zeros(nearest.shape, dtype=bool)
            np.put_along_axis(first, order, np.cumsum(counts, axis=1) - counts < wanted, axis=1)
            blocks, starts = np.unique(known["block"], return_index=True)
            read = np.logical_or.reduceat(first, starts, axis=1)
            if reach is not None:
                slack = _SLACK * (1 + to + known["high"])
                read = ~read & np.logical_or.reduceat(~(nearest - slack > reach[start:start + step, None]), starts, axis=1)
            for block in np.flatnonzero(read.any(axis=0)):
                yield int(blocks[block]), np.flatnonzero(read[:, block]) + start


def _addressed(where: Map, wanted: int):
    """Packs queries by the blocks that they must read."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = batch.column("reach").to_numpy(zero_copy_only=False) if "reach" in batch.schema.names else None
            ids = batch.column("query").to_numpy()
            for rows, points in _matrices(batch.column("vector")):
                for block, all_asking in where.needed(points, wanted, None if reach is None else reach[rows]):
                    for start in range(0, len(all_asking), PACK):
                        some = all_asking[start:start + PACK]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block]), pa.array([ids[rows[some]]], pa.list_(pa.int64())),
                             pa.array([points[some].ravel()], pa.list_(pa.float64()))], ["block", "queries", "asked"])
    return step


def closest(points: np.ndarray, ids: np.ndarray, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distances and rows of the ``k`` points nearest to a query, ties to the smaller id.

    ``rough`` are approximate distances; they only tell which points need an exact one.
    """
    at = np.arange(len(points))
    if len(points) > k:
        bound = np.partition(rough, k - 1)[k - 1]
        at = np.flatnonzero(~(rough > bound + 1e-6 * (1 + np.abs(query).max(initial=0) * len(query) + bound)))
    exact = np.sqrt(((points[at] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[at], exact))[:k]
    return exact[order], at[order]


def _measured(wanted: int):
    """The nearest vectors of a block for each query sent to it. A block's pieces come first, then its queries."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, pieces = None, []
        for batch in batches:
            for i in range(len(batch)):
                if task != (task := batch.column("task")[i].as_py()):
                    pieces = []
                ids, labels, points, queries, asked = (
                    batch.column(c)[i].values for c in ("ids", "labels", "points", "queries", "asked"))
                if queries is None:
                    pieces.append((ids.to_numpy(), labels, points.to_numpy().reshape(len(ids), -1)))
                    continue
                if len(pieces) > 1:
                    ids, labels, points = zip(*pieces, strict=True)
                    pieces = [(np.concatenate(ids), pa.concat_arrays(labels), np.concatenate(points))]
                ids, labels, points = pieces[0]
                queries = queries.to_numpy()
                asked = asked.to_numpy().reshape(len(queries), -1)
                found = []
                some = max(1, _CELLS // len(ids))
                for start in range(0, len(queries), some):
                    with np.errstate(all="ignore"):
                        rough = _distances(asked[start:start + some], points)
                        found += [closest(points, ids, q, r, wanted) for q, r in zip(asked[start:start + some], rough, strict=True)]
                rows = np.concatenate([at for _, at in found])
                entries = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([d for d, _ in found])), pa.array(ids[rows]), labels.take(pa.array(rows))], ["distance", "id", "label"])
                ends = np.cumsum([0, *(len(at) for _, at in found)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)], ["query", "found"])
    return step


def _blocks(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The block of each piece. Blocks hold vectors of one length, and are smaller if that keeps more tasks busy."""
    held = counts * np.maximum(sizes, 1) * 8
    most = min(BLOCK_BYTES, held.sum() / TASKS ** 0.5)
    before = np.cumsum(held) - held
    return np.unique(np.stack([sizes, before // max(most, 1)]), axis=1, return_inverse=True)[1].ravel()


def _mapped(train: DataFrame) -> tuple[DataFrame, Map]:
    """The training vectors (``id``, ``vector``, ``label``) in pieces with their ``block``, and their map."""
    train = cut_lineage(train)
    pivots: dict[int, list] = {}
    for row in train.select("vector").orderBy(F.xxhash64("vector"), "id").limit(PIVOTS).collect():
        pivots.setdefault(len(row.vector), []).append(row.vector)
    pivots = {size: np.unique(np.array(rows, dtype=float).reshape(len(rows), size), axis=0) for size, rows in pivots.items()}
    columns = "id bigint, vector array<double>, label int, cell int, far double"
    order = [F.size("vector"), "cell", "far", "id"]
    pieces = train.mapInArrow(_celled(pivots), columns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _packed(-(-train.count() // PIECES)),
        "size int, cell int, low double, high double, n int, ids array<bigint>, labels array<int>, points array<double>")
    pieces = cut_lineage(pieces.withColumn("piece", F.monotonically_increasing_id()))
    facts = pieces.select("piece", "size", "cell", "low", "high", "n").toPandas().sort_values(["size", "piece"])
    facts["block"] = _blocks(facts["size"].to_numpy(), facts["n"].to_numpy())
    numbers = train.sparkSession.createDataFrame(facts[["piece", "block"]], "piece bigint, block bigint")
    return pieces.join(numbers, "piece"), Map(pivots, {int(size): {c: rows[c].to_numpy() for c in rows} for size, rows in facts.groupby("size")})


def nearest(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` training vectors nearest to each query, other than its own row.

    ``train`` has ``id``, ``vector`` and ``label``, ``queries`` has ``id`` and ``vector``; ids are unique and
    vectors as ``usable`` gives them, null ones being ignored. Only vectors of equal length are compared, by
    Euclidean distance; ties go to the smaller id.

    Result: ``id`` and ``found``, an array of ``distance``, ``id`` and ``label`` in that order, empty if
    nothing can be compared.
    """
    ship_package(train.sparkSession)
    wanted = k + 1  # a query's own row may be among them
    turn = F.row_number().over(Window.partitionBy("place").orderBy("id"))
    train = train.where("vector IS NOT NULL").withColumn("place", _place(F.col("vector"))).withColumn("turn", turn).where(F.col("turn") <= wanted)
    blocks, where = _mapped(train.select("id", "vector", "label"))

    queries = queries.where("vector IS NOT NULL").withColumn("place", _place(F.col("vector")))
    places = cut_lineage(queries.groupBy("place").agg(F.min("id").alias("query"), F.first("vector").alias("vector")))

    n_blocks = 1 + max((int(known["block"].max()) for known in where.blocks.values()), default=0)
    copies = -(-TASKS // n_blocks)

    def read(asking: DataFrame, addressed: Callable) -> DataFrame:
        packs = asking.mapInArrow(addressed, "block bigint, queries array<bigint>, asked array<double>").withColumn(
            "copy", F.pmod(F.xxhash64("queries"), F.lit(copies)))
        held = blocks.select("block", "ids", "labels", "points", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"))
        met = held.unionByName(packs, allowMissingColumns=True).withColumn("task", (F.col("block") * copies + F.col("copy")).cast("int"))
        met = met.repartitionById(n_blocks * copies, F.col("task")).sortWithinPartitions("task", F.col("queries").isNotNull())
        return met.select("task", "ids", "labels", "points", "queries", "asked").mapInArrow(_measured(wanted), f"query bigint, found {_FOUND}")

    best = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, wanted)
    first = cut_lineage(read(places.select("query", "vector"), _addressed(where, wanted)).groupBy("query").agg(best.alias("found")))
    reach = F.when(F.size("found") >= wanted, F.element_at("found", -1)["distance"]).otherwise(float("inf"))
    asking = places.join(first, "query").select("query", "vector", reach.alias("reach"))
    found = first.union(read(asking, _addressed(where, wanted))).groupBy("query").agg(best.alias("found"))

    found = places.select("place", "query").join(found, "query", "left").drop("query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    return queries.select("id", "place").join(found, "place").select(
        "id", F.coalesce(others, F.array().cast(_FOUND)).alias("found"))


def majority(labels: Column) -> Column:
    """The most frequent of some labels, ties to the smallest; null if there are none."""
    votes = F.transform(F.array_distinct(labels), lambda one: F.struct(
        (-F.size(F.filter(labels, lambda other: other == one))).alias("votes"), one.alias("label")))
    return F.array_min(votes)["label"]


def classify(rows: DataFrame, k: int) -> DataFrame:
    """Every row with a usable vector (``id``, ``vector``, ``label``), predicted from the labelled others.

    Result: ``id``, ``label``, ``neighbours`` (ids, nearest first), ``predicted_label``.
    """
    rows = rows.select("id", usable(F.col("vector")).alias("vector"), F.col("label").cast("int").alias("label"))
    found = nearest(rows.where("label IS NOT NULL"), rows.select("id", "vector"), k)
    return rows.select("id", "label").join(found, "id").select(
        "id", "label", F.col("found.id").alias("neighbours"), majority(F.col("found.label")).alias("predicted_label"))
