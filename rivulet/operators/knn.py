"""Exact k-nearest-neighbour classification of 2-D points.

The model is the table of labelled points. Prediction never compares every query with every
training point. Training points sit on a pyramid of square cells: at the finest level a
cell has side ``g0``, and each level up merges 2 x 2 cells, up to one root cell holding every
point. A search descends the pyramid level by level, keeping per query a frontier of cells:

- from the cells' point counts and farthest corners, an upper bound ``U`` on the query's
  k-th nearest distance (the smallest corner distance within which the frontier holds at
  least k points);
- cells whose nearest corner is farther than ``U`` are dropped: none of their points can be
  among the k nearest;
- cells with few points are opened into candidate points; the others are replaced by their
  non-empty children on the next level.

The finest side is chosen from the data so that the densest cell is split down to a few
points, so a dense cluster is opened only where it faces the query. The candidates hold the k
nearest points, which a final ranking picks out.

Neighbours are ordered by (squared distance, point id); the prediction is the most frequent
label among the k, ties to the smallest label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import cut_lineage

# Training points expected per cell of the density-sized base grid.
POINTS_PER_CELL = 8
# A frontier cell with at most this many points is opened into its points.
LEAF_POINTS = 32
# Levels descended per step of the search.
LEVELS_PER_STEP = 2
FRONTIER_COLUMNS = ("pid", "qx", "qy", "lvl", "cx", "cy", "n", "opened")
CANDIDATE_TYPE = "struct<pid: bigint, tid: bigint, label: double, d2: double>"
# Levels below the base grid are added until the densest cell holds at most LEAF_POINTS
# points, but never more than this many.
MAX_EXTRA_LEVELS = 30


def training_points(points: DataFrame) -> DataFrame:
    """The model: labelled points with features, unchanged."""
    return points.where(F.col("label").isNotNull() & F.col("features").isNotNull()).select(
        "point_id", "features", "label")


def query_points(points: DataFrame) -> DataFrame:
    """Points to classify: no label, with features."""
    return points.where(F.col("label").isNull() & F.col("features").isNotNull()).select("point_id", "features")


def save_model(model: DataFrame, path: str, k: int) -> None:
    """Persist the model table; ``k`` is recorded in the folder layout (``k=<k>``)."""
    model.withColumn("k", F.lit(k)).write.mode("overwrite").partitionBy("k").parquet(path)


def load_model(spark, path: str) -> tuple[DataFrame, int]:
    """Read a saved model and its ``k``."""
    df = spark.read.parquet(path)
    k = int(df.select(F.max("k")).first()[0])
    return df.drop("k"), k


def _xy(df: DataFrame, id_col: str) -> DataFrame:
    f = F.col("features")
    return df.select(F.col("point_id").alias(id_col), f[0].cast("double").alias("x"), f[1].cast("double").alias("y"),
                     *[c for c in df.columns if c == "label"])


@dataclass(frozen=True)
class Pyramid:
    """Cell geometry: origin, finest side, root level, and a safety margin for cell boxes."""

    x0: float
    y0: float
    side: float
    top: int
    margin: float


def _pyramid(train: DataFrame, k: int) -> Pyramid | None:
    """Geometry from the training points' bounds, count and densest base cell (scalars only)."""
    s = train.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    if not s[4]:
        return None
    x0, x1, y0, y1, n = s
    extent = max(x1 - x0, y1 - y0, 1e-9)
    base = extent / math.sqrt(max(n / max(POINTS_PER_CELL, k), 1.0))
    densest = train.groupBy(_finest("x", x0, base), _finest("y", y0, base)).count().agg(F.max("count")).first()[0]
    extra = 0
    if densest > LEAF_POINTS:
        extra = min(MAX_EXTRA_LEVELS, math.ceil(math.log(densest / LEAF_POINTS, 4)) + 1)
    side = base / (2 ** extra)
    top = max(0, math.ceil(math.log2(extent / side + 1.0)))
    # Cell boxes are widened by this much so that rounding never puts a point outside its box.
    margin = max(side * 1e-6, (abs(x0) + abs(y0) + extent) * 1e-12)
    return Pyramid(x0, y0, side, top, margin)


def _finest(c: str, origin: float, size: float) -> Column:
    return F.floor((F.col(c) - F.lit(origin)) / F.lit(size)).cast("long")


def _box_d2(geo: Pyramid) -> tuple[Column, Column]:
    """Squared distances from (qx, qy) to the nearest and farthest points of cell (lvl, cx, cy)."""
    width = F.lit(geo.side) * F.pow(F.lit(2.0), F.col("lvl"))
    lo_x = F.lit(geo.x0) + F.col("cx") * width - F.lit(geo.margin)
    hi_x = F.lit(geo.x0) + (F.col("cx") + 1) * width + F.lit(geo.margin)
    lo_y = F.lit(geo.y0) + F.col("cy") * width - F.lit(geo.margin)
    hi_y = F.lit(geo.y0) + (F.col("cy") + 1) * width + F.lit(geo.margin)
    near_x = F.greatest(lo_x - F.col("qx"), F.col("qx") - hi_x, F.lit(0.0))
    near_y = F.greatest(lo_y - F.col("qy"), F.col("qy") - hi_y, F.lit(0.0))
    far_x = F.greatest(F.abs(F.col("qx") - lo_x), F.abs(F.col("qx") - hi_x))
    far_y = F.greatest(F.abs(F.col("qy") - lo_y), F.abs(F.col("qy") - hi_y))
    return near_x * near_x + near_y * near_y, far_x * far_x + far_y * far_y


def _collapse_coincident(train: DataFrame, keep: int) -> DataFrame:
    """At most ``keep`` training points per exact location: those with the smallest ids.

    Points at one location are equally far from every query and ties go to the smaller id,
    so the others can never be among a query's ``keep`` nearest. The ranked filter is planned
    as a per-partition group limit before the shuffle, so a location holding a large share of
    all points sends only ``keep`` rows per input partition.
    """
    w = Window.partitionBy("x", "y").orderBy("tid")
    return train.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")


def nearest(train: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The k nearest training points (``tid, label, x, y``) of each place (``pid, qx, qy``):
    ``pid, tid, label, d2``, exact, by a level-by-level descent of the cell pyramid.

    Each level's frontier is checkpointed, so the plan of a level does not repeat the levels
    before it.
    """
    geo = _pyramid(train, k)
    if geo is None:
        return places.select("pid").where(F.lit(False)).select(
            "pid", F.lit(None).cast("long").alias("tid"), F.lit(None).cast("double").alias("label"),
            F.lit(None).cast("double").alias("d2"))
    # Read by every level: written once with its finest cell.
    points = cut_lineage(train.select("tid", "label", "x", "y", _finest("x", geo.x0, geo.side).alias("fx"),
                                      _finest("y", geo.y0, geo.side).alias("fy")))
    level = F.explode(F.sequence(F.lit(0), F.lit(geo.top))).alias("lvl")
    counts = cut_lineage(points.select(level, "fx", "fy").select(
        "lvl", F.call_function("shiftright", F.col("fx"), F.col("lvl")).alias("cx"),
        F.call_function("shiftright", F.col("fy"), F.col("lvl")).alias("cy")
    ).groupBy("lvl", "cx", "cy").agg(F.count(F.lit(1)).alias("n")))
    near2, far2 = _box_d2(geo)
    by_far = Window.partitionBy("pid").orderBy("far2", "lvl", "cx", "cy").rowsBetween(Window.unboundedPreceding, 0)

    frontier = places.select("pid", "qx", "qy", F.lit(geo.top).alias("lvl"), F.lit(0).cast("long").alias("cx"),
                             F.lit(0).cast("long").alias("cy")).join(counts, ["lvl", "cx", "cy"]).select(
        *FRONTIER_COLUMNS[:-1], F.lit(False).alias("opened"))
    found = []
    lvl = geo.top
    while True:
        ranked = frontier.withColumn("far2", far2).withColumn("near2", near2).withColumn(
            "seen", F.sum("n").over(by_far))
        bound = F.min(F.when(F.col("seen") >= k, F.col("far2"))).over(Window.partitionBy("pid"))
        kept = ranked.withColumn("bound", bound).where(
            F.col("bound").isNull() | (F.col("near2") <= F.col("bound"))).select(*FRONTIER_COLUMNS)
        to_open = kept.where(~F.col("opened") & ((F.col("n") <= LEAF_POINTS) | (F.lit(lvl) == 0)))
        at_level = points.select("tid", "label", "x", "y", F.shiftright("fx", lvl).alias("cx"),
                                 F.shiftright("fy", lvl).alias("cy"))
        d2 = (F.col("qx") - F.col("x")) ** 2 + (F.col("qy") - F.col("y")) ** 2
        opened = to_open.join(at_level, ["cx", "cy"]).select("pid", "tid", "label", d2.alias("d2"))
        if lvl == 0:
            found.append(opened)
            break
        # The next level is up to LEVELS_PER_STEP finer; a cell too big to open is replaced by
        # its non-empty descendants there.
        below = max(lvl - LEVELS_PER_STEP, 0)
        shift = lvl - below
        leaves = kept.where(F.col("opened") | (F.col("n") <= LEAF_POINTS)).withColumn("opened", F.lit(True))
        parents = kept.where(~F.col("opened") & (F.col("n") > LEAF_POINTS)).select(
            "pid", "qx", "qy", F.col("cx").alias("px"), F.col("cy").alias("py"))
        descendants = counts.where(F.col("lvl") == below).select(
            "lvl", "cx", "cy", "n", F.shiftright("cx", shift).alias("px"), F.shiftright("cy", shift).alias("py"))
        expanded = parents.join(descendants, ["px", "py"]).select(*FRONTIER_COLUMNS[:-1], F.lit(False).alias("opened"))
        # The candidates and the next frontier are written together, so neither is recomputed.
        step = cut_lineage(leaves.unionByName(expanded).withColumn("_c", F.lit(None).cast(CANDIDATE_TYPE)).unionByName(
            opened.select(F.struct("pid", "tid", "label", "d2").alias("_c")), allowMissingColumns=True))
        found.append(step.where(F.col("_c").isNotNull()).select("_c.*"))
        frontier = step.where(F.col("_c").isNull()).select(*FRONTIER_COLUMNS)
        lvl = below
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    rank = F.row_number().over(Window.partitionBy("pid").orderBy("d2", "tid"))
    return out.withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")


def neighbours(train: DataFrame, queries: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """The k nearest training points of each query: ``qid, tid, label, d2, rank``.

    Queries at one location share their neighbours, so the search runs once per distinct
    location and the result is joined back to the queries there. With ``exclude_self`` the
    search finds k + 1 neighbours per location and each query drops its own point, which
    leaves exactly its k nearest among the others.
    """
    want = k + 1 if exclude_self else k
    t = cut_lineage(_collapse_coincident(_xy(train, "tid").where(F.col("x").isNotNull() & F.col("y").isNotNull()),
                                         want))
    q = _xy(queries, "qid").where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "qid", F.col("x").alias("qx"), F.col("y").alias("qy"))
    places = q.groupBy("qx", "qy").agg(F.min("qid").alias("pid"))
    near = nearest(t, places, want)
    per_query = q.join(places, ["qx", "qy"]).join(near, "pid")
    if exclude_self:
        per_query = per_query.where(F.col("qid") != F.col("tid"))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("d2", "tid"))
    return per_query.select("qid", "tid", "label", "d2", rank.alias("rank")).where(F.col("rank") <= k)


def vote(neigh: DataFrame) -> DataFrame:
    """Majority label per query, ties to the smallest label."""
    counts = neigh.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy("qid").agg(F.max_by("label", F.struct(F.col("votes"), -F.col("label"))).alias("predicted"))
    return best


def classify(train: DataFrame, queries: DataFrame, k: int = 4) -> DataFrame:
    """Predicted label for every query point: ``point_id, predicted_label``."""
    return vote(neighbours(train, queries, k)).select(F.col("qid").alias("point_id"),
                                                      F.col("predicted").alias("predicted_label"))


def leave_one_out(train: DataFrame, k: int = 4) -> DataFrame:
    """Each training point predicted from all the others: label, prediction, correctness."""
    pred = vote(neighbours(train, train.select("point_id", "features"), k, exclude_self=True))
    out = train.select("point_id", "label").join(pred.withColumnRenamed("qid", "point_id"), "point_id", "left")
    return out.select("point_id", "label", F.col("predicted").alias("predicted_label"),
                      F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("correct"))


def accuracy(loo: DataFrame) -> DataFrame:
    """Points, correct predictions and their ratio."""
    return loo.agg(F.count(F.lit(1)).alias("points"), F.sum(F.col("correct").cast("long")).alias("correct")).select(
        "points", F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        F.when(F.col("points") > 0, F.col("correct") / F.col("points")).cast("double").alias("accuracy"))
