"""k-nearest-neighbour search against brute force, with a location holding most points."""

import math
import random
from collections import Counter

from rivulet.operators import knn

SCHEMA = "point_id BIGINT, features ARRAY<DOUBLE>, label DOUBLE"


def brute(train, queries, k, exclude_self=False):
    out = {}
    for qid, (qx, qy) in queries:
        cands = sorted(((qx - x) ** 2 + (qy - y) ** 2, tid, label) for tid, (x, y), label in train
                       if not (exclude_self and tid == qid))
        votes = Counter(label for _, _, label in cands[:k])
        out[qid] = min(votes, key=lambda lab: (-votes[lab], lab))
    return out


def points(seed):
    rng = random.Random(seed)
    train, queries = [], []
    # A hot location: most training points and many queries sit exactly at (1, 1).
    for i in range(300):
        train.append((i, (1.0, 1.0), float(i % 3)))
    for i in range(300, 360):
        train.append((i, (rng.uniform(-5, 5), rng.uniform(-5, 5)), float(rng.randrange(3))))
    for i in range(1000, 1040):
        queries.append((i, (1.0, 1.0)))
    for i in range(1040, 1080):
        queries.append((i, (rng.uniform(-6, 6), rng.uniform(-6, 6))))
    return train, queries


def test_classify_matches_brute_force_with_a_hot_location(spark):
    train, queries = points(7)
    t = spark.createDataFrame([(i, [x, y], lab) for i, (x, y), lab in train], SCHEMA)
    q = spark.createDataFrame([(i, [x, y], None) for i, (x, y) in queries], SCHEMA)
    got = {r.point_id: r.predicted_label for r in knn.classify(t, q.select("point_id", "features"), 4).collect()}
    assert got == brute(train, queries, 4)


def test_leave_one_out_matches_brute_force_with_a_hot_location(spark):
    train, _ = points(11)
    t = spark.createDataFrame([(i, [x, y], lab) for i, (x, y), lab in train], SCHEMA)
    got = {r.point_id: r.predicted_label for r in knn.leave_one_out(t, 4).collect()}
    want = brute(train, [(i, xy) for i, xy, _ in train], 4, exclude_self=True)
    assert got == want
    assert not any(math.isnan(v) for v in got.values())


def test_classify_matches_brute_force_near_a_dense_cluster(spark):
    rng = random.Random(3)
    # A tight cluster of distinct points, sparse points around it, and queries on all sides.
    train = [(i, (1.0 + rng.uniform(-1e-6, 1e-6), 1.0 + rng.uniform(-1e-6, 1e-6)), float(i % 2)) for i in range(400)]
    train += [(i, (rng.uniform(-3, 5), rng.uniform(-3, 5)), float(rng.randrange(2))) for i in range(400, 440)]
    queries = [(1000 + i, (rng.uniform(-4, 6), rng.uniform(-4, 6))) for i in range(60)]
    queries += [(2000 + i, (1.0 + rng.uniform(-1e-5, 1e-5), 1.0 + rng.uniform(-1e-5, 1e-5))) for i in range(20)]
    t = spark.createDataFrame([(i, [x, y], lab) for i, (x, y), lab in train], SCHEMA)
    q = spark.createDataFrame([(i, [x, y], None) for i, (x, y) in queries], SCHEMA)
    got = {r.point_id: r.predicted_label for r in knn.classify(t, q.select("point_id", "features"), 4).collect()}
    assert got == brute(train, queries, 4)
