import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replay_model import as_rows, replay
from rivulet.plans import replication
from rivulet.sources import changes as chg

SCHEMA = ("seq BIGINT, type STRING, ts_ms BIGINT, before STRUCT<id BIGINT, loginfo STRING, create_timestamp BIGINT>, "
          "after STRUCT<id BIGINT, loginfo STRING, create_timestamp BIGINT>")


def img(i, info, ts):
    return {"id": i, "loginfo": info, "create_timestamp": ts}


# The replay fixture: snapshot reads, then inserts, updates and deletes in log order.
FIXTURE = [
    (1, "read", None, img(1, "a", 100)),
    (2, "read", None, img(2, "b", 100)),
    (3, "insert", None, img(3, "it's", 101)),
    (4, "update", img(1, "a", 100), img(1, "a2", 102)),
    (5, "update", img(1, "a2", 102), img(1, None, 103)),
    (6, "delete", img(2, "b", 100), None),
    (7, "insert", None, img(2, "b2", 104)),
    (8, "insert", None, img(4, "d", 105)),
    (9, "delete", img(4, "d", 105), None),
]


def to_df(spark, changes):
    return spark.createDataFrame([(s, t, s * 1000, b, a) for s, t, b, a in changes], SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_view_through_sql(spark, data_root):
    out = replication.cdc_current_view(spark, os.path.join(data_root, "sf0.001"), view="current_test")
    assert spark.catalog.tableExists("current_test")
    assert out.count() == spark.table("current_test").count()


def _decoded(spark, folder):
    d = replication.decoded(spark, folder).collect()
    return [(r.seq, r.type, r.ts_ms, _as_dict(r.before), _as_dict(r.after)) for r in d]


def _as_dict(image):
    return None if image is None else image.asDict()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, _decoded(spark, folder)


def test_replicate_matches_model(spark, real):
    folder, decoded = real
    expected, _ = replay([(s, t, b, a) for s, t, _, b, a in decoded])
    assert rows(replication.cdc_replicate(spark, folder)) == as_rows(expected)


def test_replace_mode_matches_model(spark, real):
    folder, decoded = real
    expected, _ = replay([(s, t, b, a) for s, t, _, b, a in decoded], mode="replace")
    assert rows(replication.cdc_replay_replace_mode(spark, folder)) == as_rows(expected)


def test_snapshot_as_of_matches_model(spark, real):
    folder, decoded = real
    kept = [(s, t, b, a) for s, t, ts, b, a in decoded if ts is not None and ts <= replication.AS_OF_MS]
    expected, _ = replay(kept)
    assert rows(replication.cdc_snapshot_as_of(spark, folder)) == as_rows(expected)


def test_apply_to_replica_matches_model(spark, real):
    folder, decoded = real
    replica = spark.read.parquet(os.path.join(folder, "loginfo_replica.parquet")).collect()
    initial = {r.id: {"loginfo": r.loginfo, "create_timestamp": r.create_timestamp} for r in replica}
    expected, _ = replay([(s, t, b, a) for s, t, _, b, a in decoded], initial=initial)
    assert rows(replication.cdc_apply_to_replica(spark, folder)) == as_rows(expected)


def test_compact_applies_to_empty_target(spark, real):
    folder, decoded = real
    expected, _ = replay([(s, t, b, a) for s, t, _, b, a in decoded])
    net = replication.cdc_compact_net_changes(spark, folder).collect()
    touched = set()
    for _, _, _, b, a in decoded:
        for image in (b, a):
            if image is not None and image.get("id") is not None:
                touched.add(image["id"])
    assert {r.id for r in net} == touched
    upserts = sorted((r.id, r.loginfo, r.create_timestamp) for r in net if r.action == "upsert")
    assert upserts == as_rows(expected)
    assert all(r.loginfo is None and r.create_timestamp is None for r in net if r.action == "delete")


def test_rejects_match_model(spark, real):
    folder, decoded = real
    _, rejected = replay([(s, t, b, a) for s, t, _, b, a in decoded])
    out = replication.cdc_reject_quarantine(spark, folder).collect()
    assert sorted(r.seq for r in out if r.reason == "duplicate_insert") == sorted(rejected)
    raw = spark.read.parquet(os.path.join(folder, "log_changes.parquet")).where(
        F.col("topic") == "srv1.appdb.test_loginfo_new").dropDuplicates(["seq"])
    parsed = chg.classify(raw).collect()
    malformed = sorted(r.seq for r in parsed if not r.is_object)
    unknown = sorted(r.seq for r in parsed if r.is_object and r.type not in chg.KNOWN_TYPES)
    assert sorted(r.seq for r in out if r.reason == "malformed") == malformed
    assert sorted(r.seq for r in out if r.reason == "unknown_type") == unknown


change = st.tuples(
    st.sampled_from(["read", "insert", "update", "delete"]),
    st.integers(0, 4), st.integers(0, 4),
    st.sampled_from([None, "", "p", "q"]), st.one_of(st.none(), st.integers(0, 3)),
)


def test_start_positions(spark):
    rows = [(1, "read", 100), (2, "read", 100), (3, "insert", 200), (4, "update", 300), (5, "delete", 400),
            (6, "insert", None)]
    changes = spark.createDataFrame(rows, "seq BIGINT, type STRING, ts_ms BIGINT")

    def seqs(df):
        return sorted(r.seq for r in df.collect())

    assert seqs(chg.from_start_position(changes)) == [1, 2, 3, 4, 5, 6]
    assert seqs(chg.from_start_position(changes, "offset", offset=2)) == [3, 4, 5, 6]
    assert seqs(chg.from_start_position(changes, "timestamp", timestamp_ms=300)) == [4, 5]
    pinned = chg.latest_position(changes.where("seq <= 4"))
    assert seqs(chg.from_start_position(changes, "latest", pinned_seq=pinned)) == [5, 6]
    assert seqs(chg.from_start_position(changes, "latest")) == []
    assert seqs(chg.from_start_position(changes, "earliest")) == [3, 4, 5, 6]
    with pytest.raises(ValueError):
        chg.from_start_position(changes, "somewhere")
