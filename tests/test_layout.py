"""Physical layout, approximation bounds, idempotent writes and plan shape."""

import os

from pyspark.sql import functions as F

from rivulet.operators import copy
from rivulet.plans import clicks, knn, replication, text
from rivulet.session import run_folder


def folder(root, sf="sf0.01"):
    return os.path.join(root, sf)


def test_rows_sit_in_the_partition_they_name(spark, data_root):
    out = clicks.custom_partition_routing(spark, folder(data_root))
    assert out.rdd.getNumPartitions() == 4
    wrong = out.where(F.spark_partition_id() != F.col("partition_id")).count()
    assert wrong == 0 and out.count() == spark.read.parquet(
        os.path.join(folder(data_root), "click_events.parquet")).count()


def test_redistribute_fills_partitions_evenly(spark, data_root):
    out = text.line_redistribute(spark, folder(data_root), 16)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    source = spark.read.parquet(os.path.join(folder(data_root), "text_lines.parquet"))
    assert out.exceptAll(source).count() == 0 and source.exceptAll(out).count() == 0


def test_uppercase_is_full_case_mapping(spark, data_root):
    out = {r.line_id: r.value for r in text.uppercase_lines(spark, folder(data_root)).collect()}
    source = spark.read.parquet(os.path.join(folder(data_root), "text_lines.parquet")).collect()
    assert all(out[r.line_id] == r.value.upper() for r in source)
    again = spark.createDataFrame([(k, v) for k, v in out.items()], "line_id BIGINT, value STRING")
    assert {r.line_id: r.value for r in again.select("line_id", F.upper("value").alias("value")).collect()} == out


def test_threshold_branches_are_written_apart(spark, data_root):
    out = run_folder(spark, "test_threshold")
    clicks.write_threshold_split(spark, folder(data_root, "sf0.001"), out)
    main = spark.read.parquet(os.path.join(out, "branch=main"))
    side = spark.read.parquet(os.path.join(out, "branch=side"))
    assert main.where("data > 2").count() == 0 and side.where("data <= 2").count() == 0
    assert main.count() + side.count() == 4000


def test_knn_model_keeps_k(spark, data_root):
    out = run_folder(spark, "test_knn_model")
    knn.write_knn_fit(spark, folder(data_root, "sf0.001"), out)
    from rivulet.operators.knn import load_model
    model, k = load_model(spark, out)
    assert k == 4 and model.count() == knn.knn_fit(spark, folder(data_root, "sf0.001")).count()


def test_polled_copy_is_idempotent(spark, data_root):
    src = folder(data_root, "sf0.001")
    base = run_folder(spark, "test_copy")
    source = spark.read.parquet(os.path.join(src, "log_info.parquet"))
    replica = spark.read.parquet(os.path.join(src, "loginfo_replica.parquet"))
    job = copy.PolledCopy(spark, f"{base}/target", f"{base}/cursor", replication.INITIAL_CURSOR, base=replica)
    first_cursor = job.poll_once(source)
    once = sorted(tuple(r) for r in job.target().collect())
    assert len(once) == len({r[0] for r in once})
    assert first_cursor == source.agg(F.max("create_timestamp")).first()[0]
    # A second poll finds nothing new and keeps the cursor.
    assert job.poll_once(source) == first_cursor
    assert sorted(tuple(r) for r in job.target().collect()) == once
    # A restart that lost the cursor save of batch 0 rewrites the same batch.
    crashed = copy.PolledCopy(spark, f"{base}/target", f"{base}/lost", replication.INITIAL_CURSOR, base=replica)
    crashed.poll_once(source)
    assert sorted(tuple(r) for r in crashed.target().collect()) == once


def test_poll_filter_reaches_the_scan(spark, data_root):
    plan = replication.log_poll_once(spark, folder(data_root))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(create_timestamp), GreaterThan(create_timestamp,1741132800)]" in plan


def test_replica_is_read_only_within_the_polled_key_range(spark, data_root):
    src = folder(data_root, "sf0.001")
    source = spark.read.parquet(os.path.join(src, "log_info.parquet"))
    replica = spark.read.parquet(os.path.join(src, "loginfo_replica.parquet"))
    polled = copy.poll(source, replication.POLL_CURSOR)
    lo, hi = polled.agg(F.min("id"), F.max("id")).first()
    plan = copy.missing_rows(polled, replica)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(id,{lo})" in plan and f"LessThanOrEqual(id,{hi})" in plan
