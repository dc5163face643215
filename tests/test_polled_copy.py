"""The polled copy between two arrivals. All log rows are made up."""

import os

from rivulet.operators.copy import PolledCopy


def test_idle_polls_with_a_lookback_write_nothing(spark, tmp_path):
    source = spark.createDataFrame([(1, "a", 100), (2, "b", 105)], "id BIGINT, loginfo STRING, create_timestamp BIGINT")
    copy = PolledCopy(spark, f"{tmp_path}/target", f"{tmp_path}/state", initial_cursor=0, lookback=10)
    assert [copy.poll_once(source) for _ in range(3)] == [105, 105, 105]
    assert [name for name in os.listdir(f"{tmp_path}/target") if name.startswith("batch_id")] == ["batch_id=0"]
    late = source.union(spark.createDataFrame([(3, "late", 105)], source.schema))
    assert copy.poll_once(late) == 105 and copy.target().count() == 3
