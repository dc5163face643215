"""Jobs that write leave exactly the rows, files and order that they promise."""

from pathlib import Path

from rivulet.operators import copy
from rivulet.plans import text


def test_word_count_replaces_its_output(spark, tmp_path):
    source, out = tmp_path / "lines.txt", str(tmp_path / "out")
    for content, want in (("a b a\n", {"a": 2, "b": 1}), ("c\n", {"c": 1})):
        source.write_text(content)
        text.write_word_count(spark, str(source), out, "text")
        assert {r["word"]: r["count"] for r in spark.read.parquet(out).collect()} == want


def test_redistributed_lines_are_written_as_files(spark, data_root, tmp_path):
    text.write_line_redistribute(spark, f"{data_root}/sf0.001", str(tmp_path / "out"), 5)
    assert len(list(Path(tmp_path / "out").glob("part-*.parquet"))) == 5


def test_polled_copy_runs_until_it_is_stopped(spark, tmp_path):
    rows = [(1, "a", 10), (2, "b", 20), (3, "c", 30)]
    polls = iter((1, 2, 3))
    seen = []

    def source():
        seen.append(next(polls))
        return spark.createDataFrame(rows[:seen[-1]], "id BIGINT, loginfo STRING, create_timestamp BIGINT")

    job = copy.PolledCopy(spark, f"{tmp_path}/target", f"{tmp_path}/cursor", 0)
    job.run(source, interval_seconds=0, should_stop=lambda: len(seen) == 3)
    assert sorted(map(tuple, job.target().collect())) == rows
