"""Functions passed in by a caller, compared with plain Python. All lines are made up."""

from pyspark.sql import functions as F

from rivulet.operators import callers

LINES = [(1, "ab cde fg"), (2, ""), (3, None), (4, "x"), (5, "ab cde fg"), (5, "ab cde fg"), (None, "q r")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_flat_map_equals_explode(spark):
    df = spark.createDataFrame(LINES, "id BIGINT, line STRING")
    got = callers.call_on_values(df, "line", "part STRING", flat_mapper=lambda line: line.split(" "), carry=["id"])
    assert got.schema.simpleString() == "struct<id:bigint,position:int,part:string>"
    assert rows(got) == rows(df.select("id", F.posexplode(F.split("line", " "))))


def test_each_function_may_be_left_out(spark):
    df = spark.createDataFrame(LINES, "id BIGINT, line STRING")
    filled = [line for _, line in LINES if line is not None]
    assert rows(callers.call_on_values(df, "line", "n INT", mapper=len)) == sorted((0, len(line)) for line in filled)
    assert rows(callers.call_on_values(df, "line", "line STRING", keep=bool)) == sorted((0, line) for line in filled if line)
    assert rows(callers.call_on_values(df, "line", "n INT", mapper=lambda line: len(line) or None)) == sorted((0, len(line)) for line in filled if line)


def test_one_value_gives_more_rows_than_a_batch(spark):
    many = 3 * callers.OUTPUT_ROWS + 1
    df = spark.createDataFrame([(many,), (0,), (1,)], "n INT")
    got = callers.call_on_values(df, "n", "i INT", flat_mapper=range, keep=lambda i: i % 2 == 0)
    assert got.count() == many // 2 + 2
    assert got.where("position <> i").isEmpty()


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "id BIGINT, line STRING")
    assert rows(callers.call_on_values(df, "line", "part STRING", flat_mapper=str.split, carry=["id"])) == []
