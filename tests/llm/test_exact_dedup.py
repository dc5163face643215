import hashlib
import os

from tables import docs_frame, odd_docs

from rivulet.llm import exact_dedup, queries


def test_odd_rows_keep_one_row_of_each_text(spark):
    found = exact_dedup.dedup(docs_frame(spark), exact_dedup.new_index(spark)).collect()
    rows = odd_docs()
    assert len(found) == len(rows)
    texts = {}
    for row in rows:
        texts.setdefault(row[1] or "", []).append(row[0])
    want = {hashlib.sha256(t.encode()).digest(): (max((i for i in ids if i is not None), default=None), len(ids))
            for t, ids in texts.items()}
    assert {bytes(r.digest): (r.keep_id, r.group_size) for r in found} == want
    assert sum(r.kept for r in found) == len(want)


def test_kept_rows_have_the_tables_columns(spark):
    docs = docs_frame(spark)
    kept = exact_dedup.deduplicated(docs, exact_dedup.new_index(spark))
    assert kept.dtypes == docs.dtypes
    assert kept.count() == len({r[1] or "" for r in odd_docs()})


def test_later_batches_lose_what_the_index_knows(spark):
    index = exact_dedup.new_index(spark)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id bigint, text string")
    second = spark.createDataFrame([(9, "a"), (10, "c"), (11, "c")], "doc_id bigint, text string")
    assert {r.doc_id for r in exact_dedup.deduplicated(first, index).collect()} == {2, 3}
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.dedup(second, index).collect()}
    assert found == {9: (2, False), 10: (11, False), 11: (11, True)}
    assert spark.table(index.table).count() == 3


def test_index_is_bucketed_and_read_without_a_shuffle(spark):
    index = exact_dedup.new_index(spark)
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id bigint, text string")
    exact_dedup.dedup(docs, index)
    plan = index.spark.table(index.table).groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_new_texts_are_found_by_a_merge_anti_join(spark):
    index = exact_dedup.new_index(spark)
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id bigint, text string")
    assert exact_dedup.dedup(docs, index).where("kept").count() == 50
    again = exact_dedup.dedup(docs, index)
    assert again.where("kept").isEmpty() and again.where("keep_id = doc_id").count() == 50
    plan = index.unseen(index.spark.table(index.table))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan


def test_same_files_twice_keep_nothing_new(spark, data_root):
    docs, index = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")), exact_dedup.new_index(spark)
    assert not exact_dedup.dedup(docs, index).where("kept").isEmpty()
    assert exact_dedup.dedup(docs, index).where("kept").isEmpty()


def test_empty_table(spark):
    assert exact_dedup.dedup(docs_frame(spark, []), exact_dedup.new_index(spark)).count() == 0


def test_query_agrees_with_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    best, size = {}, {}
    for r in rows:
        digest = hashlib.sha256((r.text or "").encode()).hexdigest()
        size[digest] = size.get(digest, 0) + 1
        best[digest] = max(best.get(digest, -1), -1 if r.doc_id is None else r.doc_id)
    found = queries.exact_duplicates(spark, folder).collect()
    assert len(found) == len(rows)
    assert all((-1 if r.keep_id is None else r.keep_id) == best[r.text_sha256] and r.group_size == size[r.text_sha256] for r in found)
