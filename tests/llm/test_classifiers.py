import os
import zlib

import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import quality, queries, toxicity

LABELS = "doc_id bigint, quality int, toxic int"


def separation(found, labels):
    """How often a held-out document with label 1 scores above one with label 0."""
    pairs = [(r.score, labels[r.doc_id]) for r in found if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = [s for s, x in pairs if x], [s for s, x in pairs if not x]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("query,column,least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.95)])
def test_held_out_labels_are_told_apart(spark, data_root, query, column, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r[column] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    found = query(spark, folder).collect()
    assert len(found) == 10_000 and all(0 <= r.score <= 1 for r in found)
    assert separation(found, labels) >= least


def test_good_texts_alone_are_enough_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    known = {r.doc_id: r.quality for r in labels.collect()}
    found = [r for r in quality.quality(docs, labels.where("quality = 1")).collect() if r.held_out and known.get(r.doc_id) is not None]
    passed = {label: [r.predicted for r in found if known[r.doc_id] == label] for label in (0, 1)}
    assert sum(passed[0]) <= 0.2 * len(passed[0]) and sum(passed[1]) >= 0.9 * len(passed[1])


def test_held_out_fold_and_threshold_follow_from_id_and_score(spark):
    rows = [(1, 1, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1), (6, 0, 1)]
    labels = spark.createDataFrame(rows, LABELS)
    for scored, folds, out, least in ((quality.quality, 5, 0, 0.3), (toxicity.toxicity, 3, 1, 0.7)):
        for r in scored(docs_frame(spark), labels).collect():
            assert r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % folds == out)
            assert r.predicted == int(r.score >= least)


@pytest.mark.parametrize("scored", [toxicity.toxicity, quality.quality])
def test_odd_rows_and_few_labels(spark, scored):
    docs = docs_frame(spark)
    for rows in ([], [(1, 1, 0), (2, 0, 1), (2, None, None), (None, 1, 1), (6, 7, 7), (3, 1, 0), (4, 1, 1)]):
        found = scored(docs, spark.createDataFrame(rows, LABELS)).collect()
        assert len(found) == len(odd_docs()) and all(0 <= r.score <= 1 and r.held_out is not None for r in found)
    assert scored(docs_frame(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_clean_rows_keep_their_columns(spark):
    docs = docs_frame(spark)
    kept = toxicity.without_toxic(docs, spark.createDataFrame([], LABELS))
    assert kept.dtypes == docs.dtypes and kept.count() == docs.count()
