import os
import re

import pytest
from tables import docs_frame, odd_docs

from rivulet.llm import licenses


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def check(found, rows):
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=repr)
    assert got == sorted(((i, *plain(t)) for i, t in rows), key=repr)
    for r in found:
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_match_a_plain_search(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
    check(licenses.scan(docs).collect(), [(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(spark):
    check(licenses.scan(docs_frame(spark)).collect(), [r[:2] for r in odd_docs()])
    assert licenses.scan(docs_frame(spark, [])).count() == 0


def test_notices_survive_small_changes(spark):
    notice = "Permission is hereby granted, free of charge, to any person who obtains a copy of this software"
    rows = [(1, notice), (2, "mit mit license license mit license"), (3, "the gnu general license"), (4, "cc by cc by"),
            (5, "Permission is hereby granted to leave")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].labels == "mit" and found[1].base_labels == "" and found[1].score > 0.8
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (2, 1, 4)
    assert found[3].labels == "" and found[4].n_base == 2 and found[5].labels == ""


def test_notices_of_related_licences_are_told_apart(spark):
    gnu = "Licensed under the GNU {}General Public License version {}"
    rows = [(1, gnu.format("", 3), "gpl-3.0"), (2, gnu.format("", 2), "gpl-2.0"), (3, gnu.format("Lesser ", 3), ""),
            (4, "Licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa-4.0"), (5, "Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
            (6, "Licensed under CC BY-SA 4.0.", "cc-by-sa-4.0"), (7, "Licensed under the Apache License, Version 2.0", "apache-2.0")]
    found = licenses.scan(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")).collect()
    notices = {r.doc_id: ",".join(sorted(set(r.labels.split(",")) - set(r.base_labels.split(",")))) for r in found}
    assert notices == {i: label for i, _, label in rows}


def test_scan_stays_in_the_jvm(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert "Python" not in licenses.scan(docs)._jdf.queryExecution().executedPlan().toString()
