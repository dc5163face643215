import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tables import docs_frame, odd_docs, words

from rivulet.llm import near_dedup
from rivulet.llm.components import components
from rivulet.llm.words import labelled, shingles, spaced, word_hashes


def grams(text):
    return labelled(shingles(word_hashes(spaced((text or "").encode()))))


def test_words_are_runs_without_case():
    one = word_hashes("Été, in  THE\nsun-light 42!".encode())
    other = word_hashes("Été in the sun light 42".encode())
    assert len(one) == 6 and (one == other).all()
    assert len(word_hashes(None)) == len(word_hashes(b" ,. ")) == 0
    long = " ".join(words(200_000, 5)).encode()
    assert len(word_hashes(long)) == 200_000


def test_shingles_match_python_tuples():
    text = " ".join(Counter(words(500, 3)).elements()) + " a b c d e a b c d e a b c d e"
    tokens = text.split()
    want = len({tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)})
    found = shingles(word_hashes(text.encode()))
    assert len(found) == len(tokens) - 4 and len(np.unique(found)) == want
    assert len(np.unique(labelled(found))) == len(found)


def test_similarity_counts_aligned_shingles():
    base = words(200, 1)
    assert near_dedup.similarity(grams(" ".join(base)), grams(" ".join(base))) == 1.0
    edited = base[:100] + ["new"] + base[101:]
    assert near_dedup.similarity(grams(" ".join(base)), grams(" ".join(edited))) == 191 / 201
    swapped = base[100:] + base[:100]
    assert near_dedup.similarity(grams(" ".join(base)), grams(" ".join(swapped))) < 0.8


def test_odd_rows(spark):
    found = near_dedup.near_duplicates(docs_frame(spark)).collect()
    assert len(found) == len(odd_docs())
    groups = defaultdict(list)
    for r in found:
        groups[r.keep_id if r.keep_id is not None else (r.group_size, "none")].append(r.doc_id)
    assert sorted(groups[1]) == [1, 2, 3, 3]  # equal and edited copies
    assert sorted(groups[6]) == [6, 7]  # same words
    assert [r.doc_id for r in found if r.keep_id == 4 and not r.kept] in ([5, None], [None, 5])  # no text
    kept = near_dedup.without_near_duplicates(docs_frame(spark))
    assert kept.dtypes == docs_frame(spark).dtypes
    assert kept.count() == sum(r.kept for r in found) == 10


def test_empty_table(spark):
    assert near_dedup.near_duplicates(docs_frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame([*chain, *star, (7, 7)], "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}


def test_no_link_of_the_table_is_lost(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    keep = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(docs).collect()}
    texts = {r.doc_id: grams(r.text) for r in rows}
    holders, common = defaultdict(list), Counter()
    for doc_id, found in texts.items():
        for gram in found.tolist():
            holders[gram].append(doc_id)
    for ids in holders.values():
        common.update(combinations(ids, 2))
    links = [(a, b) for (a, b), n in common.items() if n >= 0.8 * (len(texts[a]) + len(texts[b]) - n)]
    assert len(links) > 50
    assert all(keep[a] == keep[b] for a, b in links)
    # Nothing else is dropped: each dropped document has a link.
    linked = {i for pair in links for i in pair}
    assert {i for i, k in keep.items() if i != k} <= linked


def test_links_within_a_family_of_templated_texts(spark):
    # Made-up texts: 85 % template, and linked pairs that also share most of the rest.
    template, rows = words(340, 1), []
    for pair in range(150):
        own = words(60, 100 + pair)
        rows += [(2 * pair, " ".join(template + own)), (2 * pair + 1, " ".join(template + own[:30] + words(30, 1000 + pair)))]
    texts = {i: grams(text) for i, text in rows}
    assert all(near_dedup.similarity(texts[2 * p], texts[2 * p + 1]) >= 0.8 for p in range(150))
    assert near_dedup.similarity(texts[0], texts[2]) < 0.8
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.keep_id for r in found} == {i: i // 2 * 2 for i in texts}


def test_near_copies_in_scripts_without_spaces_and_with_typographic_marks(spark):
    rng = random.Random(8)
    rows = []
    for number, (first, last) in enumerate([(0x4E00, 0x9FA0), (0x3041, 0x3096), (0x0E01, 0x0E2E)]):
        text = "".join(chr(rng.randint(first, last)) for _ in range(1000))
        rows += [(10 * number, text), (10 * number + 1, text[:500] + chr(first) + text[501:])]
    french = " ".join(f"l'{w}" if i % 9 == 0 else w for i, w in enumerate(words(200, 9)))
    rows += [(30, french), (31, "«\u00a0" + french.replace("'", "\u2019") + "\u00a0»\u2026")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.where("kept").count() == len(rows) // 2
