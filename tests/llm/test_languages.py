import os
from zlib import crc32

from tables import docs_frame, odd_docs

from rivulet.llm import languages

# Made-up sentences in three languages.
SENTENCES = {
    "en": "the river runs through the old town and the people walk along its banks when the weather is fine",
    "de": "der fluss fließt durch die alte stadt und die leute gehen an seinen ufern spazieren wenn das wetter schön ist",
    "fr": "la rivière traverse la vieille ville et les gens se promènent sur ses rives quand il fait beau temps",
}


def held_out(doc_id):
    return doc_id is None or crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_languages_are_found(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = languages.languages(docs).collect()
    assert len(found) == len(lang) and all(0 <= r.score <= 1 and r.held_out == held_out(r.doc_id) for r in found)
    unseen = [r for r in found if r.held_out and lang[r.doc_id] is not None]
    assert sum(r.lang_pred == lang[r.doc_id] for r in unseen) >= 0.98 * len(unseen)


def test_shares_of_a_mixed_text(spark):
    rows = [(i, " ".join(text.split()[i % 7:]), lang, "a", 0) for i in range(60) for lang, text in SENTENCES.items()]
    model = languages.train(docs_frame(spark, rows))
    assert model.names == ["de", "en", "fr"]
    for lang, text in SENTENCES.items():
        assert model.mixture(text) == {lang: 1.0}
    mixed = model.mixture(f"{SENTENCES['en']}. " * 3 + SENTENCES["fr"])
    assert set(mixed) == {"en", "fr"} and 0.65 < mixed["en"] < 0.85
    assert model.mixture("12 + 3 = ?") == model.mixture("") == model.mixture(None) == {}


def test_odd_rows(spark):
    found = languages.languages(docs_frame(spark)).collect()
    assert len(found) == len(odd_docs())
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (4, 5, 8))
    assert {r.lang_pred for r in found} <= {"en", "ja", "und"} and all(r.held_out == held_out(r.doc_id) for r in found)
    unlabelled = docs_frame(spark, [(1, "some text", None, "a", 1)])
    assert [tuple(r) for r in languages.languages(unlabelled).collect()] == [(1, held_out(1), "und", 0.0)]
    assert languages.languages(docs_frame(spark, [])).count() == 0
