"""Small tables with odd rows for the operator tests. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(count)]


def odd_docs() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows, ids and texts."""
    base = words(300, 1)
    edited = base[:150] + ["changed"] + base[151:]
    return [
        (1, " ".join(base), "en", "a", 1), (2, " ".join(edited), "en", "a", 1), (3, " ".join(base), "en", "b", 1),
        (3, " ".join(base), "en", "b", 1), (4, "", "en", "b", 0), (5, None, None, None, None), (None, "no id", "en", "c", 5),
        (None, None, None, None, None), (6, "one", "en", "a", 3), (7, "ONE!", "en", "é", 4), (8, "?!", "en", "a", 2),
        (9, " ".join(words(40_000, 2)), "en", "a", 1), (10, "x" * 300_000, "en", "z", 1), (11, "日本語 テキスト 🙂\n\n  \t end  ", "ja", "é", 1),
        (12, "Under the MIT License; see CC-BY, the  GNU\nGeneral Public License. mit license", "en", "a", 1),
        (12, "repeated id", "en", "a", 1),
    ]


def docs_frame(spark, rows=None):
    """The rows with further columns whose names the operators use themselves."""
    table = spark.createDataFrame(odd_docs() if rows is None else rows, DOCS)
    return table.selectExpr("*", "1 AS _row", "'x' AS digest", "2 AS node", "3 AS kept", "4 AS size", "5 AS _copies", "6 AS _metadata")
