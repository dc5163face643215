"""Toxicity scores from gradient-boosted trees over dense features, calibrated isotonically.

A lexicon of words and word beginnings that mark toxic texts is learned from the labelled
sample. The trees learn from features that use a lexicon of the other half of the sample, so
they don't trust words that only fit their own rows; a part they haven't seen calibrates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.labels import fold, training_texts
from rivulet.llm.textstats import read, surface
from rivulet.llm.words import among, distinct, mix, word_hashes
from rivulet.session import cut_lineage, ship_package

FOLDS, HELD_OUT = 3, 1
TOXIC = 0.7
SAMPLE = 20_000  # labelled documents used for training at most
LEXICON = 2_000  # words and beginnings at most
STEM = 6  # bytes of a word's beginning
NEAR = 5  # words between a lexicon word and a word that addresses the reader

#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deinen euch euer ihr tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros vuestro")


def _stems(text: bytes | None) -> np.ndarray:
    """Hashes of the words' beginnings, unlike those of whole words."""
    return mix(word_hashes(text, STEM) + np.uint64(1))


def _features(lexicon: np.ndarray):
    """A column function: the dense features of a text."""
    addressed = np.sort(word_hashes(SECOND_PERSON.encode()))

    def of(text: str | None) -> np.ndarray:
        data, words = read(text)
        stems = _stems(data)
        marked = among(stems, lexicon)
        whole = among(words, lexicon)
        insults = np.flatnonzero(whole | marked)
        people = np.flatnonzero(among(words, addressed))
        count = max(len(words), 1)
        aimed = 0
        if len(insults) and len(people):
            after = np.searchsorted(people, insults)
            gaps = np.minimum(np.abs(people[np.minimum(after, len(people) - 1)] - insults), np.abs(people[np.maximum(after - 1, 0)] - insults))
            aimed = np.count_nonzero(gaps <= NEAR)
        own = [np.count_nonzero(whole) / count, np.count_nonzero(marked) / count, distinct(words[whole]),
               distinct(words[marked]), aimed / count, len(people) / count]
        return np.concatenate((own, surface(data, words)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([of(text) for text in texts], dtype=object)

    return features


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column("text").cast(pa.binary())]
        found = [np.unique(np.concatenate((word_hashes(t), _stems(t)))).view(np.int64) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("half"), batch.column("label"), pa.array(found, pa.list_(pa.int64()))], ["half", "label", "words"])


def learn_lexicons(texts: DataFrame) -> list[np.ndarray]:
    """Hashes of words and beginnings whose texts are mostly toxic, by a cautious estimate.

    ``texts`` has ``half`` (0 or 1), ``label`` and ``text``. Gives the lexicons of half 0, of half
    1 and of both.
    """
    words = texts.select("half", "label", "text").mapInArrow(_words_of, "half bigint, label double, words array<bigint>")
    of = lambda half: F.sum(F.when(F.col("half") == half, F.col("label"))) / (F.count(F.when(F.col("half") == half, 1)) + 3)
    words = cut_lineage(words.select("half", "label", F.explode("words").alias("word")).groupBy("word").agg(
        of(0).alias("first"), of(1).alias("second"), (F.sum("label") / (F.count("*") + 3)).alias("both")).where(
        "greatest(first, second, both) >= 0.4"))
    lexicons = []
    for share in ("first", "second", "both"):
        found = words.where(F.col(share) >= 0.4).orderBy(F.col(share).desc(), "word").limit(LEXICON).collect()
        lexicons.append(np.sort(np.array([r.word for r in found], dtype=np.int64).view(np.uint64)))
    return lexicons


@dataclass
class ToxicityModel:
    """A trained scorer; without trees (too few labels to learn from) it gives one score to all."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, text: str = "text") -> tuple[DataFrame, Column]:
        """``docs`` packed as column ``doc``, and the score (0 to 1) as an expression over it."""
        packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        if self.trees is None:
            return packed, F.lit(self.share)
        rows = packed.withColumn("features", array_to_vector(_features(self.lexicon)(F.col(f"doc.`{text}`"))))
        rows = self.calibration.transform(self.trees.transform(rows))
        return rows, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated")))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)
    texts = training_texts(docs, labels, "toxic", fold(FOLDS) != HELD_OUT, sample)
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8))).withColumn("half", F.col("part") % 2)
    first, second, lexicon = learn_lexicons(texts)
    rows = [texts.where(F.col("half") == half).select("label", "part", array_to_vector(_features(other)("text")).alias("features"))
            for half, other in ((0, second), (1, first))]
    rows = cut_lineage(rows[0].union(rows[1]))
    grown, held = rows.where("part < 6"), rows.where("part >= 6")
    counts = [frame.agg(F.count("*"), F.sum("label")).first() for frame in (grown, held)]
    if any(not toxic or toxic == n for n, toxic in counts):
        n, toxic = sum(n for n, _ in counts), sum(toxic or 0 for _, toxic in counts)
        return ToxicityModel(lexicon, None, None, toxic / n if n else 0.0)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(grown)
    calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="calibrated").fit(
        trees.transform(held).select("label", "probability"))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Whole texts are scored, null as an empty one. ``held_out`` marks the fold whose labels are
    never learned from; documents without an id are in it. Too few labels of one kind give every
    document the share of toxic ones as its score. An empty table gives an empty result.
    """
    rows, score = train(docs, labels).score(docs.select("doc_id", "text"))
    return rows.select("doc.doc_id", score.alias("score")).select(
        "doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored as toxic, with the same columns."""
    rows, score = train(docs, labels).score(docs)
    return rows.where(score < TOXIC).select("doc.*")
