"""Quality scores learned from trusted good texts and unlabelled ones.

The classifier minimises the non-negative unbiased risk: unlabelled texts count as bad, and the
good ones among them are taken out again by what the trusted texts say, given the share of good
texts. The part of the risk that stands for bad texts is kept from falling below zero, where
it would only fit the sample. The share of good texts is itself estimated from both kinds, so no bad
text has to be labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rivulet.llm.labels import fold, training_texts
from rivulet.llm.textstats import read, surface
from rivulet.session import ship_package

FOLDS, HELD_OUT = 5, 0
GOOD = 0.3
SAMPLE = 10_000  # labels used at most, and unlabelled documents drawn
HIDDEN, STEPS, RATE = 12, 300, 0.04


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([surface(*read(text)) for text in texts], dtype=object)


@dataclass
class QualityModel:
    """One hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def raw(self, features: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.weights
        scaled = np.clip((features - self.centre) / self.scale, -5, 5)
        return np.tanh(scaled @ inner + bias) @ outer + last

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            return pd.Series(1 / (1 + np.exp(-self.raw(np.stack([surface(*read(t)) for t in texts])))))
        return scored(text)


def fit(good: np.ndarray, unlabelled: np.ndarray, share: float) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; ``share`` is that of good texts."""
    rng = np.random.default_rng(1)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    model = QualityModel(centre, scale, [rng.standard_normal((good.shape[1], HIDDEN)) / np.sqrt(good.shape[1]),
                                         np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)])
    rows = np.clip((np.concatenate((good, unlabelled)) - centre) / scale, -5, 5)
    trusted = np.arange(len(rows)) < len(good)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, STEPS + 1):
        inner, bias, outer, last = model.weights
        hidden = np.tanh(rows @ inner + bias)
        raw = hidden @ outer + last
        chance = 1 / (1 + np.exp(-raw))
        as_bad = np.logaddexp(0, raw)
        bad_risk = as_bad[~trusted].mean() - share * as_bad[trusted].mean()
        # Slopes of the risk by the raw scores: trusted texts as good, then the part for bad texts.
        slope = np.where(trusted, -share * (1 - chance) / len(good), 0.0)
        bad_slope = np.where(trusted, -share * chance / len(good), chance / len(unlabelled))
        slope = slope + bad_slope if bad_risk >= 0 else -bad_slope
        back = np.outer(slope, outer) * (1 - hidden**2)
        slopes = [rows.T @ back + 1e-4 * inner, back.sum(axis=0), hidden.T @ slope + 1e-4 * outer, np.array([slope.sum()])]
        for i, (mean, square) in enumerate(moments):
            mean += 0.1 * (slopes[i] - mean)
            square += 0.001 * (slopes[i]**2 - square)
            model.weights[i] = model.weights[i] - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A first model ranks texts after half of both kinds. Above any score, the unlabelled texts of the other
    half hold at least the share times the good ones found there. The tightest such bound, with room for
    chance in small samples, is where hardly any bad text is left.
    """
    if len(good) < 4 or len(unlabelled) < 4:
        return 0.5
    model = fit(good[::2], unlabelled[::2], 0.5)
    trusted, mixed = np.sort(model.raw(good[1::2])), np.sort(model.raw(unlabelled[1::2]))
    above = 1 - np.arange(len(trusted)) / len(trusted)
    ratio = (1 - np.searchsorted(mixed, trusted) / len(mixed)) / above
    doubt = (np.sqrt(1 / len(trusted)) + np.sqrt(1 / len(mixed))) / above
    return float(np.clip(ratio[(ratio + doubt).argmin()], 0.01, 0.99))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Learn from the good ones of at most ``sample`` labels outside the held-out fold and from as many
    unlabelled documents. None without good texts."""
    ship_package(docs.sparkSession)
    learn = fold(FOLDS) != HELD_OUT
    texts = training_texts(docs, labels, "quality", learn, sample, unlabelled=sample)
    rows = texts.select("label", _features("text").alias("features")).toPandas()
    if not (rows["label"] == 1).any() or not rows["label"].isna().any():
        return None
    of = lambda kind: np.stack(rows["features"][kind].to_list())
    rows = rows.sample(frac=1, random_state=1)
    good, unlabelled = of(rows["label"] == 1), of(rows["label"].isna())
    return fit(good, unlabelled, good_share(good, unlabelled))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Whole texts are scored, null as an empty one. ``held_out`` marks the fold whose labels are
    never learned from; documents without an id are in it. Without any good text to learn from,
    every score is 0.5. An empty table gives an empty result.
    """
    model = train(docs, labels)
    score = model.score(F.col("text")) if model else F.lit(0.5)
    return docs.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(True)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))
