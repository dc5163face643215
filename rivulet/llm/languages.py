"""The languages of a text, as a mixture.

A text is taken as drawn from several languages, each with its own frequencies of short runs of
letters. Expectation-maximisation finds the languages' shares; a language only joins the mixture
if the text becomes so much likelier that this outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.labels import fold
from rivulet.session import ship_package

FOLDS, HELD_OUT = 3, 1
SAMPLE = 2_000  # texts learned from for each language, or all if there are fewer
UNKNOWN = "und"
LONGEST = 4  # bytes of a run
SLOTS = 1 << 15  # counters of runs
PENALTY = 12.0  # what a further language must add to the log-likelihood, times the logarithm of the text's runs
STEPS = 20  # of expectation-maximisation at most
_WINDOW = 1 << 20  # characters read at once
_DRAWS = 1 << 20

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A))


def runs(text: str) -> np.ndarray:
    """How often runs of up to ``LONGEST`` bytes of a text fall into each slot; other signs than letters count as one space."""
    total = np.zeros(SLOTS, dtype=np.int64)
    for start in range(0, len(text), _WINDOW):
        data = np.frombuffer(f" {text[start:start + _WINDOW].lower()} ".encode(), dtype=np.uint8)
        letter = _LETTER[data]
        kept = letter | np.append(True, letter[:-1])
        data = np.where(letter, data, 0x20)[kept].astype(np.uint32)
        run = np.zeros(len(data), dtype=np.uint32)
        for size in range(1, LONGEST + 1):
            run = (run[:len(data) - size + 1] << np.uint32(8)) | data[size - 1:]
            mixed = (run + np.uint32(size)) * np.uint32(0x9E3779B1)
            total += np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(17), minlength=SLOTS)
    return total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            totals[lang] = totals.get(lang, 0) + runs(text)
    for lang, total in totals.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["lang", "slot", "n"])


@dataclass
class LanguageModel:
    """The languages known and the probability of each slot in them."""

    names: list[str]
    chances: np.ndarray

    def _shares(self, chances: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
        """The likeliest shares of some languages, and the log-likelihood."""
        for _ in range(STEPS):
            parts = shares[:, None] * chances
            now = (parts / parts.sum(axis=0)) @ counts / counts.sum()
            moved, shares = np.abs(now - shares).max(), now
            if moved < 0.001:
                break
        return shares, float(np.log(shares @ chances) @ counts)

    def mixture(self, text: str | None) -> dict[str, float]:
        """The languages of a text with their shares; none for a text without letters."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return {}
        counts = runs(text)
        slots = np.flatnonzero(counts)
        chances, counts = self.chances[:, slots], counts[slots]
        alone = np.log(chances) @ counts
        chosen = [int(alone.argmax())]
        shares, reached = np.ones(1), float(alone.max())
        while len(chosen) < len(self.names):
            rise = (chances / (shares @ chances[chosen])) @ counts  # how fast a language's first share would help
            rise[chosen] = 0
            more = [*chosen, int(rise.argmax())]
            found, likelihood = self._shares(chances[more], counts, np.append(shares * 0.8, 0.2))
            if likelihood - reached <= PENALTY * np.log(counts.sum()):
                break
            chosen, shares, reached = more, found, likelihood
        return {self.names[i]: float(share) for i, share in zip(chosen, shares, strict=True)}

    def named(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = [], []
            for text in batch.column("text"):
                found = self.mixture(text.as_py()) or {UNKNOWN: 0.0}
                name = min(found, key=lambda lang: (-found[lang], lang))
                names.append(name)
                shares.append(min(1.0, found[name]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn every language from about ``sample`` documents outside the held-out fold."""
    ship_package(docs.sparkSession)
    known = docs.where((fold(FOLDS) != HELD_OUT) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    # Few rows: the model holds SLOTS counters for each language as well.
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_DRAWS)) * F.col("size") < F.lit(_DRAWS) * sample
    texts = known.join(F.broadcast(sizes), "lang").where(drawn)
    counts = texts.select("lang", "text").mapInArrow(_counted, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    totals = np.full((len(names), SLOTS), 0.5)
    totals[np.searchsorted(names, found["lang"].to_pylist()) if names else [], found["slot"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(names, totals / totals.sum(axis=1, keepdims=True))


def languages(docs: DataFrame) -> DataFrame:
    """The main language of every row of ``docs``, learned from their own ``lang``.

    Whole texts are read. ``score`` is the language's share of the text. Texts that are null or hold
    no letters are ``und`` with score 0, as are all if there is nothing to learn from. ``held_out``
    marks the fold that is never learned from; documents without an id are in it. An empty table
    gives an empty result, and columns other than ``doc_id``, ``text`` and ``lang`` are ignored.

    Result: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    model = train(docs)
    held = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(True)).alias("held_out")
    return docs.select("doc_id", held, "text").mapInArrow(model.named, "doc_id bigint, held_out boolean, lang_pred string, score double")
