"""Hashes of the words of a text, computed on its UTF-8 bytes in bulk.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters count without
case.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

WINDOW = 1 << 20  # bytes hashed at once; a longer text is cut between words
SHINGLE = 5

_BYTES = np.arange(256)
IS_WORD = ((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
           | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))
_BASE = 0x9E3779B97F4A7C15
_FOLDED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_VALUES = np.where(IS_WORD, mix(_FOLDED.astype(np.uint64) + np.uint64(1)), np.uint64(0))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for every place in a window."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(WINDOW, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _hash_window(data: np.ndarray, first: int | None) -> np.ndarray:
    word = IS_WORD[data]
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    if len(word) and word[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers()
    values = _VALUES[data] * up[:len(data)]
    if first is None:
        sums = np.add.reduceat(values, starts)
    else:
        stops = np.minimum(starts + first, np.append(starts[1:], len(data)))
        sums = np.add.reduceat(np.append(values, np.uint64(0)), np.stack((starts, stops), axis=1).ravel())[::2]
    return mix(sums * down[starts])


# UTF-8 bytes of marks outside ASCII: Latin-1 signs, typographic marks, CJK and full-width punctuation.
_MARKS = (rb"\xc2[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
          rb"|\xef\xbc[\x81-\x8f\x9a-\xa0]|\xef\xbd[\x9b-\xa5]")
# The same for characters of scripts without spaces: Thai and Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xb3][\x80-\xbf]{2}"
_FIRST = re.compile(rb"[\xc2\xe0-\xf0]")
_APART = re.compile(rb"(?:" + _MARKS + rb")|(" + _UNSPACED + rb")")


def spaced(text: bytes | None) -> bytes:
    """A UTF-8 text with marks outside ASCII as spaces, and spaces around each character of scripts that have none."""
    text = text or b""
    return text if _FIRST.search(text) is None else _APART.sub(lambda found: b" " + found[1] + b" " if found[1] else b" ", text)


def word_hashes(text: bytes | None, first: int | None = None) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; with ``first``, of only so many bytes
    of each word. A run of over ``WINDOW`` word bytes counts as several words."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if len(data) <= WINDOW:
        return _hash_window(data, first)
    parts, at = [], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~IS_WORD[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        parts.append(_hash_window(data[at:end], first))
        at = end
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return mix(total)


def labelled(grams: np.ndarray) -> np.ndarray:
    """``grams`` made distinct: the n-th occurrence of a value gets a hash of value and n."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(grams) else np.empty(0, bool)
    if first.all():
        return grams
    at = np.arange(len(grams))
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    out = np.empty_like(grams)
    out[order] = np.where(occurrence > 0, mix(ranked + occurrence.astype(np.uint64) * np.uint64(_BASE)), ranked)
    return out


def among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def distinct(values: np.ndarray) -> int:
    """The number of different values."""
    ranked = np.sort(values)
    return int(np.count_nonzero(ranked[1:] != ranked[:-1])) + 1 if len(ranked) else 0
