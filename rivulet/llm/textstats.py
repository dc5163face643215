"""Dense features of a text, for the classifiers.

Counts are taken on the UTF-8 bytes and the hashed words of a whole text, in bulk.
"""

from __future__ import annotations

import numpy as np

from rivulet.llm.words import IS_WORD, distinct, shingles, word_hashes

#: Features of ``surface``, in order.
SURFACE = ("length", "word_length", "capitals", "digits", "marks", "calls", "signs", "inner_signs", "bars", "lines",
           "repeated_words", "repeated_shingles")

_BYTES = np.arange(256)
_CLASSES = np.zeros((256, 8), dtype=bool)
_CLASSES[:, 0] = IS_WORD & (_BYTES & 0xC0 != 0x80)  # letters and digits, once for each character
_CLASSES[:, 1] = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_CLASSES[:, 2] = (_BYTES >= 0x30) & (_BYTES <= 0x39)
for _column, _signs in ((3, ".,;:?'\"()-"), (4, "!"), (5, "#$%&*@^~_=+<>\\/[]{}"), (6, "|"), (7, "\n")):
    _CLASSES[[ord(c) for c in _signs], _column] = True


def surface(text: bytes, words: np.ndarray) -> np.ndarray:
    """Rates of character classes, and how often words and five-word runs come back."""
    data = np.frombuffer(text, dtype=np.uint8)
    letters, capitals, digits, marks, calls, signs, bars, lines = np.bincount(data, minlength=256) @ _CLASSES.astype(np.int64)
    if not len(words):
        return np.array([0.0] * 4 + [marks > 0, calls > 0, signs > 0, 0, bars > 0, 0, 0, 0], dtype=np.float64)
    count, characters = len(words), max(int(letters), 1)
    odd = ~IS_WORD[data] & (data != 0x20) & (data != 0x0A)
    inner = np.count_nonzero(odd[1:-1] & IS_WORD[data[:-2]] & IS_WORD[data[2:]]) if len(data) > 2 else 0
    grams = shingles(words)
    return np.array([
        np.log1p(count), letters / count, capitals / characters, digits / characters, marks / count, calls / count, signs / count,
        inner / count, bars / count, lines / count, 1 - distinct(words) / count, 1 - distinct(grams) / len(grams)])


def read(text: str | bytes | None) -> tuple[bytes, np.ndarray]:
    """The text's UTF-8 bytes and word hashes."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data, word_hashes(data)

