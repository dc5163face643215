"""Double-array tries over word hashes, walked from many positions of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = 4  # of a word's number in the alphabet, read by one step of a walk
_WIDTH = 1 << _BITS


@dataclass
class Trie:
    """Phrases of equally many words: from a state, digit ``d`` leads to place ``base + d`` if that is its own.

    A word is a few digits, so a state has few children, however many words may follow a phrase.
    """

    alphabet: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    depth: int

    @staticmethod
    def _shifts(alphabet: np.ndarray) -> range:
        return range((max((len(alphabet) - 1).bit_length(), 1) - 1) // _BITS * _BITS, -1, -_BITS)

    @classmethod
    def of(cls, phrases: np.ndarray) -> Trie:
        """A trie of distinct phrases, one per row of word hashes; none of them may be empty."""
        alphabet, labels = np.unique(phrases, return_inverse=True)
        labels = labels.reshape(phrases.shape)
        node, count = np.zeros(len(phrases), dtype=np.int64), 1
        parents, digits = [np.array([-1])], [np.array([0])]
        for column in labels.T:
            for shift in cls._shifts(alphabet):
                edges, child = np.unique(node * _WIDTH + (column >> shift & _WIDTH - 1), return_inverse=True)
                parents.append(edges // _WIDTH)
                digits.append(edges % _WIDTH)
                node, count = child + count, count + len(edges)
        parent, digit = np.concatenate(parents), np.concatenate(digits)

        # States with several children have a block of places each; lone children fill the gaps.
        children = np.bincount(parent[1:], minlength=count)
        several = children > 1
        base = np.where(several, np.cumsum(several) * _WIDTH, 0)
        place = np.where(several[parent], base[parent] + digit, 0)
        place[0] = 0
        lone = np.flatnonzero(children[parent] == 1)
        lone = lone[lone > 0]
        taken = np.zeros((np.count_nonzero(several) + 1) * _WIDTH + len(lone), dtype=bool)
        taken[:_WIDTH] = taken[place] = True
        place[lone] = np.flatnonzero(~taken)[:len(lone)]
        base[parent[lone]] = place[lone] - digit[lone]

        bases = np.zeros(len(taken) + _WIDTH, dtype=np.int32)
        owner = np.full(len(bases), -1, dtype=np.int32)
        bases[place] = base
        owner[place[1:]] = place[parent[1:]]
        return cls(alphabet, bases, owner, phrases.shape[1])

    def walk(self, words: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The state reached by the phrase that starts at each position, or at those in ``at``; -1 where none does.

        The states of all positions advance together, one word at a time.
        """
        at = np.arange(len(words)) if at is None else at
        reached = np.full(len(at), -1, dtype=np.int64)
        which = np.flatnonzero(at + self.depth <= len(words))
        state = np.zeros(len(which), dtype=np.int64)
        for step in range(self.depth):
            word = words[at[which] + step]
            label = np.minimum(np.searchsorted(self.alphabet, word), len(self.alphabet) - 1)
            known = self.alphabet[label] == word
            which, state, label = which[known], state[known], label[known]
            for shift in self._shifts(self.alphabet):
                following = self.base[state] + (label >> shift & _WIDTH - 1)
                known = self.owner[following] == state
                which, state, label = which[known], following[known], label[known]
        reached[which] = state
        return reached
