"""Byte pair merges of many short words side by side.

Words of one length form a table with a column for each token. In each round every word
makes its next merge, the one of lowest rank and of these the leftmost, so all of them lose one
token at a time and the table stays full. A word that has no merge left leaves it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

#: Longer words take too many rounds.
LONGEST = 32

_NONE = np.iinfo(np.int32).max


class Merges:
    """The merges of a vocabulary.

    `ranks` has the rank of each pair of tokens that can merge, as ``left << 32 | right``, and
    `made` the token that comes of each rank. `first` has the token of each byte, and `last`
    those of a word's last byte, where a vocabulary tells them apart."""

    def __init__(self, ranks: Mapping[int, int], made: np.ndarray, first: np.ndarray, last: np.ndarray | None = None):
        self.pairs = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[p] for p in self.pairs.tolist()], np.int32)
        self.made, self.first, self.last = made, first, first if last is None else last
        self.inner, self.final = (self.rank_of(self.first[:, None], right[None, :]) for right in (self.first, self.last))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.full(np.broadcast_shapes(left.shape, right.shape), _NONE, np.int32)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def replay(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, packed as little-endian unsigned 32-bit numbers. No word may be empty."""
        found: list[bytes] = [b""] * len(words)
        of_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            of_length.setdefault(len(word), []).append(i)
        for length, own in of_length.items():
            letters = np.frombuffer(b"".join([words[i] for i in own]), np.uint8).reshape(-1, length)
            for rows, ids in self._rounds(letters):
                packed, size = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, row in enumerate(rows.tolist()):
                    found[own[row]] = packed[k * size : (k + 1) * size]
        return found

    def _rounds(self, letters: np.ndarray):
        """(rows, their ids) for the words that are done after each round."""
        rows, tokens = np.arange(len(letters)), self.first[letters]
        tokens[:, -1] = self.last[letters[:, -1]]
        ranks = self.inner[letters[:, :-1], letters[:, 1:]]
        if letters.shape[1] > 1:
            ranks[:, -1] = self.final[letters[:, -2], letters[:, -1]]
        while len(rows) and tokens.shape[1] > 1:
            every = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            lowest = ranks[every, at]
            merges = lowest != _NONE
            if not merges.all():
                yield rows[~merges], tokens[~merges]
                rows, tokens, ranks, at, lowest = (x[merges] for x in (rows, tokens, ranks, at, lowest))
                every = np.arange(len(rows))
            tokens[every, at] = self.made[lowest]
            tokens, ranks = _without(tokens, at + 1), _without(ranks, at)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                where = side[has]
                ranks[has, where] = self.rank_of(tokens[has, where], tokens[has, where + 1])
        if len(rows):
            yield rows, tokens


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The table with one cell of each row taken out."""
    kept = np.ones(table.shape, bool)
    kept[np.arange(len(table)), column] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)
