"""Token ids of the pieces that texts consist of, so that each distinct piece is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class PieceMemo:
    """Ids of pieces, found by the pieces' 64-bit hashes.

    Everything lies in a few arrays of about 20 bytes a piece, as Python workers keep a memo for later
    tasks. Beyond ``most`` pieces only those in use stay.
    """

    def __init__(self, dtype: np.dtype, most: int = 4_000_000) -> None:
        self.most = most
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.tokens = np.zeros(0, dtype)

    def encode(self, hashes: np.ndarray, encode: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces behind each other, and where each piece's ids begin (with the end as last).

        ``encode`` gives the ids of new pieces as bytes. It gets the place of one occurrence of each.
        """
        keys, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            if len(self.keys) + len(keys) > self.most:
                self._keep(at[known])
            self._add(keys[~known], encode(first[~known]))
            at = np.searchsorted(self.keys, keys)
        ends = np.r_[0, np.cumsum(self.sizes[at[piece]], dtype=np.int64)]
        return self.tokens[spread(self.starts[at[piece]], ends)], ends

    def _keep(self, at: np.ndarray) -> None:
        ends = np.r_[0, np.cumsum(self.sizes[at], dtype=np.int64)]
        self.tokens = self.tokens[spread(self.starts[at], ends)]
        self.keys, self.starts, self.sizes = self.keys[at], ends[:-1], self.sizes[at]

    def _add(self, keys: np.ndarray, found: list[bytes]) -> None:
        new = np.frombuffer(b"".join(found), self.tokens.dtype)
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // self.tokens.itemsize
        keys, starts = np.r_[self.keys, keys], np.r_[self.starts, len(self.tokens) + np.cumsum(sizes, dtype=np.int64) - sizes]
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.sizes = keys[order], starts[order], np.r_[self.sizes, sizes][order]
        self.tokens = np.r_[self.tokens, new]


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of consecutive runs: run ``i`` begins at ``starts[i]`` and has ``ends[i + 1] - ends[i]`` places."""
    return np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
