"""Encoding the different pieces of many texts once, and putting whole texts together from them."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import chain

import numpy as np


#: Values of many items in a row, and how many of them belong to each item.
Ragged = tuple[np.ndarray, np.ndarray]


class PieceTable(dict):
    """Numbers pieces as they are met and keeps the encoded values of each.

    ``encode`` turns a list of new pieces into their values. The table
    starts anew once it holds ``limit`` pieces, so its memory stays bounded; it
    only saves work and has no effect on results. A worker process keeps its
    table between tasks.
    """

    def __init__(self, encode: Callable[[list], Ragged], dtype: type, limit: int = 600_000):
        super().__init__()
        self.encode, self.limit, self.dtype = encode, limit, dtype
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[Hashable] = []
        self.starts = np.zeros(1, np.int64)
        self.values = np.zeros(0, self.dtype)

    def __missing__(self, piece: Hashable) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def join(self, texts: list[list]) -> Ragged:
        """The values of each text's pieces, one after the other."""
        if len(self) > self.limit:
            self._reset()
        counts = np.array([len(pieces) for pieces in texts], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if self.new:
            values, lengths = self.encode(self.new)
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)))
            self.values = np.concatenate((self.values, values)).astype(self.dtype, copy=False)
            self.new = []
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        values = self.values[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return values, np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])
