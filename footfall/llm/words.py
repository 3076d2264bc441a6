"""Hashes of words and word runs, computed with numpy on a text's UTF-8 bytes.

Words are runs of bytes other than the ASCII white space characters (space and
0x09 to 0x0D); no byte of a longer UTF-8 sequence is one of those, so this
equals splitting the decoded text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BLOCK = 8
_LONG_WORD = 512
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(_BLOCK + 1)], dtype=np.uint64)
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_AGAIN = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = values * _MULTIPLY
    values ^= values >> _SHIFT
    values *= _AGAIN
    values ^= values >> _SHIFT
    return values


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    raw = np.frombuffer(text + b" ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate((np.zeros(1, edges.dtype), edges))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time over all words at once."""
    padded = text + b"\0" * _BLOCK
    blocks = np.ndarray((len(text) + 1,), np.dtype("<u8"), padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(blocks[starts] & _MASKS[np.minimum(lengths, _BLOCK)]) + lengths.view(np.uint64)
    rest, offset = np.flatnonzero(lengths > _BLOCK), _BLOCK
    while len(rest) and offset < _LONG_WORD:
        left = np.minimum(lengths[rest] - offset, _BLOCK)
        hashes[rest] = mix(hashes[rest] ^ (blocks[starts[rest] + offset] & _MASKS[left]))
        offset += _BLOCK
        rest = rest[lengths[rest] > offset]
    for i in rest:
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    return hashes


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by the position of its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= _MULTIPLY
        total += hashes[k : k + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Hashes of the different word shingles of a text, ascending, ASCII letters lower-cased.

    A text with fewer words than a shingle has one shingle, its whole word
    sequence; a text without words has none.
    """
    text = text.lower()
    hashes = word_hashes(text, *word_bounds(text))
    if 0 < len(hashes) < length:
        return mix(run_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return distinct(run_hashes(hashes, length))
