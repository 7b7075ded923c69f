"""Hashes of the words of many texts at once, as numpy arrays, for operators on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about so many bytes, so that memory stays small whatever a batch holds.
BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
#: Bytes of words: ASCII digits and letters, and all bytes of characters beyond ASCII.
_IN_WORD = (_BYTES >= 128) | _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """``hashes`` of the words of some texts in order; those of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Word hashes of an Arrow string array, null as the empty text: (number of the first text, words) by blocks of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        after = min(after, len(texts))
        yield first, _hashed(data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first])
        first = after


def _hashed(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = _IN_WORD[data]
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = inside[:-1] & inside[1:]
    goes_on[offsets] = False  # words end with their text
    at = np.flatnonzero(inside)
    if not len(at):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    starts = np.flatnonzero(~goes_on[at])
    lengths = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    hashes = mixed(np.add.reduceat(_LOWERED[data[at]] * _powers(int(lengths.max()))[place], starts))
    return Words(hashes, np.searchsorted(at[starts], offsets))


def shingle_hashes(words: Words, n: int = SHINGLE_WORDS) -> Words:
    """Hashes of all runs of ``n`` words; a text of fewer words, but not none, has one run of them all."""
    hashes, bounds = words
    if not len(hashes):
        return words
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(_powers(n)):
        total += padded[i:i + len(hashes)] * factor
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))  # words from here to the end of the text
    for short in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[bounds[short]:bounds[short + 1]]
        total[bounds[short]] = (own * _powers(n)[:len(own)]).sum(dtype=np.uint64)
        left[bounds[short]] = n
    whole = left >= n
    return Words(mixed(total[whole]), np.concatenate([[0], np.cumsum(whole)])[bounds])
