"""Words of an Arrow text column as positions and 64-bit hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

HASHED_BYTES = 250_000  # of text whose words are hashed at a time; only memory depends on it

# Classes of bytes: 0 separates words; a word is a run of one other class.
WHITESPACE = np.ones(256, np.uint8)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = 0


class Words(NamedTuple):
    """Words of several texts: ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def parts(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``max_bytes`` each, whole texts only; one empty range for none."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    group = np.cumsum(sizes) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    yield from ((int(a), int(b)) for a, b in zip(edges[:-1], edges[1:]))


def split_words(texts: pa.Array, classes: np.ndarray = WHITESPACE) -> Words:
    """Find the words of each text; ASCII capitals become small letters, a null text is empty."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = LOWER[np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)]
    kind = classes[data]
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    edge = np.concatenate([[0], edge, [len(data)]])
    word = kind[edge[:-1]] > 0
    start, end = edge[:-1][word], edge[1:][word]
    texts_end = np.cumsum([1, *(len(t) + 1 for t in raw)])
    return Words(data, start, end, np.searchsorted(start, texts_end - 1))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return (np.multiply.accumulate(np.full(n, _BASE)), np.multiply.accumulate(np.full(n, _UNBASE)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def running_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total, down`` such that ``(total[b] - total[a]) * down[a]`` depends only on the bytes ``a:b``."""
    up, down = _powers(1 << max(16, len(data).bit_length()))
    with np.errstate(over="ignore"):
        total = np.empty(len(data) + 1, np.uint64)
        total[0] = 0
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return total, down


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands.

    A running sum of byte times power makes each word one subtraction, so the
    cost is a few operations a byte and none a word.  It starts anew every
    ``HASHED_BYTES``, as it takes many times the room of the text.
    """
    hashes = np.empty(len(words.start), np.uint64)
    edges = np.flatnonzero(np.diff(words.start // HASHED_BYTES)) + 1
    for a, b in zip([0, *edges], [*edges, len(hashes)]):
        if a == b:
            continue
        begin = words.start[a]
        start, end = words.start[a:b] - begin, words.end[a:b] - begin
        total, down = running_hashes(words.data[begin: words.end[b - 1]])
        with np.errstate(over="ignore"):
            hashes[a:b] = (total[end] - total[start]) * down[start]
    return mixed(hashes)
