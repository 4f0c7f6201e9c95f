"""Tables of 64-bit hashes in which one row holds all that a bucket has from one place.

Millions of small rows cost far more to shuffle than the same numbers in a few
arrays.  Buckets are ranges of hashes, so sorted hashes lie bucket by bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BUCKET_BYTES = 16_000_000  # of text for each bucket; what a bucket holds grows with neither corpus nor cluster


def buckets_for(text_bytes: int, each: int = BUCKET_BYTES) -> int:
    """How many buckets a corpus of this size is dealt to, by the bytes of text for ``each``."""
    return max(1, -(-text_bytes // each))


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted ``hashes``, and where the last one ends."""
    starts = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, starts), [len(hashes)]]).astype(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: the lowest bytes of all, then their second ones, and so on, compressed; the high ones are mostly alike."""
    if not len(numbers):
        return b""
    by_place = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + pa.compress(by_place.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of :func:`packed`."""
    if not data:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    by_place = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little") * width, "zstd"), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(by_place.T).view(kind).ravel()
