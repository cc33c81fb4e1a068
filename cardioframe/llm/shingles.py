"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from cardioframe.llm.columns import bytes_of, ranges, text_blocks, word_bounds

#: Words in a shingle.
WIDTH = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A number for each byte: one for both cases of a letter, 0 for white space."""
    values = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and those of its inverse."""
    base = 0x9E3779B97F4A7C15
    factors = np.ones((2, n), np.uint64)
    factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
    return np.cumprod(factors[0]), np.cumprod(factors[1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z taken as a-z, and for each text the number of words before it.

    It is the polynomial of the word's bytes, whatever its place; white space adds nothing.
    """
    data, offsets = bytes_of(texts)
    _, starts, before = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    powers, inverse = _powers(1 << (len(data) - 1).bit_length())
    weighted = _BYTES[data]
    weighted *= powers[: len(data)]
    return mixed(np.add.reduceat(weighted, starts) * inverse[starts]), before


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and the n + 1 offsets of the texts in them.

    A text of fewer words than ``width`` has one shingle, its whole sequence; one without words has none.
    Texts are taken in blocks, since the numbers behind each byte need many times its room.
    """
    hashes, offsets = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        found, ends = _block_shingles(block, width)
        hashes.append(found)
        offsets.append(ends[1:] + offsets[-1][-1])
    return np.concatenate(hashes), np.concatenate(offsets)


def _block_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, before = word_hashes(texts)
    count = np.diff(before)
    starts = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = words * factors[0]
    for k in range(1, min(width, len(words))):
        total[:-k] += words[k:] * factors[k]
    short = (count > 0) & (count < width)
    for first, end in zip(before[:-1][short].tolist(), before[1:][short].tolist(), strict=True):
        total[first] = (words[first:end] * factors[: end - first]).sum()
    hashes = mixed(total[ranges(before[:-1], starts)])
    offsets = np.concatenate([[0], np.cumsum(starts)])
    for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][starts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two ascending sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
