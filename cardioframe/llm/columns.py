"""Views of Arrow text columns as flat byte arrays, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one vectorised step works on.
BLOCK_BYTES = 500_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a text column of about ``limit`` bytes each; a longer text is a slice of its own."""
    _, offsets = bytes_of(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if ends is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of the adjoining pieces of ``data`` that ``offsets`` marks; nothing is copied."""
    kind = kind or pa.large_binary()
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between ASCII white space: which bytes are in words, where words start, and for
    each text the number of words before it (n + 1 counts)."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inside = offsets[:-1][offsets[:-1] < len(data)]
    first[inside] = solid[inside]
    starts = np.flatnonzero(first)
    return solid, starts, np.searchsorted(starts, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between ASCII white space: their bytes without the white space, the offsets of
    the words in them, and for each text the number of words before it (n + 1 counts)."""
    solid, starts, before = word_bounds(data, offsets)
    packed = data[solid]
    places = np.cumsum(solid, dtype=np.int64)[starts] - 1 if len(starts) else np.zeros(0, np.int64)
    return packed, np.append(places, len(packed)), before


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every (start, length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def parts_at_space(texts: pa.Array, limit: int = BLOCK_BYTES) -> tuple[pa.Array, np.ndarray]:
    """The same bytes with long texts cut at white space into parts of about ``limit`` bytes.

    Also the n + 1 counts of parts before each text. A part is longer only where a single word is.
    """
    data, offsets = bytes_of(texts)
    cuts = []
    for text in np.flatnonzero(np.diff(offsets) > limit).tolist():
        at, end = int(offsets[text]) + limit, int(offsets[text + 1])
        while at < end:
            spaces = np.flatnonzero(_SPACE[data[at : min(at + 4096, end)]])
            if len(spaces):
                cuts.append(at + int(spaces[0]))
                at = cuts[-1] + limit
            else:
                at += 4096
    bounds = np.sort(np.concatenate([offsets, np.array(cuts, np.int64)]))
    before = np.arange(len(offsets)) + np.searchsorted(np.array(cuts, np.int64), offsets)
    return strings(data, bounds), before
