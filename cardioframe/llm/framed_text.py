"""Texts kept as independent compressed frames, so that a part is read without the rest.

A text is cut into frames of equal length in code points. Each frame is a zstandard frame
of its own, stored with the number of code points before it.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

#: Code points in a frame.
FRAME = 65_536

FRAMES = "array<struct<start: long, data: binary>>"


@cache
def _codecs():
    """The compressor and decompressor of a worker."""
    import zstandard

    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class FramedText:
    """A text in compressed frames; reading a range opens only the frames that it touches."""

    def __init__(self, frames: list[dict], length: int):
        self.frames, self.length = frames, length
        self._starts = [f["start"] for f in frames]

    @classmethod
    def of(cls, parts: Iterable[str], size: int = FRAME) -> FramedText:
        """The frames of a text that arrives in parts; no more than a frame and a part are held uncompressed."""
        compress = _codecs()[0].compress
        frames, length, held = [], 0, ""
        for part in parts:
            held += part
            at = 0
            while len(held) - at >= size:
                frames.append({"start": length, "data": compress(held[at : at + size].encode())})
                length, at = length + size, at + size
            held = held[at:]
        if held:
            frames.append({"start": length, "data": compress(held.encode())})
        return cls(frames, length + len(held))

    def read(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The code points from ``start`` to ``end``, frame by frame."""
        end = self.length if end is None else end
        if start < end:
            for frame in self.frames[bisect.bisect_right(self._starts, start) - 1 : bisect.bisect_left(self._starts, end)]:
                yield _codecs()[1].decompress(frame["data"]).decode()[max(start - frame["start"], 0) : end - frame["start"]]

    def find(self, word: str, start: int = 0) -> int:
        """Place of the first ``word`` at or after ``start``, also across frames; -1 if there is none."""
        held, at = "", start
        for part in self.read(start):
            held += part
            if (found := held.find(word)) >= 0:
                return at + found
            keep = min(len(word) - 1, len(held))
            at, held = at + len(held) - keep, held[len(held) - keep :]
        return -1


def sha256(parts: Iterable[str]) -> str:
    """Lowercase hex digest of a text that arrives in parts."""
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part.encode())
    return digest.hexdigest()
