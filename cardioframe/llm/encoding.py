"""Token ids and token counts of text columns, as the tokenizers library gives them.

A text is cut before white space that follows other text. No token crosses such a
place, in byte-level and in word-end vocabularies alike, so the pieces can be encoded
on their own, long texts need no special path, and each distinct piece of a batch goes
through the library once.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import _SPACE, BLOCK_BYTES, bytes_of, ranges, strings, text_blocks

#: Distinct texts that a worker remembers, in each of two generations.
REMEMBERED = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of each piece: where a text begins, and where ASCII white space follows other text.

    White space outside ASCII belongs to the same run as the white space after it, so
    there is no cut behind it.
    """
    space = _SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    wide = at[data[at - 1] >= 0x80]
    wide = wide[wide >= 2]
    one, two, three = data[wide - 1], data[wide - 2], data[np.maximum(wide - 3, 0)]
    unsure = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    unsure |= ((three == 0xE1) & (two == 0x9A)) | ((three == 0xE2) & ((two == 0x80) | (two == 0x81))) | ((three == 0xE3) & (two == 0x80))
    cut[wide[unsure]] = False
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Remembered:
    """Results of a function of a list of keys, for the keys met most recently.

    When the newer generation is full it becomes the older one, which is dropped in turn;
    keys still in use move on.
    """

    def __init__(self, compute):
        self._compute = compute
        self._new: dict = {}
        self._old: dict = {}

    def __call__(self, keys: list) -> list:
        if len(self._new) > REMEMBERED:
            self._old, self._new = self._new, {}
        new, old = self._new, self._old
        missing = []
        for key in dict.fromkeys(keys):
            if key not in new:
                if key in old:
                    new[key] = old[key]
                else:
                    missing.append(key)
        new.update(zip(missing, self._compute(missing), strict=True))
        return [new[key] for key in keys]


class PieceEncoder:
    """Encodes text columns through their distinct pieces.

    ``encode_pieces`` turns a list of texts into a list of id lists; by default it is the
    library's batch encoder, without added special tokens, truncation or padding.
    """

    def __init__(self, path: str, encode_pieces=None):
        if encode_pieces is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()

            def encode_pieces(texts: list[str]) -> list[list[int]]:
                return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def ids_of(pieces: list[bytes]) -> list[bytes]:
            return [np.array(ids, np.uint32).tobytes() for ids in encode_pieces([p.decode("utf-8", "replace") for p in pieces])]

        self._ids = Remembered(ids_of)

    def _blocks(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """For pieces of about BLOCK_BYTES at a time: which distinct piece each is, and the ids of those."""
        bounds = np.append(starts, len(data))
        at = 0
        while at < len(starts):
            end = min(max(int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES)), at + 1), len(starts))
            found = strings(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]).dictionary_encode()
            yield found.indices.to_numpy(), self._ids(found.dictionary.to_numpy(zero_copy_only=False).tolist())
            at = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the n + 1 offsets of the texts in them."""
        data, offsets = bytes_of(texts)
        starts = safe_cuts(data, offsets)
        flat, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for which, ids in self._blocks(data, starts):
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            pool = np.frombuffer(b"".join(ids), np.uint32)
            flat.append(pool[ranges((np.cumsum(size) - size)[which], size[which])])
            lengths.append(size[which])
        total = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        return np.concatenate(flat), total[np.searchsorted(starts, offsets)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        data, offsets = bytes_of(texts)
        starts = safe_cuts(data, offsets)
        lengths = [np.zeros(0, np.int64)]
        for which, ids in self._blocks(data, starts):
            lengths.append((np.fromiter(map(len, ids), np.int64, len(ids)) // 4)[which])
        total = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        return np.diff(total[np.searchsorted(starts, offsets)])


#: How byte-level vocabularies cut a text into parts that are merged on their own.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a longer stretch between safe cuts go to the library itself.
LONGEST_STRETCH = 10_000


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a file, kept by the worker from task to task with the pieces it remembers."""
    return PieceEncoder(path)


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary file, several times as fast as the library's own encoder.

    The merges run in tiktoken, built from the same file; texts with a very long stretch
    without white space, on which its pattern search may give up, go through ``PieceEncoder``.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        vocab = model["vocab"]
        made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        if spec["normalizer"] or not plain or made != sorted(made) or model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        to_byte = {c: b for b, c in byte_letters().items()}
        self._path = path
        self.largest_id = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._fast = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_PARTS, special_tokens=self._special,
            mergeable_ranks={bytes(to_byte[c] for c in token): i for token, i in vocab.items() if token not in self._special},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the n + 1 offsets of the texts in them."""
        data, offsets = bytes_of(texts)
        starts = np.append(safe_cuts(data, offsets), len(data))
        far = starts[:-1][np.diff(starts) > LONGEST_STRETCH]
        slow = set((np.searchsorted(offsets, far, side="right") - 1).tolist())
        ids = [
            piece_encoder(self._path).encode(texts.slice(i, 1))[0] if i in slow else self._fast.encode_to_numpy(text or "", allowed_special="all")
            for i, text in enumerate(texts.to_pylist())
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])


@functools.cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a file, loaded once by each worker."""
    return ByteLevelEncoder(path)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; a NULL or empty text has none.

    Only the lengths leave the Arrow function. Batches are worked on in slices of equal
    size in bytes, so a few long texts weigh no more than many short ones.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            parts = [encoder.count(part) for part in text_blocks(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row for each row of ``docs``, repeated rows and rows without an id included.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    sized = docs.select(
        docs[id_column].alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_path).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
