"""Streaming byte-pair encoding and decoding with bounded memory.

Whether two neighbours merge can depend on text further right, but only through a chain
of merges of falling priority that reaches left one symbol after the other. The longest
such chain in a merge list bounds the lookahead: a token that ends that far before the
end of the text read so far can no longer change, and is emitted.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import text_blocks
from cardioframe.llm.encoding import PieceEncoder, Remembered, byte_letters

#: Stands for "no merge" among ranks.
NEVER = 1 << 60


class MergeTransducer:
    """Turns the letters of one word after the other into token ids.

    ``merges`` lists pairs of tokens, most urgent first; ``vocab`` gives the ids; ``suffix``
    is what the last letter of a word carries.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self._vocab, self._suffix = vocab, suffix
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self._letters = {i: len(t.removesuffix(suffix) if suffix else t) for t, i in vocab.items()}
        self.lookahead = self._longest_chain(merges)

    def _longest_chain(self, merges: list[tuple[str, str]]) -> int:
        """Letters that a change at the end of a text can reach back.

        The change moves left over the left side of a merge. The next merge it can decide
        is a later one whose right side begins where that left side does, so whose right
        side is that token or has grown from it.
        """
        grown_from: dict[str, str] = {}
        reach: dict[str, int] = {}
        for left, right in merges:
            far, part = 0, right
            while part is not None:
                far, part = max(far, reach.get(part, 0)), grown_from.get(part)
            reach[left] = max(reach.get(left, 0), far + len(left))
            grown_from.setdefault(left + right, left)
        return max(reach.values(), default=0)

    def _merged(self, ids: list[int]) -> list[int]:
        """Applies the merges to a bounded stretch, most urgent and then leftmost first."""
        merges = self._merges
        if len(ids) > 64:
            return self._merged_long(ids)
        ranks = [merges.get(pair, (NEVER,))[0] for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            ids[at : at + 2] = [merges[ids[at], ids[at + 1]][1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merges.get((ids[at - 1], ids[at]), (NEVER,))[0]
            if at < len(ranks):
                ranks[at] = merges.get((ids[at], ids[at + 1]), (NEVER,))[0]
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for stretches where scanning all ranks would be slow."""
        merges, size = self._merges, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(merges[p][0], at, *p) for at, p in enumerate(zip(ids, ids[1:], strict=False)) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            nxt = after[at]
            if ids[at] != left or nxt >= size or ids[nxt] != right:
                continue
            ids[at], ids[nxt] = merges[left, right][1], -1
            after[at] = after[nxt]
            if after[at] < size:
                before[after[at]] = at
            for a in (before[at], at):
                if a >= 0 and after[a] < size and (pair := (ids[a], ids[after[a]])) in merges:
                    heapq.heappush(heap, (merges[pair][0], a, *pair))
        return [i for i in ids if i >= 0]

    def word(self, letters: Iterable[str]) -> Iterator[int]:
        """Ids of a word whose letters arrive one by one; holds a few lookaheads of them at most.

        Where the emitted tokens end, no merge crosses, so encoding starts afresh there.
        """
        vocab, window = self._vocab, 3 * self.lookahead + 64
        held: list[str] = []
        for letter in letters:
            if len(held) == window:
                tokens, stable, end = self._merged([vocab[c] for c in held if c in vocab]), 0, 0
                for token in tokens:
                    if end + self._letters[token] > window - self.lookahead:
                        break
                    end += self._letters[token]
                    stable += 1
                yield from tokens[:stable]
                del held[:end]
            held.append(letter)
        if held:
            held[-1] += self._suffix
            yield from self._merged([vocab[c] for c in held if c in vocab])


class TextDecoder:
    """State machine from token ids to text that holds back only an unfinished character."""

    def __init__(self, token_bytes: list[bytes], between: bytes = b""):
        self._bytes, self._between, self._begun = token_bytes, between, False
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        """The text that these further ids complete."""
        if not ids:
            return ""
        lead = self._between if self._begun else b""
        self._begun = True
        return self._state.decode(lead + self._between.join(map(self._bytes.__getitem__, ids)))

    def end(self) -> str:
        """What is left; a character that was never finished becomes the replacement character."""
        return self._state.decode(b"", True)


class StreamingCodec:
    """Encodes and decodes text columns with a vocabulary file of the tokenizers library.

    The library normalises the text and finds the words in it; merging and decoding are
    done here. Files without a decoder join the tokens with spaces, as the library does.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("ignore_merges") or model.get("unk_token"):
            raise ValueError(f"{path}: only byte-pair vocabularies over bytes are supported")
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.transducer = MergeTransducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        library = Tokenizer.from_file(path)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._words = library.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._marked = all("<" in t for t in self._special)
        self._encoder = PieceEncoder(path, self._encode_pieces)
        self._merged = Remembered(lambda words: [tuple(self.transducer.word(word)) for word in words])
        tokens = model["vocab"] | self._special
        names = [b""] * (max(tokens.values()) + 1)
        to_byte = {c: b for b, c in byte_letters().items()}
        as_bytes = (spec["decoder"] or {}).get("type") == "ByteLevel"
        if spec["decoder"] and not as_bytes:
            raise ValueError(f"{path}: only byte-level decoders are supported")
        for token, i in tokens.items():
            plain = as_bytes and all(c in to_byte for c in token)
            names[i] = bytes(to_byte[c] for c in token) if plain else token.encode()
        self._names, self._between = names, b"" if as_bytes else b" "

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        found: list[list[int | str]] = []
        for piece in pieces:
            found.append(inside := [])
            for part, special in self._parts(piece):
                if special is not None:
                    inside.append(special)
                elif part:
                    inside += [word for word, _ in self._words(self._normalize(part))]
        merged = iter(self._merged([word for inside in found for word in inside if isinstance(word, str)]))
        return [[i for word in inside for i in (next(merged) if isinstance(word, str) else (word,))] for inside in found]

    def _parts(self, piece: str) -> Iterator[tuple[str, int | None]]:
        """The piece cut at special tokens, leftmost first."""
        if "<" not in piece and self._marked:
            yield piece, None
            return
        while found := [(at, -len(t), t) for t in self._special if (at := piece.find(t)) >= 0]:
            at, _, token = min(found)
            yield piece[:at], None
            yield token, self._special[token]
            piece = piece[at + len(token) :]
        yield piece, None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the n + 1 offsets of the texts in them."""
        return self._encoder.encode(texts)

    def decode(self, ids: np.ndarray, step: int = 100_000) -> str:
        """The text of some ids, special tokens included."""
        decoder = TextDecoder(self._names, self._between)
        return "".join([decoder.feed(ids[at : at + step].tolist()) for at in range(0, len(ids), step)]) + decoder.end()


@functools.cache
def streaming_codec(path: str) -> StreamingCodec:
    """The codec of a file, kept by the worker from task to task with the words it remembers."""
    return StreamingCodec(path)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """A struct of the text's token ids and the text they decode to; NULL counts as an empty text."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = streaming_codec(tokenizer_path)
        for batch in batches:
            ids, decoded = [], []
            for texts in text_blocks(batch):
                flat, offsets = codec.encode(texts)
                ids.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.int32))))
                decoded += [codec.decode(flat[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
            lists = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return round_trip(text)


def transcode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of each document and what they decode to: doc_id, ids, decoded.

    One row for each row of ``docs``; an empty or NULL text has no ids and decodes to "".
    """
    both = docs.select(docs[id_column].alias("doc_id"), encode_and_decode(docs[text_column].cast("string"), tokenizer_path).alias("both"))
    return both.select("doc_id", "both.ids", "both.decoded")


def transcode_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The number of ids and SHA-256 digests of the ids, as decimals with spaces between, and of the decoded text."""
    done = transcode(docs, tokenizer_path)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
