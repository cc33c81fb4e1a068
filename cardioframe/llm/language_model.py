"""Scores documents with a smoothed n-gram model of the corpus, run as a backoff automaton.

The states of the automaton are the last words read, as far as training texts hold them.
A state has an arc for each word seen after it, and a failure arc to the state with one
word less, weighted so that all continuations sum to one. A document is read once from
left to right; the weights of the arcs taken add up to its log-probability.

Neither the counts nor the automaton of a whole corpus fit one machine. Documents are
therefore packed into blocks. Each block asks for the counts of its own distinct n-grams,
dealt by hash over many tasks that add up what all blocks have, and then builds just the
part of the automaton that its documents pass through.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import bytes_of, parts_at_space, text_blocks
from cardioframe.llm.shingles import mixed, word_hashes
from cardioframe.llm.workspace import Workspace

#: Bytes of text in a block; a longer document has a block of its own.
BLOCK = 2_000_000
#: Bytes of text hashed at a time.
HASHED = 500_000
#: N-grams of all blocks, on average, that one task adds up at a time.
GROUP = 1_000_000
#: The token after the last word of each document.
END = mixed(np.array([5], np.uint64))[0]

BLOCKS = "block long, ids array<long>, training array<boolean>, lengths binary, words binary, tokens binary, n_tokens long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Grams(NamedTuple):
    """Distinct n-grams of one length in a block of documents."""

    of: np.ndarray  #: for each token, the n-gram that ends there, or -1 where the document has too few tokens so far
    keys: np.ndarray  #: a hash of each n-gram
    last: np.ndarray  #: a token where each n-gram ends


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the rank of its value among the distinct ones, and for each of those a place where it stands."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank, order[new]


def grams(tokens: np.ndarray, words: np.ndarray, lengths: np.ndarray, order: int) -> list[Grams]:
    """The distinct n-grams of one to ``order`` tokens. ``tokens`` number the hashes in ``words``, document after document."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = np.zeros(len(words), np.int64)
    last[tokens] = np.arange(len(tokens))
    found = [Grams(tokens, words, last)]
    for n in range(1, order):
        ends = np.flatnonzero(place >= n)
        shorter = found[-1]
        rank, at = numbered(shorter.of[ends - 1].astype(np.int64) * len(words) + tokens[ends])
        of = np.full(len(tokens), -1)
        of[ends] = rank
        last = ends[at]
        keys = mixed(shorter.keys[shorter.of[last - 1]] * np.uint64(0x9E3779B97F4A7C15) + words[tokens[last]] + np.uint64(n))
        found.append(Grams(of, keys, last))
    return found


def arc_weights(found: list[Grams], counts: list[np.ndarray], total: int, distinct: int, trust: float) -> list[np.ndarray]:
    """Log10 weight of reading the last token of each n-gram in the state of the tokens before it.

    Single words have one count more than seen, and one unknown word stands for all others.
    Longer n-grams mix their own share with the weight after one word less, which counts as
    ``trust`` sightings; where an n-gram was never seen, that is the failure arc and the
    weight behind it.
    """
    weights = [np.log10((counts[0] + 1) / (total + distinct + 1))]
    for n in range(1, len(found)):
        last = found[n].last
        state = counts[n - 1][found[n - 1].of[last - 1]]
        behind = weights[n - 1][found[n - 1].of[last]]
        failure = np.log10(trust / (state + trust))
        seen = counts[n] > 0
        weight = failure + behind
        weight[seen] = np.log10((counts[n][seen] + trust * 10 ** behind[seen]) / (state[seen] + trust))
        weights.append(weight)
    return weights


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed`` has stored."""
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count else np.zeros(0, np.int64)


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, word hashes and document lengths of a block."""
    return unpacked(row["tokens"], row["n_tokens"]), np.frombuffer(row["words"], np.uint64), unpacked(row["lengths"], len(row["ids"]))


def to_blocks(docs: DataFrame) -> DataFrame:
    """Packs documents (doc_id, text, training) into blocks of numbered tokens."""
    size = BLOCK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())),
            *((c, pa.binary()) for c in ("lengths", "words", "tokens")), ("n_tokens", pa.int64()),
        ])
        for batch in batches:
            start = 0
            for texts in text_blocks(batch.column("text"), size):
                parts, before = parts_at_space(texts, HASHED)
                hashed = [word_hashes(part) for part in text_blocks(parts, HASHED)]
                n_words = np.concatenate([np.diff(b) for _, b in hashed])
                lengths = np.diff(np.concatenate([[0], np.cumsum(n_words)])[before])
                after = np.cumsum(lengths)
                tokens = np.insert(np.concatenate([w for w, _ in hashed]), after, END)
                which, at = numbered(tokens)
                rows = batch.slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_pylist([{
                    "block": secrets.randbits(63), "ids": rows.column("doc_id").to_pylist(), "training": rows.column("training").to_pylist(),
                    "lengths": packed(lengths + 1), "words": tokens[at].tobytes(), "tokens": packed(which), "n_tokens": len(tokens),
                }], schema)

    return docs.mapInArrow(pack, BLOCKS)


def dealt(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys that brings those of a group together, the groups met, and the n + 1 bounds of each in that order."""
    part = (keys % np.uint64(groups)).astype(np.int64)
    by = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[by], prepend=-1))
    return by, part[by][first], np.append(first, len(keys))


def packets(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Adjoining slices of numbers as binary values."""
    ends = (bounds * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(numbers))])


def count_packets(counts: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Slices of counts in two columns: a byte for each count, and in full those from 255 on."""
    large = counts >= 255
    return [packets(np.minimum(counts, 255).astype(np.uint8), bounds), packets(counts[large], np.append(0, np.cumsum(large))[bounds])]


def counts_in(table: pa.Table) -> np.ndarray:
    """All counts of the two columns that ``count_packets`` made."""
    counts = bytes_of(table.column("counts"))[0].astype(np.int64)
    counts[counts == 255] = bytes_of(table.column("large"))[0].view(np.int64)
    return counts


def asked(blocks: DataFrame, n: int, groups: int) -> DataFrame:
    """For each block, its distinct n-grams of n tokens with their counts in its training documents.

    They are dealt into groups by hash, a packet for each block and group. There are never
    more packets than n-grams, however many blocks and groups a corpus has.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens, words, lengths = read_block(row)
            found = grams(tokens, words, lengths, n)[-1]
            training = np.repeat(np.array(row["training"], bool), lengths)
            counts = np.bincount(found.of[training & (found.of >= 0)], minlength=len(found.keys))
            by, part, bounds = dealt(found.keys, groups)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), row["block"])), pa.array(part), packets(found.keys[by], bounds), *count_packets(counts[by], bounds)],
                names=["block", "part", "keys", "counts", "large"],
            )

    return blocks.mapInArrow(ask, "block long, part long, keys binary, counts binary, large binary")


def answered(requests: DataFrame) -> DataFrame:
    """The counts over all blocks, in the order each block asked for them.

    One more row for each group, without a block, tells how many of its n-grams training
    documents hold and how often.
    """

    def add_up(group: pa.Table) -> pa.Table:
        keys, offsets = bytes_of(group.column("keys"))
        rank, at = numbered(keys.view(np.uint64))
        sums = np.zeros(len(at), np.int64)
        np.add.at(sums, rank, counts_in(group))
        counts, large = count_packets(sums[rank], offsets // 8)
        answers = pa.table({"block": group.column("block"), "part": group.column("part"), "counts": counts, "large": large})
        known = pa.table({"part": group.column("part")[:1], "distinct": [int((sums > 0).sum())], "total": [int(sums.sum())]})
        return pa.concat_tables([answers, known], promote_options="default").select(["block", "part", "counts", "large", "distinct", "total"])

    return requests.groupBy("part").applyInArrow(add_up, "block long, part long, counts binary, large binary, distinct long, total long")


def score_documents(docs: DataFrame, training: Column, order: int = 2, trust: float = 100.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each document under a model of the documents that ``training`` marks.

    Tokens are words between ASCII white space, A-Z taken as a-z, and an end token after each
    text. ``n_known`` of them occur in training, which has ``train_tokens``. ``base_score``
    comes from single words alone, ``score`` from n-grams of up to ``order`` tokens.

    One row for each row of ``docs``, repeated rows and rows without an id included. NULL and
    empty texts have the end token alone; a row whose ``training`` is NULL is held out.
    Without training documents every token is equally unknown and all scores are 0.
    """
    space = Workspace(docs.sparkSession, "language-model")
    rows = docs.select(
        docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    blocks = space.stored(to_blocks(rows), "blocks")
    groups = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // GROUP + 1
    answers = None
    for n in range(1, order + 1):
        # One length after the other, so that no two of their shuffles take up disk together.
        own = space.stored(answered(asked(blocks, n, groups)), f"answers-{n}").withColumn("n", F.lit(n))
        answers = own if answers is None else answers.unionByName(own)
        space.release()
    known = answers.where("block is null and n = 1").agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = (x or 0 for x in known)

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens, words, lengths = read_block(row)
        found = grams(tokens, words, lengths, order)
        counts = []
        for n, level in enumerate(found, 1):
            sums = counts_in(own.filter(pc.equal(own.column("n"), n)).sort_by("part"))
            counts.append(np.zeros(len(level.keys), np.int64))
            counts[-1][dealt(level.keys, groups)[0]] = sums
        weights = arc_weights(found, counts, total, distinct, trust)
        # The state after a token is set by the last tokens alone, so the arcs of all steps are looked up at once.
        taken = weights[0][tokens]
        for level, weight in zip(found[1:], weights[1:], strict=True):
            taken = np.where(level.of >= 0, weight[level.of] if len(weight) else taken, taken)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": pa.array([not t for t in row["training"]]), "n_tokens": lengths,
            "n_known": np.add.reduceat((counts[0][tokens] > 0).astype(np.int64), starts), "train_tokens": np.full(len(lengths), total),
            "base_score": np.add.reduceat(weights[0][tokens], starts), "score": np.add.reduceat(taken, starts),
        })

    return blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(score, SCORES)
