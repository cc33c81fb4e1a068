"""Quality rules for documents, with repetition measured on a suffix array of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import _SPACE, bytes_of, strings, text_blocks, words_of

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeated", "longest_repeat"]


def suffix_array(keys: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and for neighbours in it the length of their common prefix.

    ``end`` is where the text of each position ends; keys differ between texts. Prefix
    doubling ranks longer and longer prefixes, and only suffixes that still share a rank
    go on. Two positions share a rank only if their prefixes are equal and complete, so
    the ranks of all steps also give the common prefixes.
    """
    n = len(keys)
    tied, rank, levels = np.arange(n), np.zeros(n, np.int64), []
    follow = keys
    while len(tied):
        by = np.lexsort((follow, rank[tied]))
        tied, group, follow = tied[by], rank[tied][by], follow[by]
        first = np.ones(len(tied), bool)
        first[1:] = (np.diff(group) != 0) | (np.diff(follow) != 0)
        outer = np.ones(len(tied), bool)
        outer[1:] = np.diff(group) != 0
        place = np.arange(len(tied))
        since = np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(outer, place, 0))
        rank = rank.copy()
        rank[tied] = group + since
        levels.append(rank)
        alone = first & np.append(first[1:], True)
        tied = tied[~alone]
        ahead = tied + (1 << (len(levels) - 1))
        follow = np.where(ahead < end[tied], rank[np.minimum(ahead, n - 1)] + 1, 0)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    common = np.zeros(max(n - 1, 0), np.int64)
    for step in reversed(range(len(levels))):
        a, b = order[:-1] + common, order[1:] + common
        inside = np.maximum(a, b) < n
        same = levels[step][np.minimum(a, n - 1)] == levels[step][np.minimum(b, n - 1)]
        common += (inside & same) * (1 << step)
    return order, common


def repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and again elsewhere in its text."""
    longest = np.zeros(len(words), np.int64)
    if len(words):
        order, common = suffix_array(text * (int(words.max()) + 1) + words, np.searchsorted(text, text, side="right"))
        longest[order[1:]] = common
        longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def measure_texts(texts: pa.Array, least: int) -> list[np.ndarray]:
    """The MEASURES of each text."""
    data, offsets = bytes_of(texts)
    packed, bounds, before = words_of(data, offsets)
    n = len(texts)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

    n_words = np.diff(before)
    text = np.repeat(np.arange(n), n_words)
    words = strings(packed, bounds).dictionary_encode().indices.to_numpy().astype(np.int64)
    longest = repeats(words, text)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text, longest)

    breaks = data == 10
    after = np.flatnonzero(breaks) + 1
    lines = np.unique(np.concatenate([offsets[:-1], after]))
    lines = np.append(lines[lines < len(data)], len(data))
    wordy = total(~_SPACE[data], lines) > 0
    ends = lines - np.concatenate([[0], np.cumsum(breaks, dtype=np.int64)])[lines]
    same = strings(data[~breaks], ends).dictionary_encode().indices.to_numpy().astype(np.int64)[wordy]
    of = (np.searchsorted(offsets, lines[:-1], side="right") - 1)[wordy]
    size = int(same.max()) + 1 if len(same) else 1
    distinct = np.unique(of * size + same) // size

    return [
        n_words,
        total((packed & 0xC0) != 0x80, bounds[before]),
        total(_SYMBOL[data], offsets),
        np.bincount(of, minlength=n) - np.bincount(distinct, minlength=n),
        total(covered(longest, 3), before),
        total(covered(longest, least), before),
        most,
    ]


def measures(text: Column, least: int) -> Column:
    """A struct of the MEASURES of a text column; a NULL text has no words."""

    @F.arrow_udf(f"struct<{', '.join(f'{m}: long' for m in MEASURES)}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [measure_texts(part, least) for part in text_blocks(batch)]
            columns = [np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]).astype(np.int64) for i in range(len(MEASURES))]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names=MEASURES)

    return measure(text)


def fails_basics(m: Column) -> Column:
    """Fewer than 50 words, or over half of the words in three-word passages that occur again."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def is_good(m: Column, most_repeated: float, longest: float) -> Column:
    """Passes the basics, and repeats neither too large a part of its words nor too long a passage."""
    return ~fails_basics(m) & (m["n_repeated"] <= most_repeated * m["n_words"]) & (m["longest_repeat"] <= longest * m["n_words"])


def judge(
    docs: DataFrame, least: int = 10, most_repeated: float = 0.4, longest: float = 0.25, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The measures and the verdict of each document, one row for each row of ``docs``.

    A maximal repeat counts from ``least`` words on. A document is kept if it passes the
    basics, if the union of its repeats covers at most ``most_repeated`` of its words and
    if the longest has at most ``longest`` of them. NULL and empty texts fail the basics.
    """
    m = F.col("m")
    measured = docs.select(docs[id_column].alias("doc_id"), measures(docs[text_column].cast("string"), least).alias("m"))
    return measured.select(
        "doc_id", "m.*", fails_basics(m).alias("base_failed"), is_good(m, most_repeated, longest).alias("kept")
    )


def keep_good(docs: DataFrame, least: int = 10, most_repeated: float = 0.4, longest: float = 0.25, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""
    return docs.where(is_good(measures(docs[text_column].cast("string"), least), most_repeated, longest))
