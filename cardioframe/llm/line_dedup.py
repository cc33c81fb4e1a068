"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join: the five-word shingles of each line are ordered from rare to
frequent, and two lines can only be similar if they share one of the first few. Length and
place of the shared shingle rule out most pairs, and the rest is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardioframe.llm.columns import bytes_of, ranges, strings, text_blocks, word_bounds
from cardioframe.llm.shingles import WIDTH, mixed, shared, shingle_hashes
from cardioframe.llm.workspace import Workspace

#: Shingle frequencies are counted in this many classes by hash; the order they give need only be the same everywhere.
CLASSES = 1 << 16
#: Larger groups of lines with a common shingle are cut into blocks of about this many.
BLOCK = 2048

#: The pair of blocks of a group of lines that one comparison covers.
CELL = ["token", "low", "high"]

LINES = "doc_id long, text_hash long, number int, line long, size int, prefix array<int>"


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines without their line feeds, the text each is in, and its number there."""
    data, offsets = bytes_of(texts)
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(feeds, offsets)) + 1)
    first = np.searchsorted(of, np.arange(len(texts)))
    lines = strings(data[data != 10], np.append(starts, len(data)) - np.searchsorted(feeds, np.append(starts, len(data))), pa.large_string())
    return lines, of, np.arange(len(of)) - first[of]


def line_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For lines with words: their text, number, count of words, and sets of shingles with offsets."""
    lines, of, number = split_lines(texts)
    _, _, before = word_bounds(*bytes_of(lines))
    words = np.diff(before)
    full = np.flatnonzero(words)
    hashes, offsets = shingle_hashes(lines.take(pa.array(full)))
    return of[full], number[full], words[full], hashes, offsets


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many lines have a shingle of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                total += np.bincount((line_shingles(texts)[3] % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["class", "n"])

    rows = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(CLASSES, np.int64)
    for row in rows:
        total[row["class"]] = row["n"]
    return total


def indexed_lines(docs: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """Each line with a hash of its set, the set's size and its rarest shingles, of which similar lines share one.

    A line shorter than a shingle is only similar to its copies, which the hash of the set tells, and gets no shingles.
    """
    rarity = np.unique(frequencies, return_inverse=True)[1]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                of, number, words, hashes, offsets = line_shingles(texts)
                size = np.diff(offsets)
                line = np.repeat(np.arange(len(size)), size)
                # Of equally rare shingles the smaller hash stays first.
                order = np.argsort(line * CLASSES + rarity[(hashes % np.uint64(CLASSES)).astype(np.int64)], kind="stable")
                prefix = np.where(words < WIDTH, 0, size - -(-percent * size // 100) + 1)
                first = np.arange(len(hashes)) - np.repeat(offsets[:-1], size) < np.repeat(prefix, size)
                token = (hashes[order][first] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                key = np.add.reduceat(mixed(hashes), offsets[:-1]) if len(size) else np.zeros(0, np.uint64)
                row = pa.array(of + done)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row), batch.column("text_hash").take(row), pa.array(number, pa.int32()),
                        pa.array(key.view(np.int64)), pa.array(size, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()), pa.array(token)),
                    ],
                    names=["doc_id", "text_hash", "number", "line", "size", "prefix"],
                )
                done += len(texts)

    return docs.select("doc_id", "text_hash", "text").mapInArrow(index, LINES)


def matches_in_cells(cells: pa.Table, percent: int) -> pa.Table:
    """Open lines that are similar to an earlier line of their cell.

    The lines of a cell adjoin, the earliest first. Postings of the shingles count what a
    line shares with all others of its cell at once.
    """
    hashes, offsets = shingle_hashes(cells.column("text"))
    size, block = np.diff(offsets), cells.column("block").to_numpy()
    undecided = cells.column("open").to_numpy()
    keys = np.stack([cells.column(c).to_numpy() for c in CELL])
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0).any(axis=0)]))
    found = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(size)], strict=True):
        wanted = np.flatnonzero(undecided[start:end]) + start
        if not len(wanted):
            continue
        here = hashes[offsets[start] : offsets[end]]
        order = np.argsort(here, kind="stable")
        ordered, owner = here[order], np.repeat(np.arange(end - start), size[start:end])[order]
        for x in wanted.tolist():
            own = hashes[offsets[x] : offsets[x + 1]]
            low = np.searchsorted(ordered, own)
            both = np.bincount(owner[ranges(low, np.searchsorted(ordered, own, side="right") - low)], minlength=end - start)[: x - start]
            similar = 100 * both >= percent * (size[start:x] + size[x] - both)
            if keys[1, start] != keys[2, start]:
                similar &= block[start:x] != block[x]
            if similar.any():
                found.append(x)
    return cells.select(["line"]).take(pa.array(found, pa.int64()))


def later_matches(cells: DataFrame, percent: int) -> DataFrame:
    """Lines that are similar to an earlier one of the same pair of blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in CELL])
            # The last cell may go on in the next batch.
            last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if waiting and (last or [waiting[-1].column(c)[-1].as_py() for c in CELL] != keys[:, -1].tolist()):
                yield from matches_in_cells(pa.Table.from_batches([*waiting, batch.slice(0, last)]), percent).to_batches()
                waiting = []
            elif last:
                yield from matches_in_cells(pa.Table.from_batches([batch.slice(0, last)]), percent).to_batches()
            waiting.append(batch.slice(last))
        if waiting:
            yield from matches_in_cells(pa.Table.from_batches(waiting), percent).to_batches()

    return cells.repartition(*CELL).sortWithinPartitions(*CELL, "first").drop("first").mapInArrow(compare, "line long")


def repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Numbers of the lines to remove from each text: doc_id, text_hash, numbers. ``docs`` has these and text."""
    work = Workspace(docs.sparkSession, "line-dedup")
    stored = work.stored

    lines = stored(indexed_lines(docs, shingle_frequencies(docs), percent), "lines")
    place = F.struct("doc_id", "number", "text_hash")
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.first("prefix").alias("prefix"), F.first("size").alias("size")), "distinct")
    # Further copies of a line go in any case. From here on, a line is its first copy, which ``distinct`` names.
    copies = lines.join(distinct.select("line", "first"), "line").where(~place.eqNullSafe(F.col("first")))
    copies = stored(copies.select("doc_id", "number", "text_hash"), "copies")
    work.drop("lines")
    # Nearly all shingles occur in one line only, so nothing but their hash and the line travels.
    tokens = distinct.select("line", F.posexplode("prefix").alias("at", "token"))
    common = tokens.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("n > 1")
    members = stored(common.join(distinct.select("line", "first", "size"), "line"), "members")
    work.drop("distinct")
    # A passage that several lines share gives many shingles with the same lines; one of those shingles will do.
    key = F.xxhash64("line")
    groups = members.groupBy("token").agg(
        F.min(F.struct("first", "line", "size", "at")).alias("earliest"), F.count(F.lit(1)).alias("n"),
        F.sum(F.shiftright(key, 32)).alias("high"), F.sum(key.bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    groups = groups.groupBy("n", "high", "low", "earliest.line").agg(F.min(F.struct("token", "earliest")).alias("kept")).select("kept.*")
    members = stored(members.join(groups, "token"), "groups")
    work.drop("members")
    firsts = members.select("line", "first").distinct()

    # The words of the lines that may have a match.
    wanted = firsts.groupBy(F.xxhash64("first.doc_id", "first.text_hash").alias("key")).agg(
        F.collect_list(F.struct("line", "first.number")).alias("wanted")
    )
    parts = docs.select(F.xxhash64("doc_id", "text_hash").alias("key"), F.split("text", "\n").alias("parts"))
    texts = parts.join(wanted, "key").select("key", "parts", F.explode("wanted").alias("w"))
    # Repeated rows of a document are in one partition already, so no line travels again.
    texts = texts.select("key", "w.line", F.get("parts", F.col("w.number")).alias("text")).dropDuplicates(["key", "line"])
    texts = stored(texts.drop("key"), "texts")

    # First each line meets the earliest one with a common shingle. What follows that shingle in both bounds what they can share.
    rest = F.least(F.col("size") - F.col("at"), F.col("earliest.size") - F.col("earliest.at"))
    total = F.col("size") + F.col("earliest.size")
    possible = (100 * F.least("size", "earliest.size") >= percent * F.greatest("size", "earliest.size")) & (
        (100 + percent) * (rest + F.least("at", "earliest.at")) >= percent * total
    )
    pairs = members.where(F.col("line") != F.col("earliest.line")).where(possible).select("line", F.col("earliest.line").alias("other")).distinct()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, a_ends), (b, b_ends) = shingle_hashes(batch.column("text")), shingle_hashes(batch.column("other_text"))
            keep = []
            for i in range(batch.num_rows):
                one, two = a[a_ends[i] : a_ends[i + 1]], b[b_ends[i] : b_ends[i + 1]]
                both = shared(one, two)
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["line"]).filter(pa.array(keep, pa.bool_()))

    others = texts.select(F.col("line").alias("other"), F.col("text").alias("other_text"))
    matched = pairs.join(texts, "line").join(others, "other").select("line", "text", "other_text").mapInArrow(confirm, "line long")
    matched = stored(matched.distinct(), "first-matches")

    # Then the lines still without a match meet all earlier ones of their groups.
    left = members.join(matched.withColumn("matched", F.lit(True)), "line", "left").withColumn(
        "open", F.col("matched").isNull() & (F.col("line") != F.col("earliest.line"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_groups = left.where("open and n > 2").groupBy("token").agg(
        F.max("first").alias("last"), F.min("size").alias("least"), F.max("size").alias("most"), F.first(blocks).alias("blocks")
    )
    # Lines after the last open one, and those much shorter or longer than all open ones, match none of them.
    useful = (F.col("first") <= F.col("last")) & (100 * F.col("size") >= percent * F.col("least")) & (percent * F.col("size") <= 100 * F.col("most"))
    dealt = left.join(open_groups, "token").where(useful).withColumn("block", F.pmod(F.xxhash64("line"), "blocks").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cells = dealt.join(texts, "line").select(
        "token", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "line", "first", "open", "text"
    )
    matched = matched.unionByName(stored(later_matches(cells, percent).distinct(), "further-matches"))

    gone = copies.unionByName(firsts.join(matched, "line", "left_semi").select("first.*"))
    gone = stored(gone.groupBy("doc_id", "text_hash").agg(F.collect_set("number").alias("numbers")), "removed")
    work.drop("copies", "groups", "texts", "first-matches", "further-matches")
    return gone


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers; a text that loses none stays as it is."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for value, gone in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            gone = set(gone or ())
            out.append("\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone) if gone and value else value)
        return pa.array(out, pa.string())

    return cut(text, numbers)


def deduplicate_lines(
    docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text", removed_column: str | None = None
) -> DataFrame:
    """``docs`` without the lines that match an earlier line of the corpus.

    Lines match if their sets of five-word shingles share at least ``percent`` of their
    union; case and white space don't count. Earlier means a smaller document id, then a
    smaller line number; documents without an id come first. A line of fewer than five words
    matches if it has the same words. Lines without words stay. All rows and columns stay,
    also of texts that lose every line. ``removed_column`` adds the numbers of the removed lines.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    keyed = docs.select(docs[id_column].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    gone = repeated_lines(keyed, percent)
    same = docs[id_column].cast("long").eqNullSafe(gone["doc_id"]) & (F.xxhash64(text) == gone["text_hash"])
    columns = [without_lines(docs[c].cast("string"), gone["numbers"]).alias(c) if c == text_column else docs[c] for c in docs.columns]
    if removed_column:
        columns.append(F.coalesce(gone["numbers"], F.array().cast("array<int>")).alias(removed_column))
    return docs.join(gone, same, "left").select(*columns)
