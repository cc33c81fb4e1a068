"""Removes passages that occur more than once in a corpus, to the byte.

Two equal windows of ``window`` bytes choose the same anchor: the byte where the smallest
hash of ``GRAM`` bytes begins. Only anchors are exchanged. For those with equal grams, the
texts to the right and to the left are suffix-sorted, and neighbours in that order tell how
far each occurrence agrees with another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import bytes_of, text_blocks
from cardioframe.llm.shingles import mixed
from cardioframe.llm.suffix_sort import common_prefix, deep_shallow_order
from cardioframe.llm.workspace import Workspace

#: Bytes of an anchor's gram, a power of two below the window.
GRAM = 128
#: Most places with different surroundings that one comparison sorts in memory.
GROUP = 4096

ANCHORS = "text_key long, doc_id long, at long, gram long, context long, before int, after int"
CONTEXTS = "gram long, n long, context long, copies long, left binary, right binary"
EXTENTS = "gram long, context long, before int, after int"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, by its first place."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if len(values) > width - reach else values[:0]


def anchor_places(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all windows that lie within one text, and the hash of the gram at each.

    Equal windows have equal anchors. Where several grams of a window share the smallest
    hash, each is an anchor.
    """
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, width = mixed(np.arange(1, 257, dtype=np.uint64))[data], 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:] * np.uint64(0xC2B2AE3D27D4EB4F)
        grams ^= grams >> np.uint64(32)
        width *= 2
    order = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    span = window - GRAM + 1
    least = _sliding(order, span, np.minimum)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        least[max(start, end - window + 1) : end] = 0
    margin = np.zeros(span - 1, np.uint32)
    chosen = np.flatnonzero(_sliding(np.concatenate([margin, least, margin]), span, np.maximum) == order)
    return chosen, grams[chosen]


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """One row for each anchor, with a hash of the gram, and of all windows around it that hold the gram."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                data, offsets = bytes_of(texts)
                at, gram = anchor_places(data, offsets, window)
                text = np.searchsorted(offsets, at, side="right") - 1
                before = np.minimum(at - offsets[text], window - GRAM)
                after = np.minimum(offsets[text + 1] - at, window)
                raw = memoryview(np.ascontiguousarray(data))
                context = [
                    xxhash.xxh3_64_intdigest(raw[i - a : i + b], seed=a)
                    for i, a, b in zip(at.tolist(), before.tolist(), after.tolist(), strict=True)
                ]
                row = pa.array(text + done)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("text_key").take(row), batch.column("doc_id").take(row), pa.array(at - offsets[text]),
                        pa.array(gram.view(np.int64)), pa.array(np.array(context, np.uint64).view(np.int64)),
                        pa.array(before, pa.int32()), pa.array(after, pa.int32()),
                    ],
                    names=["text_key", "doc_id", "at", "gram", "context", "before", "after"],
                )
                done += len(texts)

    return docs.mapInArrow(find, ANCHORS)


def cut_contexts(places: DataFrame) -> DataFrame:
    """The text after each place, and the reversed text before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [("gram", pa.int64()), ("n", pa.int64()), ("context", pa.int64()), ("copies", pa.int64())]
        schema = pa.schema([*keys, ("left", pa.binary()), ("right", pa.binary())])
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py().encode()
                rows = [
                    {
                        "gram": p["gram"], "n": p["n"], "context": p["context"], "copies": p["copies"],
                        "left": text[p["at"] - p["before"] : p["at"]][::-1], "right": text[p["at"] : p["at"] + p["after"]],
                    }
                    for p in batch.column("places")[i].as_py()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return places.select("text", "places").mapInArrow(cut, CONTEXTS)


def extents(lefts: list[bytes], rights: list[bytes], window: int) -> list[tuple[int, int]]:
    """How far each place lies in passages of ``window`` bytes or more that another place has too.

    All places share a gram. The bytes before and after a place that it shares with another
    one shrink with their distance in the suffix order, so the search goes outwards from its
    own place there and ends where no other could do.
    """
    n = len(lefts)
    found = [[0, 0] for _ in range(n)]
    if n == 2:
        a, b = common_prefix(*lefts), common_prefix(*rights)
        return [(a, b)] * 2 if a + b >= window else [(0, 0)] * 2
    sides = []
    for strings, depth in ((lefts, 0), (rights, GRAM)):
        order = deep_shallow_order(strings, depth)
        common = [common_prefix(strings[i], strings[j]) for i, j in zip(order, order[1:], strict=False)]
        most = [0] * n
        for place, i in enumerate(order):
            most[i] = max(common[place - 1] if place else 0, common[place] if place < n - 1 else 0)
        sides.append((order, common, most))
    for side, others in ((0, rights), (1, lefts)):
        order, common, _ = sides[side]
        farthest = sides[1 - side][2]
        for place, i in enumerate(order):
            for step in (1, -1):
                shared, at = window, place
                while 0 <= at + step < n:
                    shared = min(shared, common[at if step == 1 else at - 1])
                    at += step
                    if shared <= found[i][side] or shared + farthest[i] < window:
                        break
                    if shared + common_prefix(others[i], others[order[at]]) >= window:
                        found[i][side] = shared
                        break
    return [(a, b) for a, b in found]


def compare_contexts(contexts: DataFrame, window: int) -> DataFrame:
    """The extents of all places, found among those with the same gram."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("gram", pa.int64()), ("context", pa.int64()), ("before", pa.int32()), ("after", pa.int32())])

        def solved(group: dict[int, dict]) -> list[dict]:
            rows = list(group.values())
            ends = extents([r["left"] for r in rows], [r["right"] for r in rows], window) if len(rows) > 1 else []
            return [
                {"gram": r["gram"], "context": r["context"], "before": a, "after": b}
                for r, (a, b) in zip(rows, ends, strict=False) if a + b and r["copies"] == 1
            ]

        group: dict[int, dict] = {}
        gram = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["gram"] != gram:
                    out += solved(group)
                    gram, group = row["gram"], {}
                group[row["context"]] = row
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(solved(group), schema)

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, EXTENTS)


def recurring(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that agree with another row in all ``keys``."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    return rows.join(counts, list(keys), "left_semi")


def compare_large_groups(contexts: DataFrame, window: int, work: Workspace) -> DataFrame:
    """The extents of places whose gram has more surroundings than one comparison takes.

    The windows around a place are told apart by how many bytes of them lie before it, and
    counted by their hashes, so no task needs a whole group. To count few of them, they are
    dealt into ranges first. All windows of a range share a core and lie within a span. No
    window recurs if the core does not, all do if the span does, and only what is between
    is tried one by one, once for each different span.
    """
    last = window - GRAM
    width = isqrt(last) + 1
    key = ["gram", "context"]

    def around(before: int | Column, after: int | Column) -> Column:
        """Hash of so many bytes before and after the place; NULL where its text ends earlier."""
        before, after = (n if isinstance(n, Column) else F.lit(n) for n in (before, after))
        whole = (F.length("left") >= before) & (F.length("right") >= after)
        return F.when(whole, F.xxhash64(F.substring("left", F.lit(1), before), F.substring("right", F.lit(1), after)))

    def part(low: int) -> Column:
        high = min(low + width - 1, last)
        return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"), around(low, window - high).alias("core"), around(high, window - low).alias("span"))

    ranges = contexts.select(*key, F.inline(F.array(*[part(low) for low in range(0, last + 1, width)]))).where("core IS NOT NULL")
    ranges = work.stored(ranges, "ranges")
    whole = recurring(ranges.where("span IS NOT NULL"), "gram", "low", "span").groupBy(*key).agg(F.min("low").alias("least"), F.max("high").alias("most"))
    whole = work.stored(whole, "whole")

    # A span that its text cuts short is like no other.
    spans = ranges.groupBy("gram", "low", "high", "core", F.coalesce("span", "context").alias("span")).agg(F.min("context").alias("context"))
    parts = recurring(spans, "gram", "low", "core").groupBy(*key).agg(F.collect_list(F.struct("low", "high")).alias("parts"))

    def windows(part: Column) -> Column:
        return F.transform(F.sequence(part["low"], part["high"]), lambda at: F.struct(at.alias("at"), around(at, window - at).alias("bytes")))

    tried = contexts.join(parts, key).select(*key, F.inline(F.flatten(F.transform("parts", windows)))).where("bytes IS NOT NULL")
    found = recurring(work.stored(tried, "windows"), "gram", "at", "bytes").select(*key, F.col("at").alias("least"), F.col("at").alias("most"))
    reach = found.unionByName(whole).groupBy(*key).agg(F.max("most").alias("before"), (window - F.min("least")).alias("after"))
    reach = work.stored(reach, "large-extents")
    work.drop("ranges", "whole", "windows")
    return reach


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """The spans (start, end) in bytes of each text that repeated windows cover: text_key, doc_id, spans.

    ``docs`` has doc_id, text and text_key.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    found = work.stored(anchors(docs, window), "anchors")
    contexts = found.groupBy("gram", "context", "before", "after").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "doc_id", "at")).alias("sample")
    )
    contexts = work.stored(contexts, "contexts")

    # Equal surroundings: every window around the anchor is repeated.
    copied = contexts.where((F.col("copies") > 1) & (F.col("before") + F.col("after") >= window)).select("gram", "context", "before", "after")
    copied = work.stored(copied, "copied")
    # Equal grams in different surroundings: the texts must be compared.
    several = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.struct("gram", "n", "context", "copies", "before", "after", "sample.at")
    places = contexts.join(several, "gram").groupBy("sample.text_key", "sample.doc_id").agg(F.collect_list(place).alias("places"))
    places = work.stored(places, "places")
    work.drop("contexts")
    same = (places["text_key"] == docs["text_key"]) & places["doc_id"].eqNullSafe(docs["doc_id"])
    surroundings = work.stored(cut_contexts(docs.join(places, same).select("text", "places")), "surroundings")
    work.drop("places")

    partly = work.stored(compare_contexts(surroundings.where(F.col("n") <= GROUP), window), "extents")
    large = surroundings.where(F.col("n") > GROUP)
    if not large.isEmpty():
        partly = partly.unionByName(compare_large_groups(large, window, work))

    reach = copied.unionByName(partly).select("gram", "context", F.col("before").alias("back"), F.col("after").alias("on"))
    spans = found.join(reach, ["gram", "context"]).select("text_key", "doc_id", (F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("on")).alias("end"))
    spans = work.stored(spans.distinct().groupBy("text_key", "doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans")
    work.drop("anchors", "copied", "surroundings", "extents", "large-extents")
    return spans


def remove_repeated_passages(docs: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts every byte that a repeated string of ``window`` bytes covers, wherever else it starts.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes, which may begin or end inside a character. One row for each row of
    ``docs``; all copies of a repeated text lose it. A NULL text is empty, and texts shorter
    than ``window`` stay whole.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    keyed = docs.select(docs[id_column].cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept, sizes = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, parts, end, n = text.encode(), [], 0, 0
                for span in spans or ():
                    if span["start"] > end or not n:
                        parts.append(raw[end : span["start"]])
                        n += 1
                    end = max(end, span["end"])
                parts.append(raw[end:])
                kept.append(b"".join(parts))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    found = repeated_spans(keyed, window)
    same = (found["text_key"] == keyed["text_key"]) & found["doc_id"].eqNullSafe(keyed["doc_id"])
    joined = keyed.join(found, same, "left").select(keyed["doc_id"], "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
