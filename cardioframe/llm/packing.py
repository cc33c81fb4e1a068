"""Packs tokenised documents into as few fixed-length training sequences as it can.

Best fit needs only the lengths: a histogram of at most ``limit`` lengths is packed on
the driver, whatever the number of documents. The plan gives ranges of ranks within
each length to ranges of sequences, and every piece takes its place by its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardioframe.llm.columns import text_blocks
from cardioframe.llm.encoding import byte_level_encoder
from cardioframe.session import job_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
PLAN = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, begin long"


def best_fit(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Packs counts of lengths, longest first, each into the tightest sequences that have room.

    Returns rows (length, first rank, end rank, pieces per sequence, first sequence,
    offset in the sequence). Sequences with the same room are taken in whole ranges, so
    the number of rows depends on ``limit``, not on the counts.
    """
    rooms: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}
    plan, made = [], 0

    def give(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, end = 0, histogram[length]
        while rank < end:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = limit, made
                count = -(-(end - rank) // (limit // length))
                made += count
            each = min(room // length, end - rank)
            used = min(count, (end - rank) // each)
            plan.append((length, rank, rank + used * each, each, first, limit - room))
            rank += used * each
            give(room - each * length, first, used)
            give(room, first + used, count - used)
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int, end_id: int) -> DataFrame:
    """The pieces of each document with their lengths, checksums and places among equals in their task.

    A document longer than ``limit`` is cut so that only its first piece is shorter.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = byte_level_encoder(tokenizer_path), np.zeros(limit + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                total = np.diff(offsets)
                count = -(-total // limit)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                head = (total - (count - 1) * limit)[doc]
                start = np.where(piece == 0, 0, head + (piece - 1) * limit)
                length = np.where(piece == 0, head, limit)
                at = offsets[doc] + start
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                size = np.bincount(length, minlength=limit + 1)
                place = np.empty(len(length), np.int64)
                place[order] = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
                place += seen[length]
                seen += size
                doc_ids = batch.column("doc_id").slice(done, len(texts)).take(pa.array(doc))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                     pa.array(np.full(len(doc), part), pa.int32()), pa.array(place)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"],
                )

    return docs.mapInArrow(pieces, PIECES)


def pack(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Places every piece of every document in a sequence of at most ``limit`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A NULL or
    empty text is one piece that holds only the end id. Repeated rows are packed as often
    as they occur, and rows without an id keep none. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    # The written table fixes each piece's part and place, which a repeated task might deal anew.
    folder = job_folder(spark, "pieces")
    token_pieces(text, tokenizer_path, limit, end_id).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)

    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("count"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit(histogram, limit), PLAN)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(F.broadcast(plan), "length").where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("begin") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
