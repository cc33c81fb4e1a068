"""Token ids of a corpus in flat binary files that training jobs map into memory.

Each partition has three little-endian files: ``.ids`` holds the unsigned ids of its
documents one after the other, ``.offsets`` the n + 1 unsigned 64-bit places where its
documents begin, and ``.docs`` their signed 64-bit ids. The table ``parts`` beside them
names the files of each partition. A position in the whole corpus is a place in the
file plus the ids of all earlier partitions.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardioframe.llm.columns import text_blocks
from cardioframe.llm.encoding import byte_level_encoder

PARTS = "part int, name string, n_docs long, n_ids long, id_type string"
#: Stands in a .docs file for a document without an id.
NO_ID = np.iinfo(np.int64).min


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, in ascending order of document ids.

    ``folder`` must not exist yet and must be reachable from every executor. Documents
    without an id come first; a NULL text counts as empty. Every attempt of a task writes
    files of its own, and only those of the attempt that Spark commits are in ``parts``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        kind = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
        n_docs = n_ids = 0
        with (
            store.open_output_stream(f"{path}/{name}.ids") as id_file,
            store.open_output_stream(f"{path}/{name}.offsets") as offset_file,
            store.open_output_stream(f"{path}/{name}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                doc_file.write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += batch.num_rows
                for texts in text_blocks(batch.column("text")):
                    ids, offsets = encoder.encode(texts)
                    id_file.write(np.insert(ids, offsets[1:], end_id).astype(kind).tobytes())
                    offset_file.write((n_ids + offsets[1:] + np.arange(1, len(offsets))).astype("<u8").tobytes())
                    n_ids += len(ids) + len(texts)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "n_docs": n_docs, "n_ids": n_ids, "id_type": kind}],
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("id_type", pa.string())]),
        )

    text = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    ordered = text.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/parts")


def mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers; a local or mounted file is mapped into memory, not read."""
    if not store.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files: doc_id, start among all ids, n_tokens, ids_crc32."""
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = mapped(store, f"{path}/{row['name']}.ids", row["id_type"])
            offsets = mapped(store, f"{path}/{row['name']}.offsets", "<u8").astype(np.int64)
            docs = mapped(store, f"{path}/{row['name']}.docs", "<i8")
            for at in range(0, len(docs), 10_000):
                ends = offsets[at : at + 10_001]
                some = np.asarray(docs[at : at + 10_000])
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int64(), mask=some == NO_ID), pa.array(row["base"] + ends[:-1]), pa.array(np.diff(ends)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = max(1, parts.count())
    return based.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
