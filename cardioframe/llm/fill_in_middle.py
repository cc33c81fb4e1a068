"""Turns documents into fill-in-the-middle examples for training.

A document is cut into prefix, middle and suffix at two places, and the middle moves to
the end, so that a left-to-right model learns to fill gaps. Texts are first stored as
compressed frames (``store_frames``); each epoch can then cut them anew, by another seed,
from that store. A long text is never held as a whole beside its frames.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.framed_text import FRAMES, FramedText, sha256

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def rearranged(text: FramedText, form: str, first: int, second: int) -> Iterator[str]:
    """The example that ``form`` makes of a text cut at two places: ``plain``, ``psm`` or ``spm``."""
    if form == "plain":
        return text.read()
    prefix, suffix = chain([PREFIX], text.read(0, first)), chain([SUFFIX], text.read(second))
    return chain(*((suffix, prefix) if form == "spm" else (prefix, suffix)), [MIDDLE], text.read(first, second))


def restored(example: FramedText, form: str) -> Iterator[str]:
    """The text that an example was made of."""
    if form == "plain":
        return example.read()
    turn = example.find(PREFIX if form == "spm" else SUFFIX, len(PREFIX))
    middle = example.find(MIDDLE, turn + len(SUFFIX))
    one, two = (len(PREFIX), turn), (turn + len(SUFFIX), middle)
    prefix, suffix = (two, one) if form == "spm" else (one, two)
    return chain(example.read(*prefix), example.read(middle + len(MIDDLE)), example.read(*suffix))


def store_frames(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes each text as compressed frames and returns the stored table: doc_id, n, marked, frames.

    ``n`` counts code points; ``marked`` texts contain one of the markers themselves. A NULL
    text counts as empty. One row for each row of ``docs``, repeated rows included.
    """

    @F.arrow_udf(FRAMES)
    def frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("data", pa.binary())]))
        for texts in batches:
            yield pa.array([FramedText.of([text.as_py()]).frames for text in texts], kind)

    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    stored = docs.select(docs[id_column].alias("doc_id"), F.length(text).cast("long").alias("n"), marked.alias("marked"), frames(text).alias("frames"))
    stored.write.parquet(folder)
    return docs.sparkSession.read.schema(stored.schema).parquet(folder)


def with_cuts(framed: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Adds form, first_cut and second_cut, drawn from a hash of seed and id: the same for equal ids in any run.

    Empty and marked texts stay plain, and so do ``plain_percent`` of the others; ``spm_percent``
    of the rest put the suffix first. A missing id is hashed as an empty one.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = framed.withColumn("draws", F.array(*[F.conv(F.substring(key, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]))
    one, two = (F.col("draws")[i] % (F.col("n") + 1) for i in range(2))
    plain = (F.col("n") == 0) | F.col("marked") | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < spm_percent, "spm").otherwise("psm")
    return draws.withColumns({"form": form, "first_cut": F.least(one, two), "second_cut": F.greatest(one, two)}).drop("draws")


def example_text() -> Column:
    """The example of each row of ``with_cuts`` as text."""

    @F.arrow_udf("string")
    def text(frames: pa.Array, n: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = zip(frames, n.to_pylist(), form.to_pylist(), first.to_pylist(), second.to_pylist(), strict=True)
        return pa.array(["".join(rearranged(FramedText(f.as_py(), n), *cut)) for f, n, *cut in rows], pa.string())

    return text("frames", "n", "form", "first_cut", "second_cut")


def example_digests() -> Column:
    """Digests of each row's example and of the text restored from it, without holding either as a whole."""

    @F.arrow_udf("struct<output_sha256: string, restored_sha256: string>")
    def digests(frames: pa.Array, n: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        made: tuple[list[str], list[str]] = ([], [])
        for f, length, *cut in zip(frames, n.to_pylist(), form.to_pylist(), first.to_pylist(), second.to_pylist(), strict=True):
            example = FramedText.of(rearranged(FramedText(f.as_py(), length), *cut))
            made[0].append(sha256(example.read()))
            made[1].append(sha256(restored(example, cut[0])))
        return pa.StructArray.from_arrays([pa.array(m, pa.string()) for m in made], names=["output_sha256", "restored_sha256"])

    return digests("frames", "n", "form", "first_cut", "second_cut")
