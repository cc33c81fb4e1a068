"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Each permutation gives two values of a signature, its minimum and its maximum, so a
signature takes half the hash evaluations. Documents that agree in a whole band of values
share a bucket; buckets only propose comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.columns import text_blocks
from cardioframe.llm.components import connected_components
from cardioframe.llm.shingles import mixed, shared, shingle_hashes
from cardioframe.llm.workspace import Workspace

#: 32 bands of four values: two documents with a similarity of 0.75 share no bucket once in 190,000 cases.
BANDS = 32
PERMUTATIONS_PER_BAND = 2
#: Larger buckets are cut into blocks of about this many members, and each pair of blocks is a group of its own.
BLOCK = 2048
#: Least part of the signature values that two documents must share to be compared in full. The
#: share's standard deviation is under 0.04, so a similarity of 0.75 falls short less often than the bands miss it.
LEAST_AGREEMENT = 0.55

SIGNED = "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>"


def min_max_values(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A signature for each set that begins at ``heads``: minimum and maximum under each permutation in turn."""
    factors = mixed(np.arange(1, BANDS * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    values = np.empty((len(heads), 2 * len(factors)), np.uint64)
    if len(heads):
        for i, factor in enumerate(factors):
            permuted = hashes * factor
            values[:, 2 * i] = np.minimum.reduceat(permuted, heads)
            values[:, 2 * i + 1] = np.maximum.reduceat(permuted, heads)
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """The bucket of each signature in each band."""
    banded = values.reshape(len(values), BANDS, 2 * PERMUTATIONS_PER_BAND)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for i in range(banded.shape[2]):
        keys = mixed(keys + banded[:, :, i])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Shingle count, a 128-bit key of the shingle set and the bucket in each band of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("text")):
                hashes, offsets = shingle_hashes(texts)
                full, n = np.flatnonzero(np.diff(offsets)), len(texts)
                node = np.zeros((n, 2), np.uint64)
                if len(full):
                    node[full, 0] = np.add.reduceat(mixed(hashes), offsets[full])
                    node[full, 1] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), offsets[full])
                size = np.zeros(n + 1, np.int64)
                size[full + 1] = BANDS
                keys = band_keys(min_max_values(hashes, offsets[full]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, n),
                        batch.column("text_hash").slice(done, n),
                        pa.array(np.diff(offsets)),
                        pa.array([x.tobytes() for x in node], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(size), pa.int32()), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "node", "bands"],
                )
                done += n

    return docs.mapInArrow(sign, SIGNED)


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 500
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                a, a_ends = shingle_hashes(part.column("text_a"))
                b, b_ends = shingle_hashes(part.column("text_b"))
                keep = []
                for i in range(part.num_rows):
                    one, two = a[a_ends[i] : a_ends[i + 1]], b[b_ends[i] : b_ends[i + 1]]
                    both = shared(one, two)
                    keep.append(100 * both >= percent * (len(one) + len(two) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a binary, b binary")


def joining_links(group: pa.Table, percent: int) -> pa.Table:
    """Links within one pair of blocks of a bucket that join what was apart, each confirmed on full sets.

    Members of different components are compared unless an earlier link already joins them
    or they met in an earlier band, so there are fewer links than members.
    """
    hashes, offsets = shingle_hashes(group.column("text"))
    values = min_max_values(hashes, offsets[:-1])
    keys, short = band_keys(values), (values >> np.uint64(20)).astype(np.uint8)
    here = int(np.flatnonzero(keys[0] == group.column("bucket")[0].as_py())[0])
    block = group.column("block").to_numpy()
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    component = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    largest = component == np.bincount(component).argmax()
    size = np.diff(offsets)
    done = largest.copy()
    a, b = [], []
    for x in np.flatnonzero(~largest):
        done[x] = True
        other = np.flatnonzero((component != component[x]) & (~done | largest) & ((low == high) | (block != block[x])))
        other = other[100 * np.minimum(size[other], size[x]) >= percent * np.maximum(size[other], size[x])]
        other = other[(short[other] == short[x]).mean(axis=1) >= LEAST_AGREEMENT]
        other = other[(keys[other] == keys[x]).argmax(axis=1) == here]
        for y in other:
            if component[x] != component[y]:
                both = shared(hashes[offsets[x] : offsets[x + 1]], hashes[offsets[y] : offsets[y + 1]])
                if 100 * both >= percent * (size[x] + size[y] - both):
                    a.append(x)
                    b.append(y)
                    component[component == component[x]] = component[y]
    node = group.column("node")
    return pa.table({"a": node.take(pa.array(a, pa.int64())), "b": node.take(pa.array(b, pa.int64()))})


def _grouped(docs: DataFrame, percent: int, id_column: str, text_column: str) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and whether a row is the one of its group to keep."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    stored = work.stored

    text = docs.select(
        docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    signed = stored(signatures(text), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("bands").alias("bands")
    )
    banded = nodes.select("node", "sample", F.explode("bands").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared_buckets, "bucket"), "members")

    samples = members.groupBy("node").agg(F.first("sample").alias("sample")).select("node", "sample.*")
    same = samples["doc_id"].eqNullSafe(text["doc_id"]) & (samples["text_hash"] == text["text_hash"])
    texts = stored(text.join(samples, same).select("node", "text").dropDuplicates(["node"]), "texts")

    # First every member of a bucket is compared with one of them.
    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"))
    pairs = members.join(centres, "bucket").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(similar_pairs(pairs, texts, percent), "first-links")
    found = connected_components(links)

    # Then buckets whose members are still apart are searched in full, block against block.
    labelled = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("first"), F.max("component").alias("last"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    apart = labelled.join(sizes.where("first <> last").select("bucket", blocks.alias("blocks")), "bucket")
    dealt = apart.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.join(texts, "node").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component", "text"
    )
    more = cells.groupBy("bucket", "low", "high").applyInArrow(lambda group: joining_links(group, percent), "a binary, b binary")
    found = connected_components(links.unionByName(stored(more, "further-links")))
    work.drop("members", "texts")

    grouped = signed.join(found, "node", "left").withColumn("group", F.coalesce("component", "node"))
    row = F.struct("doc_id", "text_hash")
    named = F.min(F.when(F.col("doc_id").isNotNull(), row))
    keepers = grouped.where("n_shingles > 0").groupBy("group").agg(F.coalesce(named, F.min(row)).alias("keeper"))
    alone = F.col("n_shingles") == 0
    return grouped.join(keepers, "group", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (alone | row.eqNullSafe(F.col("keeper"))).alias("keeper"),
    )


def group_near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles share at least ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest id that links reach) and kept
    (whether it is the document's own), one row for each row of ``docs``. Documents with
    equal sets are one node, so copies cost nothing further. Texts without words are linked
    with nothing. A document without an id takes part, but gives a group its id only if no
    member has one.
    """
    grouped = _grouped(docs, percent, id_column, text_column)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group, the one with the smallest id.

    Rows equal in id and text are one document and stay together. Texts without words stay.
    """
    kept = _grouped(docs, percent, id_column, text_column).where("keeper").select("doc_id", "text_hash").distinct()
    text_hash = F.xxhash64(F.coalesce(docs[text_column].cast("string"), F.lit("")))
    same = docs[id_column].cast("long").eqNullSafe(kept["doc_id"]) & (text_hash == kept["text_hash"])
    return docs.join(kept, same, "left_semi")
