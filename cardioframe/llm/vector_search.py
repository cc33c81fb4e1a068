"""Exact search for the vectors with the largest inner products, on an impact-ordered index.

Components are whole numbers, rounded to coarse impacts in the index. A search adds up
posting segments in descending order of impact, and stops once what is not yet added
provably leaves few vectors in question; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of the index, and queries in one block of queries.
INDEX_BLOCK = 16_384
QUERY_BLOCK = 256
#: Components are rounded to impacts this far apart.
LEVEL = 16
#: Least magnitude of the impacts in each step of a search, in descending order.
STEPS = (256, 128, 64, 32, 0)

BLOCKS = "block string, ids binary, vectors binary, width int"


class ImpactIndex:
    """Posting segments of one block of vectors (rows of whole numbers).

    A segment holds the postings of all dimensions whose quantised impact falls in one of
    the STEPS. Most vectors have postings in most dimensions, so a segment is kept as a
    matrix with zeros elsewhere, and one product adds it to the scores of many queries.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impacts = np.round(vectors / LEVEL) * LEVEL
        self.segments, self.missing = [], []
        rest, above = vectors.astype(np.float64), np.inf
        for least in STEPS:
            size = np.abs(impacts)
            segment = np.where((size >= least) & (size < above), impacts, 0.0)
            rest, above = rest - segment, least
            self.segments.append(segment)
            # Length of what each vector has beyond the segments so far, rounding included.
            self.missing.append(np.sqrt((rest * rest).sum(axis=1)))

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, positions of vectors that certainly include its k best.

        Segments are added by descending impact. What a vector still misses changes its score
        by at most the product of the two lengths; a query stops once few vectors can reach
        the k-th best score that is certain by then.
        """
        n = len(self.vectors)
        found: list[np.ndarray] = [np.arange(n)] * len(queries)
        open_, length = np.arange(len(queries)), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        scores = np.zeros((len(queries), n))
        for segment, missing in zip(self.segments, self.missing, strict=True):
            if n <= 8 * k or not len(open_):
                break
            scores += queries[open_] @ segment.T
            going = np.ones(len(open_), bool)
            for i, query in enumerate(open_.tolist()):
                slack = missing * length[query] + 1
                certain = np.partition(scores[i] - slack, n - k)[n - k]
                found[query] = np.flatnonzero(scores[i] + slack >= certain)
                going[i] = len(found[query]) > 8 * k
            open_, scores = open_[going], scores[going]
        return found


def whole_vectors(table: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, vector) with components floor(scale * x); vectors that are NULL, empty or hold NULL or non-finite components are left out."""
    vector = table[vector_column].cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    # The condition is part of the expression, as filters may run after it.
    whole = F.when(usable, F.transform(vector, lambda x: F.floor(x * scale).cast("bigint")))
    rows = table.select(table[id_column].cast("bigint").alias("id"), whole.alias("vector"))
    return rows.where("id is not null and size(vector) > 0")


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of at most ``size`` vectors of one width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            name = f"{width}-{ids[0]}-{ids[-1]}-{len(ids)}-{hash(ids.tobytes())}"
            return pa.RecordBatch.from_pylist([{"block": name, "ids": ids.tobytes(), "vectors": vectors.tobytes(), "width": width}], schema)

        schema = pa.schema([("block", pa.string()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32())])
        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("vector")
            lengths = lists.value_lengths().to_numpy()
            for width in np.unique(lengths).tolist():
                of = np.flatnonzero(lengths == width)
                vectors = lists.take(pa.array(of)).flatten().to_numpy().reshape(-1, width)
                for at in range(0, len(of), size):
                    held.setdefault(width, []).append((ids[of[at : at + size]], vectors[at : at + size]))
                    if sum(len(x) for x, _ in held[width]) >= size:
                        yield block(width)
        for width in list(held):
            yield block(width)

    return rows.mapInArrow(pack, BLOCKS)


def search(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the largest inner products for each query: query_id, rank, vec_id, score.

    Both tables hold rows (id, vector) of whole numbers. A candidate with the query's own id
    is no match; equal scores rank by smaller id. Only vectors of equal width are compared.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != name:
                    ids = np.frombuffer(row["ids"], np.int64)
                    name, index = row["block"], ImpactIndex(np.frombuffer(row["vectors"], np.int64).reshape(-1, row["width"]))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                query_vectors = np.frombuffer(row["query_vectors"], np.int64).reshape(-1, row["width"])
                own = max(((ids == q).sum() for q in query_ids), default=0)
                out: list[list[np.ndarray]] = [[], [], []]
                for query_id, query, possible in zip(query_ids, query_vectors, index.search(query_vectors, k + int(own)), strict=True):
                    possible = possible[ids[possible] != query_id]
                    score = index.vectors[possible] @ query
                    first = np.lexsort((ids[possible], -score))[:k]
                    for column, value in zip(out, (np.full(len(first), query_id), ids[possible[first]], score[first]), strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])

    # Every block of queries meets every block of the index: few, large rows on both sides. Index
    # blocks are dealt over all tasks, and each task gets its own copy of the queries.
    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = blocks(candidates, INDEX_BLOCK).withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks)).cast("int"))
    asked = blocks(queries, QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "width")
    copied = asked.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    met = index.repartition(tasks, "width", "task").join(copied.repartition(tasks, "width", "task"), ["width", "task"])
    met = met.mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
