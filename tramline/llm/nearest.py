"""Exact nearest neighbours by a block matrix join over quantised vectors.

Query and candidate vectors are packed into blocks, and every query block meets every candidate block as one row.  In such
a tile a single matrix product of 8-bit values gives all distances between the quantised vectors.  A true distance differs from that
by no more than the two quantisation errors, so pairs whose lowest possible distance exceeds the k-th best so far are left out for sure.
The others are computed again in double precision from the original vectors, and a heap keeps each query's best.

Vectors that are null, zero, or hold null or non-finite components take no part, and vectors are only compared with
others of their length.  Repeated rows count once.  Ties go to the smaller id.  A query's own id is no candidate of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.session import checkpoint_root

BLOCK = "size int, block long, ids binary, vectors binary"
HELD = 1 << 16
# Query blocks whose heaps a task holds at once.
HEAP_BLOCKS = 64


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id and vector of the vectors that take part, each once."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).distinct()


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of equal length into blocks of at most so many rows."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["vector"]
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(zero_copy_only=False).astype("<f4")
            first = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                for at in range(0, len(same), rows):
                    chosen = same[at : at + rows]
                    block = flat[first[chosen][:, None] + np.arange(size)]
                    yield pa.RecordBatch.from_pylist([{"size": int(size), "block": number, "ids": ids[chosen].tobytes(), "vectors": block.tobytes()}], pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]))
                    number += 1

    return vectors.mapInArrow(packed, BLOCK)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, the scale of each row, and the length of its quantisation error."""
    scale = np.abs(vectors).max(1).astype(float) / 127
    values = np.rint(vectors / scale[:, None]).astype(np.int8)
    return values, scale, np.sqrt(((vectors - values * scale[:, None]) ** 2).sum(1))


class Best:
    """The k nearest candidates of each query in a block, in heaps whose top is the farthest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors.astype(float), k
        self.values, self.scale, self.error = quantised(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        values, scale, error = quantised(vectors)
        # Products of 8-bit values are whole numbers, which doubles hold exactly.
        product = (self.values.astype(float) @ values.T.astype(float)) * np.outer(self.scale, scale)
        own, other = (((v.astype(float) * s[:, None]) ** 2).sum(1) for v, s in ((self.values, self.scale), (values, scale)))
        distance = np.sqrt(np.maximum(own[:, None] + other[None, :] - 2 * product, 0))
        margin = self.error[:, None] + error[None, :] + 1e-6 * np.sqrt(own[:, None] + other[None, :])
        itself = self.ids[:, None] == ids[None, :]
        limit = np.array([-h[0][0] if len(h) == self.k else np.inf for h in self.heaps])
        if len(ids) > self.k:
            highest = np.where(itself, np.inf, distance + margin)
            limit = np.minimum(limit, np.partition(highest, self.k - 1, 1)[:, self.k - 1])
        query, candidate = np.nonzero((distance - margin <= limit[:, None]) & ~itself)
        exact = np.empty(len(query))
        vectors = vectors.astype(float)
        for at in range(0, len(query), HELD):
            gap = self.vectors[query[at : at + HELD]] - vectors[candidate[at : at + HELD]]
            exact[at : at + HELD] = np.sqrt((gap * gap).sum(1))
        order = np.lexsort((ids[candidate], exact, query))
        query, exact, found = query[order], exact[order], ids[candidate[order]]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        for q, d, i in zip(*(x[place < self.k].tolist() for x in (query, exact, found)), strict=True):
            if len(self.heaps[q]) < self.k:
                heappush(self.heaps[q], (-d, -i))
            else:
                heappushpop(self.heaps[q], (-d, -i))

    def rows(self) -> pa.RecordBatch:
        found = [(int(q), -i, -d) for q, heap in zip(self.ids, self.heaps, strict=True) for d, i in heap]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, candidates: DataFrame, key: str, vector: str, k: int = 10, lanes: int = 64, query_rows: int = 512) -> DataFrame:
    """The k nearest candidates of every query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Candidate blocks are dealt into lanes and query blocks go to every lane; the queries should be the smaller table.  More query blocks than a task can
    hold heaps for form several rounds, each with lanes of its own, so that no heap is given up before it has met its whole lane.
    """
    checkpoint_root(queries.sparkSession)
    once = usable(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    packed = blocks(once, query_rows).checkpoint()
    rounds = 1 + packed.count() // (HEAP_BLOCKS * 3 // 4)
    own_round = F.pmod(F.xxhash64("block"), F.lit(rounds)).cast("int").alias("round")
    asked = packed.select("size", own_round, F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("block").alias("asking"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    given = blocks(usable(candidates, key, vector), 2048).withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))
    given = given.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    tiles = given.join(asked, ["lane", "round", "size"]).select("size", "ids", "vectors", "asking", "query_ids", "query_vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Best] = {}
        for batch in batches:
            for tile in range(batch.num_rows):
                size, ids, vectors, asking, query_ids, query_vectors = (c[tile].as_py() for c in batch.columns)
                if asking not in held:
                    if len(held) == HEAP_BLOCKS:
                        yield held.pop(next(iter(held))).rows()
                    held[asking] = Best(np.frombuffer(query_ids, np.int64), np.frombuffer(query_vectors, "<f4").reshape(-1, size), k)
                held[asking].add(np.frombuffer(ids, np.int64), np.frombuffer(vectors, "<f4").reshape(-1, size))
        for best in held.values():
            yield best.rows()

    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
