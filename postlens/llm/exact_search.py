"""Exact search for the vectors with the highest inner products.

Fagin's threshold algorithm: for each dimension a list of the vectors sorted by
that component. A query reads the lists of all its dimensions from the end that
helps it most, and scores every vector that it meets. No vector further down can
score more than the components at the present depth would together, so the search
stops once this bound lies below the k-th best score.

The lists are made for blocks of vectors and stored. Blocks of queries meet blocks
of vectors in the cells of a grid, and a query takes its best scores along from
block to block. Every query is compared with all vectors, so the work grows with
the product of both numbers; a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.store import saved

#: Vectors of a block; places in a list take two bytes each.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
#: Blocks of vectors that one cell of the grid holds on average.
CELL_BLOCKS = 8
#: How far a query reads down the lists before it looks at the bound for the first time.
FIRST_DEPTH = 8

BLOCK = "block long, width int, ids binary, vectors binary, lists binary"


def whole_vectors(rows: DataFrame, vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if one is null or not finite."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def _blocks(batches: Iterator[pa.RecordBatch], size: int, with_lists: bool) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``id`` and ``vector`` in blocks; shorter vectors end with zeros."""

    def block(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        width = max(len(v) for _, v in rows)
        vectors = np.zeros((len(rows), width), dtype="<i8")
        for place, (_, values) in enumerate(rows):
            vectors[place, : len(values)] = values
        ids = np.array([i for i, _ in rows], dtype="<i8")
        lists = np.argsort(vectors.T, axis=1, kind="stable").astype("<u2") if with_lists else np.zeros(0)
        number = int(np.bitwise_xor.reduce(ids * np.int64(0x9E3779B97F4A7C1)))  # any number will do
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.array([width], pa.int32()),
                *(pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, lists)),
            ],
            names=["block", "width", "ids", "vectors", "lists"],
        )

    rows: list[tuple[int, np.ndarray]] = []
    for batch in batches:
        vectors = batch.column("vector")
        for place, key in enumerate(batch.column("id").to_pylist()):
            rows.append((key, vectors[place].values.to_numpy(zero_copy_only=False)))
            if len(rows) == size:
                yield block(rows)
                rows = []
    if rows:
        yield block(rows)


class Lists:
    """A block of vectors with a sorted list of them for each dimension."""

    def __init__(self, ids: bytes, vectors: bytes, lists: bytes, width: int) -> None:
        self.ids = np.frombuffer(ids, dtype="<i8")
        self.vectors = np.frombuffer(vectors, dtype="<i8").reshape(len(self.ids), width)
        self.lists = np.frombuffer(lists, dtype="<u2").reshape(width, len(self.ids))
        self.largest = float(np.abs(self.vectors.astype(float)).max(initial=0))
        self.exact: dict[type, np.ndarray] = {}

    def numbers(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and query in the fastest type that holds every sum exactly."""
        total = self.largest * float(np.abs(query.astype(float)).sum())
        kind = np.float32 if total < 2**24 else np.float64 if total < 2**53 else np.int64
        if kind not in self.exact:
            self.exact[kind] = self.vectors.astype(kind)
        return self.exact[kind], query.astype(kind)

    def search(
        self, own: int, query: np.ndarray, k: int, scores: np.ndarray, found: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k best of this block and of what was ``found`` before, best first."""
        width, n = min(len(query), len(self.lists)), len(self.ids)
        used = np.flatnonzero(query[:width])
        vectors, query = self.numbers(query[:width])
        unseen = self.ids != own
        if len(used):
            lists = np.where(query[used, None] > 0, self.lists[used, ::-1], self.lists[used])
        start, depth = 0, FIRST_DEPTH if len(used) else n
        while True:
            met = np.zeros(n, dtype=bool)
            met[lists[:, start:depth] if len(used) else slice(None)] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            score = (vectors[new, :width] @ query).astype(np.int64)
            if len(scores) == k:
                better = score >= scores[-1]
                new, score = new[better], score[better]
            if len(new):
                scores, found = np.concatenate([scores, score]), np.concatenate([found, self.ids[new]])
                best = np.lexsort((found, -scores))[:k]
                scores, found = scores[best], found[best]
            if depth >= n or not unseen.any():
                return scores, found
            bound = int(vectors[lists[:, depth - 1], used] @ query[used])
            if len(scores) == k and bound < scores[-1]:
                return scores, found
            start, depth = depth, min(n, 2 * depth)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each query in the blocks that it meets in a row."""
    last, ids, queries, best = None, np.zeros(0), np.zeros((0, 0)), []

    def found() -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in best]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(ids, sizes), pa.int64()),
                pa.array(np.concatenate([x for _, x in best]), pa.int64()),
                pa.array(np.concatenate([x for x, _ in best]), pa.int64()),
            ],
            names=["query_id", "vec_id", "score"],
        )

    nothing = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for row in range(len(batch)):
            pair = batch.slice(row, 1).to_pylist()[0]
            if pair["query_ids"] != last:
                if last is not None:
                    yield found()
                last = pair["query_ids"]
                ids = np.frombuffer(last, dtype="<i8")
                queries = np.frombuffer(pair["queries"], dtype="<i8").reshape(len(ids), -1)
                best = [(nothing, nothing)] * len(ids)
            lists = Lists(*(pair[name] for name in ("ids", "vectors", "lists", "width")))
            best = [
                lists.search(own, query, k, *before)
                for own, query, before in zip(ids.tolist(), queries, best, strict=True)
            ]
    if last is not None:
        yield found()


def top_products(rows: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query.

    ``rows`` holds whole numbers in the array column ``vector``; ``queries`` tells
    which rows are searched with. Each is compared with all rows but those of its
    own id. Equal scores go to the smaller id; with fewer than k others, all are
    returned.

    Rows without an id or a vector take no part, repeated rows count once, and
    vectors of different lengths compare as if the shorter one ended with zeros.
    Scores must fit a long. No rows or no queries give no result.
    """
    given = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asked"))
    given = given.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    # of many equal vectors only the first k besides a query's own can be among its best
    same = Window.partitionBy("vector").orderBy("id")
    firsts = given.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    index = saved(
        firsts.select("id", "vector").distinct().mapInArrow(partial(_blocks, size=BLOCK_VECTORS, with_lists=True), BLOCK),
        "sorted-lists",
    )
    asked = given.where("asked").select("id", "vector").distinct()
    asked = saved(asked.mapInArrow(partial(_blocks, size=BLOCK_QUERIES, with_lists=False), BLOCK), "queries")
    across, down = max(1, asked.count()), -(-index.count() // CELL_BLOCKS) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.select(
        F.pmod("block", F.lit(across)).cast("int").alias("column"),
        spread(down).alias("row"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    index = index.select(
        spread(across).alias("column"), F.pmod("block", F.lit(down)).cast("int").alias("row"),
        "ids", "vectors", "lists", "width",
    )
    pairs = asked.join(index.hint("merge"), ["column", "row"]).drop("column", "row")
    found = pairs.mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for one in fifty embeddings, among all of them."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = rows.select("vec_id", whole_vectors(rows, "embedding").alias("vector"))
    return top_products(rows, F.col("vec_id") % 50 == 0)
