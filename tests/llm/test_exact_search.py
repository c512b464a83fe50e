"""The exact search against all inner products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import exact_search
from postlens.llm.exact_search import top_products, whole_vectors

SCHEMA = "vec_id long, vector array<long>, asked boolean, score string, id string"


def expected(rows, k):
    found = []
    rows = {(i, tuple(v)): asked for i, v, asked in rows if i is not None and v is not None}
    for (own, query), asked in rows.items():
        if asked:
            others = [(-sum(a * b for a, b in zip(query, v, strict=False)), i) for (i, v) in rows if i != own]
            found += [(own, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for the test: groups, many copies, ties, large numbers and missing ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (6, 12))
    made = [(i, (centres[i % 6] + rng.normal(0, 20, 12)).astype(int).tolist()) for i in range(900)]
    made += [(i, made[7][1]) for i in range(900, 1100)]
    made += [(1100, [0] * 12), (1101, []), (1102, None), (None, [1] * 12), (1103, [3]), (1104, [1 << 28] * 12)]
    made.append(made[0])
    return [(i, v, bool(i is not None and (i % 20 == 0 or i > 1090))) for i, v in made]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("k", [1, 5])
def test_highest_products(spark, vectors, k, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 16)
    got = top_products(frame(spark, vectors), F.col("asked"), k).collect()
    assert sorted(map(tuple, got)) == expected(vectors, k)


def test_search_stops_early():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (4000, 3))
    vectors[17] = [500, 400, 300]
    rows = [(i, v) for i, v in enumerate(vectors)]
    columns = [pa.array([i for i, _ in rows]), pa.array([v.tolist() for _, v in rows])]
    batch = pa.RecordBatch.from_arrays(columns, names=["id", "vector"])
    [block] = exact_search._blocks(iter([batch]), 4096, True)
    lists = exact_search.Lists(*(block.column(n)[0].as_py() for n in ("ids", "vectors", "lists", "width")))
    read = []
    lists.vectors.setflags(write=False)
    numbers = lists.numbers

    class Counting(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple) and isinstance(key[1], slice):
                read.append(len(key[0]))
            return np.asarray(super().__getitem__(key))

    lists.numbers = lambda q: (numbers(q)[0].view(Counting), numbers(q)[1])
    nothing = np.zeros(0, dtype=np.int64)
    scores, found = lists.search(-1, np.array([1, 1, 1]), 1, nothing, nothing)
    assert (scores.tolist(), found.tolist()) == ([1200], [17])
    assert sum(read) < 100


def test_few_rows(spark):
    assert top_products(frame(spark, []), F.col("asked")).count() == 0
    one = [(1, [1, 2], True)]
    assert top_products(frame(spark, one), F.col("asked")).count() == 0
    two = [*one, (2, [3, 4], False)]
    assert [tuple(r) for r in top_products(frame(spark, two), F.col("asked")).collect()] == [(1, 1, 2, 11)]


def test_whole_vectors(spark):
    given = [[0.5, -0.001], [float("nan")], [float("inf"), 1.0], [None, 1.0], None, []]
    rows = spark.createDataFrame([(v,) for v in given], "v array<float>")
    assert [r[0] for r in rows.select(whole_vectors(rows, "v")).collect()] == [[128, -1], None, None, None, None, []]
