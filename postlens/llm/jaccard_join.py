"""Find all documents whose word five-grams are alike, with Bayesian candidate pruning.

Documents with equal five-grams count as one text. Texts that agree in a band of
MinHash values fall into one group, and groups are compared in blocks. Within a
block, MinHash values are compared a few at a time, and a pair is dropped once
it is very unlikely to reach the threshold. The rest are verified exactly. Pairs
never leave a task: it returns counts and one link for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.arrays import Texts, group_hashes, lists, mix, slices, window_hashes
from postlens.llm.components import components
from postlens.llm.repeats import may_repeat, repeated_keys
from postlens.llm.store import saved

BANDS, BAND_ROWS = 64, 8
#: MinHash values compared before each look at a pair's chances, and how often.
STEP, STEPS = 32, 6
BLOCK = 1024


def _minhashes(shingles: np.ndarray, starts: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """MinHash values of sets that begin at ``starts``, one function after the other."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(2 * count, dtype=np.uint64) + np.uint64(1)).astype(np.uint32)
    for a, b in factors.reshape(-1, 2):
        yield np.minimum.reduceat(values * (a | np.uint32(1)) + b, starts)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word ``size``-grams of each text and their rows, ordered by row.

    A text of fewer words has one: all its words. A text without words has none.
    """
    starts, ends, rows = texts.words()
    words = texts.hashes(starts, ends)
    grams, first = window_hashes(words, rows, size)
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(edges) > 0) & (np.diff(edges) < size))
    grams = np.concatenate([grams, group_hashes(words, edges[short], edges[short + 1])])
    where = np.concatenate([rows[first], short])
    order = np.lexsort((grams, where))
    grams, where = grams[order], where[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (where[1:] != where[:-1])
    return grams[new], where[new]


def _bands(grams: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each band of each text with grams, and the texts' rows."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    if not len(starts):
        return np.zeros((0, BANDS), dtype=np.uint64), rows
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i, values in enumerate(_minhashes(grams, starts, BANDS * BAND_ROWS)):
        band = bands[:, i // BAND_ROWS]
        band[:] = mix(band + values + np.uint64(i + 1))
    return bands, rows[starts]


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal MinHash values with which a pair still has a chance.

    With every likeness equally probable beforehand, the chance that it reaches
    ``threshold`` after ``m`` of ``n`` values agreed is that of at most ``m``
    successes in ``n + 1`` draws of this probability.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def _alike(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``left`` and ``right`` sets with a Jaccard likeness of ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    a, b = np.divmod(np.arange(len(left) * len(right)), len(right))
    a, b = left[a], right[b]
    low, high = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    held = (a != b) & (low >= threshold * high)
    if len(left) == len(right) and (left == right).all():
        held &= a < b
    a, b = a[held], b[held]
    if not len(a):
        return a, b
    grams = np.concatenate(sets)
    values = list(_minhashes(grams, np.cumsum(sizes) - sizes, STEP * STEPS))
    matches = np.zeros(len(a), dtype=np.int16)
    for i, value in enumerate(values, 1):
        matches += value[a] == value[b]
        if i % STEP == 0:
            held = matches >= least_matches(i, threshold, tolerance)
            a, b, matches = a[held], b[held], matches[held]
    if not len(a):
        return a, b
    if len(a) < 200:
        common = np.array([len(np.intersect1d(sets[i], sets[j], True)) for i, j in zip(a, b, strict=True)])
    else:
        used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        grams, columns = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
        rows = np.repeat(np.arange(len(used)), sizes[used])
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        both = np.zeros((len(used), len(used)), dtype=np.float32)
        for start in range(0, len(grams), 4096):
            i, j = np.searchsorted(columns, [start, start + 4096])
            part = np.zeros((len(used), 4096), dtype=np.float32)
            part[rows[i:j], columns[i:j] - start] = 1
            both += part @ part.T
        common = both[place[: len(a)], place[len(a) :]]
    held = common >= threshold * (sizes[a] + sizes[b] - common)
    return a[held], b[held]


def _linked(table: pa.Table, threshold: float, tolerance: float) -> pa.Table:
    """Links within one block, or between two: a count for each text, and one to join it by."""
    nodes = table.column("node").to_numpy()
    copies = table.column("copies").to_numpy()
    sets = [x.values.to_numpy().view(np.uint64) for x in table.column("grams")]
    first = table.column("first").to_numpy()
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    a, b = _alike(sets, left, right if len(right) else left, threshold, tolerance)
    n = len(nodes)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root = np.arange(n)
    while len(a):  # each text takes the smallest place that its links reach
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return pa.table({"a": nodes, "b": nodes[root], "links": links.astype(np.int64)})


def near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    size: int = 5,
    tolerance: float = 1e-6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Two documents are linked if the Jaccard likeness of their word ``size``-grams
    is at least ``threshold``; a class holds all documents that links connect.
    Returns the key, ``version`` (a hash of the text), ``class_id`` (the smallest
    key in the class) and ``n_links`` (how many other rows the document is linked
    with), one row for each row of ``docs``.

    Texts of fewer words are compared by all their words. Null texts and texts
    without words are alone in their class. Repeated rows are linked with each
    other. Null keys are kept and name a class only if it has no other key. Other
    columns aren't read; an empty table gives an empty one.
    """

    def band_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        bands, rows = _bands(*shingle_sets(texts, size))
        # each band has two keys: one alone would let a few percent of all bands through by chance
        return np.concatenate([bands.ravel(), mix(bands.ravel())]), np.tile(np.repeat(rows, BANDS), 2)

    table = repeated_keys(docs, text, band_keys)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, rows = shingle_sets(Texts(part.column("text")), size)
                bands, where = _bands(grams, rows)
                shared = may_repeat(table.value, bands) & may_repeat(table.value, mix(bands))
                known = np.zeros(len(part), dtype=bool)
                known[where[shared.any(axis=1)]] = True
                begin = np.flatnonzero(np.diff(rows, prepend=-1))
                node = np.zeros(len(part), dtype=np.uint64)
                node[where] = group_hashes(grams, begin, np.append(begin[1:], len(grams)))
                own = known[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        part.column("version"),
                        pa.array(node.view(np.int64), mask=~known),
                        lists(grams[own].view(np.int64), rows[own], len(part), pa.int64()),
                        lists(bands[shared].view(np.int64), np.repeat(where, shared.sum(axis=1)), len(part), pa.int64()),
                    ],
                    names=["key", "version", "node", "grams", "bands"],
                )

    rows = docs.select(
        docs[key].alias("key"), F.xxhash64(docs[text]).alias("version"), docs[text].alias("text")
    )
    kind = rows.schema["key"].dataType.simpleString()
    sketches = rows.mapInArrow(
        sketch, f"key {kind}, version long, node long, grams array<long>, bands array<long>"
    )
    sketches = saved(sketches.withColumn("id", F.monotonically_increasing_id()), "sketches")
    shared = sketches.where("node is not null")
    texts = saved(shared.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("id")), "texts")

    # texts that share a band belong to one group; groups are compared block by block
    members = shared.select("node", F.explode("bands").alias("band"))
    lowest = members.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("other"))
    lowest = saved(lowest.where("b < other").select(F.col("band").alias("shared"), "b"), "bands")
    groups = components(
        members.join(lowest.hint("merge"), F.col("band") == F.col("shared")).select(F.col("node").alias("a"), "b")
    )
    blocks = groups.join(
        groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "root"
    ).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("block", other).alias("low"),
            F.greatest("block", other).alias("high"),
            (F.col("block") <= other).alias("first"),
        ),
    )
    placed = (
        shared.select("id", "grams")
        .join(texts.join(blocks, "node").hint("merge"), "id")  # grows with the documents
        .select("root", "node", "copies", "grams", F.inline(pairs))
    )
    linked = saved(
        placed.groupBy("root", "low", "high").applyInArrow(
            lambda group: _linked(group, threshold, tolerance), "a long, b long, links long"
        ),
        "pairs",
    )
    links = linked.groupBy("a").agg(F.sum("links").alias("links"))
    classes = components(linked.select("a", "b")).join(links, F.col("node") == F.col("a"))
    known = texts.select("node", "copies").join(
        classes.select("node", "root", "links"), "node", "left"
    )
    # a text that no other is like still has its copies
    known = known.select(
        "node",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = saved(shared.select("key", "version", "node").join(known.hint("merge"), "node"), "classes")
    names = found.groupBy("root").agg(F.min("key").alias("class_id"))
    alone = sketches.where("node is null").select(
        "key", "version", F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return (
        found.join(names, "root")
        .select("key", "version", "class_id", "n_links")
        .union(alone)
        .withColumnRenamed("key", key)
    )


def keep_one_of_each(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the smallest key stays.

    All columns stay as they are. Of repeated rows, one stays. Rows without a key
    stay if their class has no key.
    """
    key, text = str(options.get("key", "doc_id")), str(options.get("text", "text"))
    first = (
        near_duplicates(docs, **options)
        .where(F.col(key).eqNullSafe(F.col("class_id")))
        .select(F.col(key).alias("_key"), F.col("version").alias("_version"))
        .distinct()
    )
    joined = docs.join(
        first.hint("merge"), docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_version"))
    )
    return joined.dropDuplicates(["_key", "_version"]).select(*(docs[c] for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "class_id", "n_links")
