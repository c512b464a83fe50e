"""Pack documents into as few fixed-length training sequences as possible.

The lengths of all pieces make a histogram with one entry per possible length,
however many documents there are. Bins are completed on that histogram, and
every piece then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import slices
from postlens.llm.store import saved
from postlens.llm.tokens import json_encoder, read_spec, tokenizer_path

#: One kind of sequence: (length, how many of it) pairs, and how many such sequences to fill.
Filling = tuple[tuple[tuple[int, int], ...], int]


def cut_documents(
    docs: DataFrame, tokenizer: str, *, capacity: int, end_id: int, key: str, text: str
) -> DataFrame:
    """The pieces of each document's ids, each with its length and a checksum."""
    spec = read_spec(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(spec)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder(part.column("text").fill_null(""))
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                whole = (counts + capacity) // capacity  # pieces of counts + 1 ids
                rows = np.repeat(np.arange(len(counts)), whole)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(whole) - whole, whole)
                stop = ends[rows] - (whole[rows] - 1 - piece) * capacity
                begin = np.maximum(stop - capacity, (ends - counts - 1)[rows])
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), stop.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(rows)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(begin - (ends - counts - 1)[rows]),
                        pa.array(stop - begin),
                        pa.array(sums, type=pa.int64()),
                    ],
                    names=["key", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def _add_sums(sums: list[int], sizes: list[int], left: dict[int, int], upto: int, capacity: int) -> None:
    """Continue ``sums`` up to entry ``upto``: bit ``t`` of ``sums[i]`` tells whether pieces of ``sizes[:i]`` make ``t``."""
    mask = (1 << capacity + 1) - 1
    for size in sizes[len(sums) - 1 : upto]:
        found, copies, step = sums[-1], min(left[size], capacity // size), 1
        while copies:
            step = min(step, copies)
            found |= found << size * step & mask
            copies -= step
            step *= 2
        sums.append(found)


def _fillings(
    sizes: list[int], left: dict[int, int], sums: list[int], capacity: int, most_waste: int
) -> Iterator[tuple[tuple[tuple[int, int], ...], int]]:
    """All undominated ways to fill a bin around the largest length, with their waste, the least first.

    Among fillings of equal waste, those of longer pieces come first, so that
    short ones stay for later bins. ``sums`` keeps the search away from branches
    that can't end in the waste looked for. A filling is dominated if another
    piece fits as well, or a longer one in place of one of its own.
    """
    for waste in range(min(most_waste, capacity - sizes[-1]) + 1):
        stack: list[tuple[int, int, tuple[tuple[int, int], ...]]] = [(len(sizes) - 1, capacity - waste, ())]
        while stack:
            at, rest, chosen = stack.pop()
            if not rest:
                used = dict(chosen)
                if not any(
                    left[s] > used.get(s, 0)
                    for c in ((0, *used) if waste else ())
                    for s in sizes[bisect_right(sizes, c) : bisect_right(sizes, c + waste)]
                ):
                    yield chosen, waste
                continue
            size = sizes[at]
            for n in range(0 if chosen or at < len(sizes) - 1 else 1, min(left[size], rest // size) + 1):
                free = rest - n * size
                below = min(at, bisect_right(sizes, free))
                if sums[below] >> free & 1:
                    stack.append((below - 1, free, (*chosen, (size, n)) if n else chosen))


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Place pieces from the longest to the shortest, each where the least room is left."""
    rooms: dict[int, list[tuple[dict[int, int], int]]] = {capacity: []}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, bins in rooms.items() if r >= size and bins), default=capacity)
            held, bins = rooms[room].pop() if rooms[room] else ({}, left)
            each = min(room // size, left)
            used = min(bins, left // each)
            rooms.setdefault(room - each * size, []).append(({**held, size: each}, used))
            left -= each * used
            if held and bins > used:
                rooms[room].append((held, bins - used))
    return [(tuple(held.items()), bins) for room in rooms.values() for held, bins in room]


def complete_bins(counts: dict[int, int], capacity: int, *, retries: int = 2000) -> list[Filling]:
    """Fill bins of ``capacity`` with ``counts[length]`` pieces of each length.

    Bin completion: the best-fit solution is the first to beat. Take the largest
    length left, go through the undominated fillings around it, and use each as
    often as the counts allow. A filling whose waste rules out fewer bins than
    the best solution known is left out, and where none remains, the search goes
    back to the next filling of the bin before, at most ``retries`` times. Every
    piece is placed whatever the limit is; it only bounds the search for fewer bins.
    """
    total = sum(size * n for size, n in counts.items())
    best = best_fit(counts, capacity)
    best_bins = sum(times for _, times in best)
    left = {size: n for size, n in counts.items() if n}
    plan: list[Filling] = []
    stack: list[tuple[dict[int, int], list[int], list[int], Iterator, int, int]] = []

    def open_bin(left: dict[int, int], sums: list[int], bins: int, waste: int) -> None:
        sizes = sorted(left)
        _add_sums(sums, sizes, left, min(bisect_right(sizes, capacity - sizes[-1]), len(sizes) - 1), capacity)
        spare = (best_bins - 1) * capacity - total - waste
        stack.append((left, sizes, sums, _fillings(sizes, left, sums, capacity, spare), bins, waste))

    if left:
        open_bin(left, [1], 0, 0)
    while stack and best_bins > -(-total // capacity) and retries > 0:
        left, sizes, sums, options, bins, waste = stack[-1]
        del plan[len(stack) - 1 :]
        filling, lost = next(options, (None, 0))
        if filling is None:
            stack.pop()
            retries -= 1
            continue
        times = min(left[size] // n for size, n in filling)
        if -(-(total + waste + lost * times) // capacity) >= best_bins:
            times = 1  # as often as possible wastes too much
        waste += lost * times
        if -(-(total + waste) // capacity) >= best_bins:
            continue
        plan.append((filling, times))
        after = dict(left)
        for size, n in filling:
            after[size] -= n * times
        # sums stay right up to the first length of which a bin could now want more than is left
        short = [size for size, _ in filling if after[size] < capacity // size]
        known = bisect_left(sizes, min(short)) + 1 if short else len(sums)
        after = {size: n for size, n in after.items() if n}
        if after:
            open_bin(after, sums[:known], bins + times, waste)
        elif bins + times < best_bins:
            best, best_bins = list(plan), bins + times
    return best


def _places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, which of its pieces go to which sequences, ordered by length and number."""
    taken: dict[int, int] = {}
    spans, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for size, each in filling:
            spans.append((size, taken.get(size, 0), each, sequence, offset))
            taken[size] = taken.get(size, 0) + each * times
            offset += size * each
        sequence += times
    columns = np.array(sorted(spans), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("size", "first", "each", "sequence", "offset"), columns, strict=True))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every document's token ids in sequences of at most ``capacity`` ids.

    A document is its ids followed by ``end_id``. Longer ones are cut into
    pieces of ``capacity`` ids, of which the first may be shorter. Returns the
    key, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset``; the pieces of a sequence follow each other without a gap.

    Null and empty texts are documents with only the end id. Null and repeated
    keys and repeated rows are separate documents. Other columns aren't read. An
    empty table gives an empty one.
    """
    pieces = cut_documents(docs, tokenizer, capacity=capacity, end_id=end_id, key=key, text=text)
    # written once: the histogram and the placing must see the same parts
    pieces = saved(pieces.withColumn("part", F.spark_partition_id()), "packing")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = counts.groupBy("length").agg(F.sum("n")).collect()  # at most one row per length
    places = _places(complete_bins(dict(map(tuple, histogram)), capacity))

    # a length that many documents share is numbered part by part
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "part").orderBy("key", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(inside) - 1).join(
        before, ["length", "part"]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 48
        firsts = places["size"] * span + places["first"]
        for batch in batches:
            size = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            at = np.searchsorted(firsts, size * span + number, side="right") - 1
            turn, inner = np.divmod(number - places["first"][at], places["each"][at])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("key", "piece", "start", "length", "ids_crc32")),
                    pa.array(places["sequence"][at] + turn),
                    pa.array(places["offset"][at] + inner * size),
                ],
                names=[key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = pieces.schema["key"].dataType.simpleString()
    return numbered.select(
        "key", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    ).mapInArrow(
        place,
        f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 1,024 ids of the byte-level tokenizer."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
