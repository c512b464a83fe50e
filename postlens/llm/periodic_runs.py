"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends. Runs of four periods or more are found exactly, by
suffix trees of the text's words and of their reversal. The longest common
extension of two places is the depth of their lowest common ancestor, a range
minimum over an Euler tour. Every run holds a Lyndon word of its period's length,
in one of the two orders of the words, so these words, extended to both sides,
give all runs.

Trees are built only where runs can lie: any three neighbouring words of a run
occur at least three times within it. Rarer ones cut a text into parts, again and
again until nothing more can be cut off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.arrays import Texts, mix, slices

MIN_PERIODS = 4
MIN_WORDS = 6
#: Words whose sequence is counted to find repetitive parts.
WINDOW = 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def suffix_tree(letters: Sequence[int]) -> tuple[list[int], list[int], list[dict[int, int] | None], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last letter occurs once.

    Returns, for every node, where its edge begins and ends in ``letters``, its
    children by first letter (None for a leaf), and the suffix of a leaf. Node 0
    is the root.
    """
    n = len(letters)
    begin, end, link, suffix = [0], [0], [0], [-1]
    children: list[dict[int, int] | None] = [{}]
    node = edge = length = waiting = 0
    for i, letter in enumerate(letters):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            below = children[node]
            first = letters[edge]
            child = below.get(first)
            if child is not None:
                start = begin[child]
                size = end[child] - start
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if letters[start + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(begin)
                begin += (start, i)
                end += (start + length, n)
                link += (0, 0)
                suffix += (-1, i - waiting + 1)
                begin[child] = start + length
                children += ({letters[start + length]: child, letter: split + 1}, None)
                below[first] = split
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            else:
                below[first] = len(begin)
                begin.append(i)
                end.append(n)
                link.append(0)
                suffix.append(i - waiting + 1)
                children.append(None)
                if unlinked:
                    link[unlinked] = node
                unlinked = 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return begin, end, children, suffix


class Extensions:
    """Longest common extensions of places in a sequence, by its suffix tree."""

    def __init__(self, letters: Sequence[int]) -> None:
        begin, end, children, suffix = suffix_tree(letters)
        n = len(letters)
        tour: list[int] = []  # the depth of each node that a walk around the tree passes
        seen = [0] * n
        order: list[int] = []
        depth = [0] * len(begin)
        walk = [0]
        while walk:
            node = walk.pop()
            if node < 0:
                tour.append(~node)
                continue
            below = children[node]
            if below is None:
                place = suffix[node]
                seen[place] = len(tour)
                order.append(place)
                tour.append(n - place)
                continue
            here = depth[node]
            tour.append(here)
            for _, child in sorted(below.items(), reverse=True):
                depth[child] = here + end[child] - begin[child]
                walk += (~here, child)
        self.order = order
        self.tour = np.array(tour, dtype=np.int32)
        self.seen = np.array(seen, dtype=np.int64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters are equal from the places a and b on, for each pair.

        Minima over spans of 1, 2, 4, ... are made one after the other, and each
        answers the pairs whose distance on the tour it fits.
        """
        left, right = np.minimum(self.seen[a], self.seen[b]), np.maximum(self.seen[a], self.seen[b])
        scale = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        found = np.zeros(len(left), dtype=np.int64)
        least = self.tour
        for k in range(int(scale.max(initial=-1)) + 1):
            fits = np.flatnonzero(scale == k)
            found[fits] = np.minimum(least[left[fits]], least[right[fits] - (1 << k) + 1])
            least = np.minimum(least[: -(1 << k)], least[1 << k :])
        return found


def _next_lower(ranks: Sequence[int]) -> list[int]:
    """For each place the next one with a lower rank, or the length."""
    following = [len(ranks)] * len(ranks)
    open_places: list[int] = []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            following[open_places.pop()] = i
        open_places.append(i)
    return following


def long_runs(letters: Sequence[int]) -> np.ndarray:
    """Start, length and period of all long runs, one row for each, by start and period.

    The first and the last letter must occur only once.
    """
    n = len(letters)
    ahead, back = Extensions(letters), Extensions(letters[::-1])
    ranks = np.empty(n, dtype=np.int64)
    ranks[ahead.order] = np.arange(n)
    places = np.arange(n)
    # the longest Lyndon word from a place on ends before the next lower suffix
    ends = [np.array(_next_lower(r.tolist())) for r in (ranks, -ranks)]
    start, period = np.concatenate([places, places]), np.concatenate([e - places for e in ends])
    inner = (start > 0) & (start + period < n) & (period * MIN_PERIODS <= n)
    start, period = start[inner], period[inner]
    after = ahead.common(start, start + period)
    before = back.common(n - start, n - start - period)
    runs = np.stack([start - before, before + period + after, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive_parts(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the parts of texts that may hold a long run.

    ``words`` are hashes and ``rows`` their texts. Windows are counted by the slots
    of a table; equal slots of different windows only leave more of them.
    """
    at = np.flatnonzero(rows[WINDOW - 1 :] == rows[: len(rows) - WINDOW + 1]) if len(rows) >= WINDOW else np.zeros(0, int)
    windows = mix(words[at] + mix(words[at + 1] + mix(words[at + 2])))
    parts = rows[at].astype(np.uint64)
    while True:
        slots = (windows ^ mix(parts)) & np.uint64((4 << len(at).bit_length()) - 1)
        slots = slots.astype(np.int64)
        kept = np.flatnonzero(np.bincount(slots, minlength=1)[slots] >= MIN_PERIODS - 1)
        first = np.ones(len(kept), dtype=bool)
        first[1:] = (np.diff(at[kept]) > 1) | (parts[kept[1:]] != parts[kept[:-1]])
        part = np.cumsum(first) - 1
        sizes = np.bincount(part, minlength=1)
        long = sizes[part] >= MIN_WORDS - WINDOW + 1
        if len(kept) == len(at) and long.all():
            return at[first], sizes[: len(at[first])] + WINDOW - 1
        at, windows, parts = at[kept[long]], windows[kept[long]], part[long].astype(np.uint64)


def _runs_of(words: list[bytes], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All long runs in the given parts of one text."""
    numbers: dict[bytes, int] = {}
    letters, at = [-1], [-1]  # a negative letter occurs nowhere else
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        letters += (numbers.setdefault(word, len(numbers)) for word in words[start : start + length])
        at += range(start, start + length)
        letters.append(-len(at) - 1)
        at.append(-1)
    runs = long_runs(letters)
    runs[:, 0] = np.array(at)[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with one period left of each run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` holds start (a word's number, from 0), length and period of all runs
    of at least four periods and six words, by start, then period. ``collapsed``
    has the words joined by single spaces, without those that lie in a run after
    its first period. Words are what ASCII white space separates.

    Null and empty texts have no runs and collapse to an empty string; repeated
    rows give repeated rows. A text is searched as a whole; for a very long one,
    a task needs about a kilobyte for each word that may lie in a run.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    runs_type = pa.list_(pa.struct([(field.name, pa.int64()) for field in RUN]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows_part in slices(batch, "text"):
                texts = Texts(rows_part.column("text"))
                starts, ends, of = texts.words()
                parts, lengths = repetitive_parts(texts.hashes(starts, ends), of)
                first = np.searchsorted(of, np.arange(len(texts) + 1))
                cuts = np.searchsorted(parts, first)
                found, collapsed = [], []
                for row in range(len(texts)):
                    words = texts.data[texts.bounds[row] : texts.bounds[row + 1]].tobytes().split()
                    own = slice(cuts[row], cuts[row + 1])
                    runs = np.zeros((0, 3), dtype=np.int64)
                    if cuts[row + 1] > cuts[row]:
                        runs = _runs_of(words, parts[own] - first[row], lengths[own])
                    found.append([dict(zip(RUN.names, run, strict=True)) for run in runs.tolist()])
                    collapsed.append((_collapsed(words, runs) if len(runs) else b" ".join(words)).decode())
                yield pa.RecordBatch.from_arrays(
                    [rows_part.column("key"), pa.array(found, runs_type), pa.array(collapsed, pa.string())],
                    names=["key", "runs", "collapsed"],
                )

    schema = T.StructType(
        [rows.schema["key"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    )
    return rows.mapInArrow(search, schema).withColumnRenamed("key", key)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all runs and of the collapsed text.

    Of runs with equal lengths the first counts, then the one with the shortest
    period. Without a run ``start``, ``length``, ``period`` and ``exponent_milli``
    (a thousand times length by period) are null.
    """
    order = F.transform(
        "runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = find_runs(docs).withColumn("longest", F.array_min(order))
    length, period = -F.col("longest.size"), F.col("longest.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
