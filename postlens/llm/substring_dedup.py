"""Remove passages that repeat across documents, by recompression.

Every word has a name, its hash. A round of recompression splits all names into
two kinds by one bit, and each pair of a first-kind name followed by one of the
second kind gets a name of its own. Whether two words are joined depends on
their surroundings alone, so equal passages are cut alike except at their ends.
Around each symbol's start, the words next to it make a key: a passage that
repeats shares such keys with its copy. What they point out is then compared
window by window over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import Texts, group_hashes, lists, mix, slices, window_hashes
from postlens.llm.repeats import may_repeat, repeated_keys
from postlens.llm.store import saved

#: Each round at most doubles a symbol's words: after two, one starts at every fourth word or sooner.
ROUNDS = 2
GAP = 2**ROUNDS
_WORD = re.compile(rb"[^ \t-\r]+")


def symbol_starts(words: np.ndarray, rows: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Where the symbols of the last round begin. Symbols don't cross rows.

    A run of one word holds no pair of two kinds, so it keeps its words.
    """
    starts, names = np.arange(len(words)), words
    for turn in range(rounds):
        first_kind = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(names), dtype=bool)
        joined[1:] = first_kind[:-1] & ~first_kind[1:] & (rows[starts[1:]] == rows[starts[:-1]])
        kept = np.flatnonzero(~joined)
        names = group_hashes(names, kept, np.append(kept[1:], len(names)))
        starts = starts[kept]
    return starts


def _keys(words: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the words around each symbol start.

    Of ``GAP`` neighbouring places, one at least starts a symbol. The key is so
    short that a window holds all of it for each of ``GAP`` places.
    """
    size = window - GAP + 1
    hashes, first = window_hashes(words, rows, size)
    starts = np.zeros(len(words) + 1, dtype=bool)
    starts[symbol_starts(words, rows)] = True
    chosen = starts[first + size // 2]
    return first[chosen], hashes[chosen]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = texts.words()
    return texts.hashes(starts, ends), rows


def _shared_windows(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Windows of each document that may occur in another one.

    ``gone`` holds the first words of those that a smaller key of the same batch
    has too; ``window`` and ``number`` hold the hashes and first words of the rest.
    """

    def keys_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, rows = _words(texts)
        first, hashes = _keys(words, rows, window)
        return hashes, rows[first]

    table = repeated_keys(docs, text, keys_of)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, base = [], 0
            for part in slices(batch, "text"):
                words, rows = _words(Texts(part.column("text")))
                first, hashes = _keys(words, rows, window)
                alone = np.zeros(len(words) + GAP + 1, dtype=np.int32)
                alone[first[~may_repeat(table.value, hashes)] + 1] = 1
                alone = np.cumsum(alone)
                windows, at = window_hashes(words, rows, window)
                held = alone[at + GAP] == alone[at]  # none of its keys is in one document only
                windows, at = windows[held], at[held]
                number = at - np.searchsorted(rows, rows[at])
                found.append((windows, rows[at] + base, number.astype(np.int32)))
                base += len(part)
            if not found:
                continue
            windows, rows, number = (np.concatenate(x) for x in zip(*found, strict=True))
            # of a batch's equal windows, the smallest key stands for all, however many there are
            rank = pc.rank(batch.column("key"), tiebreaker="dense").to_numpy()[rows]
            order = np.lexsort((rank, windows))
            new = np.ones(len(order), dtype=bool)
            new[1:] = np.diff(windows[order]) != 0
            least = rank[order][new][np.cumsum(new) - 1]
            gone = np.zeros(len(order), dtype=bool)
            gone[order] = rank[order] > least
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("version"),
                    lists(number[gone], rows[gone], n, pa.int32()),
                    lists(windows[~gone].view(np.int64), rows[~gone], n, pa.int64()),
                    lists(number[~gone], rows[~gone], n, pa.int32()),
                ],
                names=["key", "version", "gone", "window", "number"],
            )

    rows = docs.select(
        docs[key].alias("key"), F.xxhash64(docs[text]).alias("version"), docs[text].alias("text")
    ).where("key is not null and text is not null")
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        find, f"key {kind}, version long, gone array<int>, window array<long>, number array<int>"
    )
    return saved(found.where("size(gone) + size(window) > 0"), "windows")


def _without(text: bytes, words: list[bytes], stay: np.ndarray) -> bytes:
    """The text with only those of its words that stay, and the white space between them.

    Of the white space on both sides of removed words, the part with more line
    breaks stays, or else the later one. A text without words is empty.
    """
    gaps, parts, last = _WORD.split(text), [], -1
    for i in np.flatnonzero(stay).tolist():
        gap, before = gaps[i], gaps[last + 1]
        parts += [before if last < 0 or before.count(b"\n") > gap.count(b"\n") else gap, words[i]]
        last = i
    return b"".join([*parts, gaps[-1]]) if parts else b""


def remove_repeats(
    docs: DataFrame, *, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller key.

    A window is ``window`` consecutive words of one document, words being runs
    of characters other than ASCII white space. Windows are judged on the input.
    Returns all columns of ``docs`` with these words cut out of the text, and two
    new columns, ``n_words`` and ``n_removed``; they replace columns of these
    names. Line breaks and indentation of what stays are kept, and texts that
    lose no word don't change.

    Null and empty texts stay as they are. Rows with equal keys don't count
    as copies of each other. Rows without a key stay whole and make no other row
    lose words. Repeated rows get equal results; an empty table gives an empty one.
    """
    found = _shared_windows(docs, key, text, window)
    # each batch has one row for a window at most, so common ones don't gather in a task
    least = F.min("key").over(Window.partitionBy("window"))
    removed = (
        found.select("key", "version", F.inline(F.arrays_zip("window", "number")))
        .withColumn("least", least)
        .where("key > least")
        .groupBy("key", "version")
        .agg(F.collect_list("number").alias("numbers"))
        .union(found.where("size(gone) > 0").select("key", "version", "gone"))
        .groupBy("key", "version")
        .agg(F.flatten(F.collect_list("numbers")).alias("_numbers"))
        .withColumnsRenamed({"key": "_key", "version": "_version"})
    )
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.join(
        removed.hint("merge"),  # it grows with the documents
        (docs[key] == F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_version")),
        "left",
    ).select(*(docs[c] for c in own), "_numbers")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, lost = [], [], []
            for value, numbers in zip(batch.column(text), batch.column("_numbers"), strict=True):
                whole = value.as_py().encode() if value.is_valid else None
                words = (whole or b"").split()
                if numbers.is_valid:
                    gone = np.zeros(len(words) + 1, dtype=np.int32)
                    starts = np.unique(numbers.values.to_numpy())
                    gone[starts] += 1
                    gone[starts + window] -= 1
                    stay = np.cumsum(gone)[:-1] == 0
                    kept.append(_without(whole, words, stay))
                    lost.append(len(words) - int(stay.sum()))
                else:
                    kept.append(whole)
                    lost.append(0)
                counts.append(len(words))
            columns = {c: batch.column(c) for c in own}
            columns[text] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), pa.array(counts, pa.int64()), pa.array(lost, pa.int64())],
                names=[*own, "n_words", "n_removed"],
            )

    schema = docs.select(own).schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cut, schema)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words left, joined by one space."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
