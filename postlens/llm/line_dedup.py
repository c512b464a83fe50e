"""Remove runs of lines that repeat anywhere in the corpus.

Every two lines with words that follow each other make a pair. Wherever a pair
stands again, both lines go, so a repeated passage goes from its first line to
its last, whatever stands around it. The first occurrence of a line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.arrays import Texts, slices
from postlens.llm.repeats import may_repeat, repeated_keys
from postlens.llm.store import saved

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def line_pairs(texts: Texts) -> Pairs:
    """Every line with a word and the next such line of its text, with the blank lines between.

    Returns their hashes, first line and the line after the last (counted in the
    text), first and last byte, and row.
    """
    starts, ends, rows = texts.lines()
    word_starts, _, _ = texts.words()
    held = np.flatnonzero(np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts))
    one, two = held[:-1], held[1:]
    together = rows[one] == rows[two]
    one, two = one[together], two[together]
    top = np.searchsorted(rows, rows[one])
    return texts.hashes(starts[one], ends[two]), one - top, two + 1 - top, starts[one], ends[two], rows[one]


def remove_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep only the first of all equal runs of lines.

    A run has two lines with words at least; blank lines inside it belong to it.
    Lines are equal if their bytes are, which 128-bit digests tell. The first run
    is the one with the smallest key and place. Returns all columns of ``docs``
    with the remaining lines as the text, and ``n_lines_removed``, which replaces
    a column of this name. ``n_chars``, if there is one, follows the new text.

    Null and empty texts stay as they are. A null key comes before all others.
    Repeated rows are one document and get equal texts. An empty table gives an
    empty one.
    """

    def keys_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        hashes, *_ = line_pairs(texts)
        return hashes, np.arange(len(hashes))  # one text may hold a pair twice

    table = repeated_keys(docs, text, keys_of)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                hashes, first, last, start, end, rows = line_pairs(texts)
                held = may_repeat(table.value, hashes)
                data, where = memoryview(texts.data), pa.array(rows[held])
                spans = zip(start[held].tolist(), end[held].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([blake2b(data[a:b], digest_size=16).digest() for a, b in spans], pa.binary()),
                        part.column("key").take(where),
                        part.column("version").take(where),
                        pa.array(first[held]),
                        pa.array(last[held]),
                    ],
                    names=["pair", "key", "version", "from", "to"],
                )

    rows = docs.select(
        docs[key].alias("key"), F.xxhash64(docs[text]).alias("version"), docs[text].alias("text")
    )
    kind = rows.schema["key"].dataType.simpleString()
    pairs = rows.mapInArrow(find, f"pair binary, key {kind}, version long, `from` long, `to` long")
    place = F.struct("key", "version", "from")
    first = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = saved(first.where("n > 1").select(F.col("pair").alias("same"), "first"), "lines")
    removed = (
        pairs.join(first, F.col("pair") == F.col("same"))
        .where(place != F.col("first"))
        .groupBy("key", "version")
        .agg(F.collect_set(F.struct("from", "to")).alias("_spans"))
        .withColumnsRenamed({"key": "_key", "version": "_version"})
    )
    joined = docs.join(
        removed.hint("merge"),  # it grows with the documents
        docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_version")),
        "left",
    )
    own = [c for c in docs.columns if c != "n_lines_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lost = [], np.zeros(len(batch), dtype=np.int64)
            for i, (value, spans) in enumerate(zip(batch.column(text), batch.column("_spans"), strict=True)):
                whole = value.as_buffer().to_pybytes() if value.is_valid else None
                if not spans.is_valid:
                    kept.append(whole)
                    continue
                lines = whole.split(b"\n")
                gone = np.zeros(len(lines) + 1, dtype=np.int64)
                np.add.at(gone, spans.values.field("from").to_numpy(), 1)
                np.add.at(gone, spans.values.field("to").to_numpy(), -1)
                stay = np.cumsum(gone)[:-1] == 0
                kept.append(b"\n".join(compress(lines, stay.tolist())))
                lost[i] = len(lines) - stay.sum()
            columns = {c: batch.column(c) for c in own}
            columns[text] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(lost)], names=[*own, "n_lines_removed"])

    schema = docs.select(own).schema.add("n_lines_removed", "long")
    result = joined.select(*(docs[c] for c in own), "_spans").mapInArrow(cut, schema)
    return result.withColumn("n_chars", F.length(text).cast("long")) if "n_chars" in own else result


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
