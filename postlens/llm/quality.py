"""Quality rules: per-document measures, and lines that a host repeats in many documents.

Menus, notices and licence lines recur in documents that otherwise differ. Such
lines are found by counting, per host, the documents that hold each normalised
line. They are removed, and documents left with too little text are rejected.
Copies of a document count once: a sketch of each text tells how alike two are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.arrays import Texts, group_hashes, lists, mix, slices, window_hashes
from postlens.llm.store import saved

SYMBOLS = "#*$%&|<>"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # ASCII capitals count as small letters
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))

#: Bytes of a sketch. Likeness 0.67 is estimated with a standard error of 0.03.
SKETCH = 256
#: Texts that share this part of their three-word runs or more are copies. Two equally
#: long pages reach it when 86 percent of each is the same.
COPY = 0.75

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _sketches(runs: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """One-permutation MinHash of each text's runs: a byte per part of the hash range, 0 if it is empty."""
    order = np.lexsort((runs, rows))
    runs, part = runs[order], rows[order] * SKETCH + (runs[order] >> np.uint64(56)).astype(np.int64)
    least = np.flatnonzero(np.diff(part, prepend=-1))
    found = np.zeros(n * SKETCH, dtype=np.uint8)
    found[part[least]] = runs[least] % np.uint64(255) + np.uint64(1)
    return found.reshape(n, SKETCH)


def _differs(sketch: np.ndarray, others: np.ndarray) -> bool:
    """Whether a text is a copy of none of the others."""
    same = ((others == sketch) & (sketch > 0)).sum(axis=1)
    return bool((same < COPY * ((others | sketch) > 0).sum(axis=1)).all())


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for each text, and its lines.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts words inside any three-word run that the text holds
    more than once. ``sketch`` holds ``SKETCH`` bytes, of which two texts share
    about as many as they share three-word runs. For every line with a word, ``line`` is a hash
    of its words in small letters, ``number`` its place in the text, ``words``
    how many words it has, and ``row`` its text.
    """
    n = len(texts)
    starts, ends, rows = texts.words()
    words = texts.hashes(starts, ends)
    own = mix(np.arange(n, dtype=np.uint64))

    runs, first = window_hashes(words, rows, 3)
    sketch = _sketches(runs, rows[first], n)
    first = first[_repeated(runs ^ own[rows[first]])]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[first + k] = True

    begin, end, line_rows = texts.lines()
    number = np.arange(len(begin)) - np.searchsorted(line_rows, line_rows)
    low, high = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    held = high > low
    begin, end, line_rows, number, low, high = (
        x[held] for x in (begin, end, line_rows, number, low, high)
    )
    _, distinct = np.unique(texts.hashes(begin, end) ^ own[line_rows], return_index=True)
    texts.data = _FOLD[texts.data]
    line = group_hashes(texts.hashes(starts, ends), low, high)

    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[texts.data])])[texts.bounds]

    def total(where: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(where, weights=weights, minlength=n).astype(np.int64)

    return {
        "n_words": total(rows),
        "word_chars": total(rows, characters[ends] - characters[starts]),
        "n_symbols": np.diff(symbols).astype(np.int64),
        "n_dup_lines": total(line_rows) - total(line_rows[distinct]),
        "n_repeat_words": total(rows[covered]),
        "sketch": sketch,
        "line": line.view(np.int64),
        "number": number,
        "words": high - low,
        "row": line_rows,
    }


def _measured(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """Measures and lines of each document, under an id of its own, as a stored table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(Texts(part.column("text")))
                lines = [
                    lists(found[c], found["row"], len(part), pa.int64())
                    for c in ("line", "number", "words")
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("key", "version", "host")),
                        *(pa.array(found[c]) for c in MEASURES),
                        pa.array([s.tobytes() for s in found["sketch"]], pa.binary()),
                        *lines,
                    ],
                    names=["key", "version", "host", *MEASURES, "sketch", "line", "number", "words"],
                )

    rows = docs.select(
        docs[key].alias("key"), F.xxhash64(docs[text]).alias("version"), docs[host].alias("host"), docs[text].alias("text")
    )
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    counts = ", ".join(f"{c} long" for c in MEASURES)
    measured = rows.mapInArrow(
        run,
        f"key {kinds['key']}, version long, host {kinds['host']}, {counts}, sketch binary, "
        "line array<long>, number array<long>, words array<long>",
    )
    return saved(measured.withColumn("id", F.monotonically_increasing_id()), "quality")


def _different(held: DataFrame, enough: int) -> DataFrame:
    """Of the texts that hold a line of a host, those that aren't copies of each other.

    ``held`` has ``host``, ``line`` and ``sketch``. Each task compares its own
    texts first, so a common line sends few of them on. After ``enough``
    different texts, a line needs no more.
    """

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, known = None, np.zeros((0, SKETCH), dtype=np.uint8)
        for batch in batches:
            new = []
            groups = zip(batch.column("host").to_pylist(), batch.column("line").to_pylist(), strict=True)
            for i, (at, sketch) in enumerate(zip(groups, batch.column("sketch"), strict=True)):
                if at != group:
                    group, known = at, known[:0]
                if len(known) < enough:
                    value = np.frombuffer(sketch.as_buffer(), dtype=np.uint8)
                    if _differs(value, known):
                        known = np.vstack([known, value])
                        new.append(i)
            yield batch.take(pa.array(new, pa.int64()))

    order = ["host", "line", "sketch"]
    held = held.select(order)
    own = held.sortWithinPartitions(order).mapInArrow(leaders, held.schema)
    return own.repartition("host", "line").sortWithinPartitions(order).mapInArrow(leaders, held.schema)


def judge_documents(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_documents: int = 10,
    min_left: float = 0.3,
) -> DataFrame:
    """Measure each document and decide whether it stays.

    ``base_failed`` holds for texts of fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` percent of their words in repeated
    three-word runs. Of the others, a document is rejected if less than
    ``min_left`` of its words is left without the lines that its host repeats:
    lines in more than ``max_documents`` different documents of the host. Copies
    and near copies of a document count once, however many there are, since
    copies aren't boilerplate.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``version`` (a hash of the
    text) and ``repeated_lines`` (numbers of the lines to remove, from 0), one row
    for each row of ``docs``. A null text has no words. A null host is a host of
    its own. Repeated rows get equal results and count as copies.
    Other columns aren't read; an empty table gives an empty one.
    """
    measured = _measured(docs, key, host, text)
    # one row per distinct line of a document; map-side sums keep common lines small
    common = (
        measured.select("host", F.explode(F.array_distinct("line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
    )

    def found_in(lines: DataFrame, wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("host").alias("at"), F.col("line").alias("found"))
        return lines.join(
            wanted, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("found"))
        ).drop("at", "found")

    lines = measured.select("id", "host", F.inline(F.arrays_zip("line", "number", "words")))
    lines = saved(found_in(lines, common), "common-lines")
    held = lines.select("id", "host", "line").distinct().join(measured.select("id", "sketch"), "id")
    frequent = (
        _different(held, max_documents + 1)
        .groupBy("host", "line")
        .agg(F.count("*").alias("different"))
        .where(F.col("different") > max_documents)
    )
    removed = (
        found_in(lines, frequent)
        .groupBy("id")
        .agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("number")).alias("repeated_lines"))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return measured.join(removed, "id", "left").select(
        F.col("key").alias(key),
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
        "version",
        F.coalesce("repeated_lines", F.array().cast("array<long>")).alias("repeated_lines"),
    )


def keep_good_documents(docs: DataFrame, **rules: object) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, without their host's repeated lines.

    All columns stay; ``n_chars``, if there is one, follows the new text.
    """
    key, text = str(rules.get("key", "doc_id")), str(rules.get("text", "text"))
    judged = judge_documents(docs, **rules)
    verdicts = (
        judged.where("kept")
        .select(F.col(key).alias("_key"), F.col("version").alias("_version"), F.col("repeated_lines").alias("_lines"))
        .dropDuplicates(["_key", "_version"])
    )
    joined = docs.join(
        verdicts.hint("merge"),  # it grows with the documents
        docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_version")),
    )
    cleaned = F.when(F.size("_lines") == 0, docs[text]).otherwise(
        F.array_join(
            F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.array_contains("_lines", i.cast("long"))), "\n"
        )
    )
    return with_text(joined, docs, cleaned, text)


def with_text(joined: DataFrame, docs: DataFrame, value: Column, text: str = "text") -> DataFrame:
    """The columns of ``docs`` from a join with it, with a new text and its length."""
    changed = {text: value, **({"n_chars": F.length(value).cast("long")} if "n_chars" in docs.columns else {})}
    return joined.select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; a document's source is its host."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
