"""Tell the language of texts with a string kernel.

Two texts are alike if they have many letter n-grams of one, two and three
letters in common, however often. The kernel's values against a few landmark
texts stand for a text, and ridge regression learns one score per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import slices

SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
LENGTHS = 3
ROWS = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each text has, as a row of zeros and ones, and whether it has a letter.

    Capitals count as small letters, and all that isn't a letter as a gap.
    """
    gap = " " * LENGTHS
    lowered = [t.lower() + gap for t in texts]
    codes = np.frombuffer("".join([*lowered, gap]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    sizes = np.array([len(t) for t in lowered])
    base = np.repeat(np.arange(len(texts)) * SLOTS, sizes)
    present = np.zeros(len(texts) * SLOTS, dtype=np.uint8)
    grams = np.zeros(len(base), dtype=np.uint32)
    for n in range(LENGTHS):
        grams = (grams + codes[n : n + len(base)] + np.uint32(n + 1)) * np.uint32(2654435761)
        grams ^= grams >> np.uint32(15)
        slot = (grams * np.uint32(2246822519)) >> np.uint32(32 - SLOT_BITS)
        present[base + slot] = 1
    starts = np.cumsum(sizes) - sizes
    lettered = np.maximum.reduceat(codes[: len(base)], starts) > 0 if len(texts) else np.zeros(0, bool)
    return present.reshape(len(texts), SLOTS), lettered


@dataclass
class LanguageModel:
    """Landmark texts and the weight of each for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        """Shared n-grams with each landmark, against the geometric mean of both totals."""
        common = present.astype(np.float32) @ self.landmarks.T.astype(np.float32)
        own = np.maximum(present.sum(axis=1, dtype=np.int64), 1)
        return common / np.sqrt(np.outer(own, np.maximum(self.landmarks.sum(axis=1, dtype=np.int64), 1)))

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A score from 0 to 1 for each language, and whether each text has a letter."""
        present, lettered = ngram_presence(texts)
        return np.clip((self.kernel(present) @ self.weights + 1) / 2, 0, 1), lettered


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 300,
    landmarks: int = 128,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from at most ``rows_per_language`` texts of each language, chosen at random.

    ``landmarks`` of them span the kernel's space (the Nyström method). Rows with
    a null text or language aren't used.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).where(
        "text is not null and lang is not null"
    )
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))  # one row for each language
    drawn = (
        rows.join(F.broadcast(sizes), "lang")
        .withColumn("draw", F.rand(7))
        .where(F.col("draw") * F.col("n") < 2 * rows_per_language)
    )
    order = Window.partitionBy("lang").orderBy("draw")
    sample = (
        drawn.withColumn("turn", F.row_number().over(order))
        .where(F.col("turn") <= rows_per_language)
        .orderBy("turn", "lang")
        .collect()
    )
    languages = sorted({r.lang for r in sample})
    present = np.concatenate(
        [np.zeros((0, SLOTS), np.uint8)]
        + [ngram_presence([r.text for r in sample[i : i + ROWS]])[0] for i in range(0, len(sample), ROWS)]
    )
    model = LanguageModel(languages, present[:landmarks], np.zeros((0, len(languages))))
    near = np.concatenate(
        [np.zeros((0, len(model.landmarks)))]
        + [model.kernel(present[i : i + ROWS]) for i in range(0, len(sample), ROWS)]
    )
    answers = np.array([[1.0 if r.lang == x else -1.0 for x in languages] for r in sample])
    between = near[: len(model.landmarks)]
    system = near.T @ near + ridge * len(sample) * (between + 1e-6 * np.eye(len(between)))
    model.weights = np.linalg.solve(system, near.T @ answers) if len(sample) else model.weights
    return model


def predict_language(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The most probable language of each text.

    Returns the key, ``lang_pred`` and ``score`` (0 to 1). Texts that are null or
    have no letter are ``und`` with score 0, as are all texts if the model has
    seen no language. Of equal scores, the first language by name wins. Null and
    repeated keys are kept; other columns aren't read; an empty table gives an
    empty one.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for block in slices(batch, "text"):
                for start in range(0, len(block), ROWS):
                    part = block.slice(start, ROWS)
                    best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                    if model.languages:
                        scores, lettered = model.scores(part.column("text").fill_null("").to_pylist())
                        best = np.where(lettered, scores.argmax(axis=1), best)
                        score = np.where(lettered, scores.max(axis=1), 0.0)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64())],
                        names=[key, "lang_pred", "score"],
                    )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
