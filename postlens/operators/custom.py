"""Running your own annotation model over messages, one model per task.

``annotate_partitions`` ships a factory to the executors; each task builds the
model once and feeds it the texts of its partition in Arrow batches.  Any
exception raised for one text becomes an error row for that message only
(``error_kind = 'annotator'``), so a bad input never fails the job.  Rows whose
payload has no text are error rows before any model runs.

``LexiconAnnotator`` is a small pure-Python annotator with the same rules as
the built-in lexicon annotator; it serves as an example of the interface and
as a check that the hook returns what the JVM path returns.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import TOKEN_PATTERN
from postlens.operators.params import Lexicon

ANNOTATION_SCHEMA = (
    "message_id string, polarity double, magnitude double,"
    " tokens array<struct<partOfSpeech:string,content:string>>,"
    " error_kind string, error_message string"
)

ERROR_ANNOTATOR = "annotator"


class Annotator(Protocol):
    """What a model provides: polarity, magnitude and tagged tokens for one text."""

    def annotate(self, text: str) -> tuple[float, float, list[tuple[str, str]]]: ...


def _run(make: Callable[[], Annotator], key: str, text: str):
    def run(batches):
        model = None
        for pdf in batches:
            out = []
            for k, t, kind in zip(pdf[key], pdf[text], pdf["_error_kind"]):
                if kind is not None and not pd.isna(kind):
                    out.append((k, None, None, None, kind, "no text to annotate"))
                    continue
                try:
                    if model is None:
                        model = make()
                    pol, mag, toks = model.annotate(t)
                    tokens = [{"partOfSpeech": p, "content": c} for p, c in toks]
                    out.append((k, float(pol), float(mag), tokens, None, None))
                except Exception as exc:  # one bad text must not fail the task
                    out.append((k, None, None, None, ERROR_ANNOTATOR, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(
                out,
                columns=["message_id", "polarity", "magnitude", "tokens", "error_kind", "error_message"],
            )

    return run


def annotate_partitions(
    df: DataFrame,
    make: Callable[[], Annotator],
    key: str = "message_id",
    text: str = "text",
    error_kind: str | None = "error_kind",
) -> DataFrame:
    """Annotate ``text`` with a model built by ``make`` once per task.

    ``df`` may carry an ``error_kind`` column; rows where it is set are
    passed through as error rows without calling the model.
    """
    kind = F.col(error_kind) if error_kind else F.lit(None).cast("string")
    src = df.select(F.col(key).alias(key), F.col(text).alias(text), kind.alias("_error_kind"))
    return src.mapInPandas(_run(make, key, text), ANNOTATION_SCHEMA)


class LexiconAnnotator:
    """Pure-Python lexicon annotator (same rules as the built-in one)."""

    def __init__(self, lex: Lexicon):
        import regex

        if not lex.compiled:
            raise ValueError("the example annotator needs a lexicon within the compiled limit")
        self._token = regex.compile(TOKEN_PATTERN)
        self._digits = regex.compile(r"^\p{Nd}+$")
        self._word = regex.compile(r"[\p{L}\p{Nd}]")
        self._lex = lex

    def tag(self, tok: str) -> str:
        lw = tok.lower()
        if lw in self._lex.pos:
            return self._lex.pos[lw]
        if self._digits.search(tok):
            return "NUM"
        if not self._word.search(tok):
            return "PUNCT"
        return self._lex.default_tag

    def annotate(self, text: str) -> tuple[float, float, list[tuple[str, str]]]:
        toks = self._token.findall(text)
        lw = [t.lower() for t in toks]
        n = self._lex.negation_window
        weights = []
        for i, w in enumerate(lw):
            v = self._lex.weight.get(w, 0)
            if any(x in self._lex.negators for x in lw[max(0, i - n) : i]):
                v = -v
            weights.append(v)
        strength = sum(abs(v) for v in weights)
        polarity = 0.0 if strength == 0 else sum(weights) / strength
        return polarity, strength / 4, [(self.tag(t), t) for t in toks]
