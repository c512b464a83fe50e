"""Parameter tables (aliases, keywords, lexicon, gazetteer).

Parameter tables steer every row of a job, so when they are small the jobs
compile them into column expressions (hash-set membership tests) that run
inside each task with no join and no shuffle.  A table is brought to the
driver only behind a size check: at most ``limit + 1`` rows are fetched, so
the driver never holds an unbounded table and the query plan stays small.
A table larger than the limit is not compiled: it stays a DataFrame and the
jobs look words up with an equi-join instead (``operators.lookup``,
``annotate.annotate_text``, ``entities.matched_runs``), with the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import lower_all, tokens, words
from postlens.operators.lookup import labels_by_text

# Largest parameter table compiled into expressions.  A few hundred thousand
# short strings keep a plan well under the size Spark ships to executors.
DEFAULT_PARAM_LIMIT = 200_000


class ParameterTableTooLarge(ValueError):
    """Raised when a parameter table exceeds the compiled-expression limit."""


def bounded_rows(df: DataFrame, limit: int = DEFAULT_PARAM_LIMIT, what: str = "table") -> list:
    """All rows of a small table, refusing one with more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ParameterTableTooLarge(
            f"{what} has more than {limit} rows; raise the limit or pre-filter the table"
        )
    return rows


def in_set(x: Column, values) -> Column:
    """Membership test against a literal set (Catalyst turns it into a hash set)."""
    values = sorted(set(values))
    if not values:
        return F.lit(False)
    return x.isin(values)


def _member_of(values):
    """One-argument lambda testing membership (for higher-order functions)."""
    return lambda x: in_set(x, values)


def _fetch_or_none(df: DataFrame, limit: int) -> list | None:
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


@dataclass(frozen=True)
class TopicAliases:
    """Lower-case aliases per topic; a text's topic is the one topic it hits.

    Alias tables up to ``limit`` rows are compiled into the plan
    (``by_topic``).  A larger table is kept as a DataFrame (``table``) and
    looked up with a join (``operators.lookup``).
    """

    by_topic: dict[str, frozenset[str]]
    fallback: str = "common"
    table: DataFrame | None = None
    topic_names: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, df: DataFrame, fallback: str = "common", limit: int = DEFAULT_PARAM_LIMIT):
        pairs = df.select("alias", "topic").filter(F.col("alias").isNotNull() & F.col("topic").isNotNull())
        rows = _fetch_or_none(pairs, limit)
        if rows is None:
            names = bounded_rows(pairs.select("topic").distinct(), limit, "topics")
            table = pairs.select(F.col("alias").alias("word"), F.col("topic").alias("label"))
            return cls({}, fallback, table, tuple(sorted(r["topic"] for r in names)))
        by_topic: dict[str, set[str]] = {}
        for r in rows:
            by_topic.setdefault(r["topic"], set()).add(r["alias"])
        return cls({t: frozenset(a) for t, a in by_topic.items()}, fallback)

    @property
    def compiled(self) -> bool:
        return self.table is None

    @property
    def topics(self) -> list[str]:
        return sorted(self.by_topic) if self.compiled else list(self.topic_names)

    def topic_from_labels(self, labels: Column) -> Column:
        """Topic from the sorted distinct topics a text hit."""
        return F.when(F.size(labels) == 1, F.element_at(labels, 1)).otherwise(F.lit(self.fallback))

    def label(self, df: DataFrame, key: str, words_of, out: str = "topic") -> DataFrame:
        """Add the topic of text column ``key`` whose lower-cased words are ``words_of(key)``."""
        if self.compiled:
            return df.withColumn(out, self.topic_of(words_of(F.col(key))))
        labelled = labels_by_text(df, key, words_of, self.table, "_topics")
        return labelled.withColumn(out, self.topic_from_labels(F.col("_topics"))).drop("_topics")

    def topic_of(self, lowered: Column) -> Column:
        """Topic of an array of lower-cased token strings (compiled tables only).

        Exactly one topic hit gives that topic; none or several give the
        fallback.  Token order and repeats do not matter.
        """
        if not self.compiled:
            raise ParameterTableTooLarge("topic aliases exceed the compiled limit; use label()")
        if not self.by_topic:
            return F.lit(self.fallback)
        hits = [
            F.when(F.exists(lowered, _member_of(aliases)), F.lit(t))
            for t, aliases in sorted(self.by_topic.items())
        ]
        found = F.filter(F.array(*hits), lambda x: x.isNotNull())
        return F.when(F.size(found) == 1, F.element_at(found, 1)).otherwise(F.lit(self.fallback))


@dataclass(frozen=True)
class TrackTerms:
    """Tracked feed keywords, matched as whole words ignoring case.

    Term lists up to ``limit`` rows are compiled into the plan; a larger list
    is kept as a DataFrame (``table``) and matched with a join.
    """

    terms: tuple[str, ...]
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame, limit: int = DEFAULT_PARAM_LIMIT):
        terms = df.select("term").filter(F.col("term").isNotNull())
        rows = _fetch_or_none(terms, limit)
        if rows is None:
            lowered = terms.select(F.lower("term").alias("word")).distinct()
            return cls((), lowered.select("word", F.col("word").alias("label")))
        return cls(tuple(r["term"] for r in rows))

    @property
    def compiled(self) -> bool:
        return self.table is None

    def with_matches(self, df: DataFrame, text: str, out: str = "matched_terms") -> DataFrame:
        """Add ``out``: the sorted distinct lower-cased terms among the text's words."""
        if self.compiled:
            return df.withColumn(out, self.matched(lower_all(words(F.col(text)))))
        return labels_by_text(df, text, lambda t: lower_all(words(t)), self.table, out)

    @property
    def lowered(self) -> list[str]:
        return sorted({t.lower() for t in self.terms})

    def matched(self, lowered_words: Column) -> Column:
        """Sorted distinct lower-cased terms found among lower-cased words."""
        return F.array_sort(F.array_distinct(F.filter(lowered_words, lambda w: in_set(w, self.lowered))))

    def any_match(self, lowered_words: Column) -> Column:
        return F.coalesce(F.exists(lowered_words, lambda w: in_set(w, self.lowered)), F.lit(False))


# Negators flip the sign of weighted words that follow within three tokens.
DEFAULT_NEGATORS = ("not", "no", "never")


@dataclass(frozen=True)
class Lexicon:
    """Word list with tag and sentiment weight, keyed by lower-case word.

    Up to ``limit`` words are compiled into hash-set tests (``pos`` and
    ``weight``); a larger lexicon is kept as a DataFrame (``table``, columns
    ``word, pos, weight``) and joined to the distinct texts instead.
    """

    pos: dict[str, str]
    weight: dict[str, int]
    negators: tuple[str, ...] = DEFAULT_NEGATORS
    negation_window: int = 3
    default_tag: str = "NOUN"
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame, negators=DEFAULT_NEGATORS, limit: int = DEFAULT_PARAM_LIMIT):
        words = df.select(F.lower("word").alias("word"), "pos", "weight").filter(F.col("word").isNotNull())
        rows = _fetch_or_none(words, limit)
        if rows is None:
            return cls({}, {}, tuple(negators), table=words)
        pos: dict[str, str] = {}
        weight: dict[str, int] = {}
        for r in rows:
            if r["pos"] is not None:
                pos[r["word"]] = r["pos"]
            if r["weight"]:
                weight[r["word"]] = int(r["weight"])
        return cls(pos, weight, tuple(negators))

    @property
    def compiled(self) -> bool:
        return self.table is None

    def rule_tag(self, token: Column, listed: Column | None = None) -> Column:
        """Tag of a token from its listed tag, else NUM, PUNCT or the default."""
        expr = F.when(listed.isNotNull(), listed) if listed is not None else None
        rules = [
            (token.rlike(r"^\p{Nd}+$"), "NUM"),
            (~token.rlike(r"[\p{L}\p{Nd}]"), "PUNCT"),
        ]
        for cond, p in rules:
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        return expr.otherwise(F.lit(self.default_tag))

    def tag(self, token: Column) -> Column:
        """Part-of-speech tag of one token (original case); compiled lexicons only.

        First match wins: lexicon entry of the lower-cased token, all digits
        (NUM), no letter or digit (PUNCT), else the default tag.
        """
        self._require_compiled()
        lw = F.lower(token)
        by_tag: dict[str, list[str]] = {}
        for w, p in self.pos.items():
            by_tag.setdefault(p, []).append(w)
        listed = None
        for p, ws in sorted(by_tag.items()):
            cond = in_set(lw, ws)
            listed = F.when(cond, F.lit(p)) if listed is None else listed.when(cond, F.lit(p))
        return self.rule_tag(token, listed)

    def weight_of(self, lw: Column) -> Column:
        """Integer sentiment weight of a lower-cased token (0 when unlisted)."""
        self._require_compiled()
        by_weight: dict[int, list[str]] = {}
        for w, v in self.weight.items():
            by_weight.setdefault(v, []).append(w)
        expr = None
        for v, ws in sorted(by_weight.items()):
            cond = in_set(lw, ws)
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
        return F.lit(0) if expr is None else expr.otherwise(F.lit(0))

    def is_negator(self, lw: Column) -> Column:
        return in_set(lw, self.negators)

    def _require_compiled(self) -> None:
        if not self.compiled:
            raise ParameterTableTooLarge(
                "the lexicon exceeds the compiled limit; use annotate.annotate_text, which joins it"
            )


def alias_words(alias: Column) -> Column:
    """An alias split into tokens as texts are: lower-cased and joined by single spaces."""
    return F.array_join(lower_all(tokens(alias)), " ")


@dataclass(frozen=True)
class Gazetteer:
    """Entity aliases (lower-case tokens joined by single spaces).

    Up to ``limit`` aliases are compiled into a hash-set test; a larger
    gazetteer is kept as a DataFrame (``table``) and matched with a join.
    ``lengths`` lists the alias lengths in tokens that occur.
    """

    aliases: frozenset[str]
    lengths: tuple[int, ...]
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame, limit: int = DEFAULT_PARAM_LIMIT):
        names = df.select(alias_words(F.col("alias")).alias("alias")).filter("alias <> ''").distinct()
        rows = _fetch_or_none(names, limit)
        if rows is None:
            n = F.size(F.split(F.col("alias"), " ")).alias("n")
            lengths = bounded_rows(names.select(n).distinct(), what="alias lengths")
            return cls(frozenset(), tuple(sorted(r["n"] for r in lengths)), names)
        aliases = frozenset(r["alias"] for r in rows)
        return cls(aliases, tuple(sorted({len(a.split(" ")) for a in aliases})))

    @property
    def compiled(self) -> bool:
        return self.table is None
