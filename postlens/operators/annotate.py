"""Rule-based annotation of post texts with a lexicon: tokens, tags, sentiment.

Everything is an in-row array expression evaluated inside the JVM, so
annotating a table is one narrow projection - no join, no shuffle, no Python:

* **tokens** - matches of ``&amp|[\\p{L}\\p{M}\\p{N}_]+|[^\\p{Z}\\p{C}]`` in text order;
* **tag** - the lexicon tag of the lower-cased token, else ``NUM`` (all
  digits), ``PUNCT`` (no letter or digit), else ``NOUN``;
* **sentiment** - each token weighs its lexicon weight (0 when unlisted),
  negated when a negator is among the three preceding tokens;
  ``polarity = sum(w) / sum(|w|)`` (0 when nothing is weighted) and
  ``magnitude = sum(|w|) / 4``.  Weights are integers, so the sums do not
  depend on evaluation order;
* **offsets** - zero-based start of each token in UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.text import lower_all, token_gaps, tokens, utf16_length
from postlens.operators.params import Lexicon
from postlens.operators.rows import keep

# Largest absolute weight; magnitude is expressed in units of it.
MAX_WEIGHT = 4


def tagged_tokens(toks: Column, lex: Lexicon) -> Column:
    """``array<struct<partOfSpeech, content>>`` of token strings, original case."""
    return F.transform(
        toks, lambda t: F.struct(lex.tag(t).alias("partOfSpeech"), t.alias("content"))
    )


def _shifted(arr: Column, k: int) -> Column:
    """``arr`` moved right by ``k`` places (NULL-padded, same length)."""
    n = F.size(arr)
    pad = F.array_repeat(F.lit(None).cast("string"), k)
    return F.slice(F.concat(pad, F.slice(arr, 1, F.greatest(n - k, F.lit(0)))), 1, n)


def token_weights(lw: Column, lex: Lexicon, weights: Column | None = None) -> Column:
    """Signed weight per lower-cased token, negation applied.

    ``weights`` gives the unsigned weights when they were looked up already
    (a lexicon too large to compile); otherwise they come from the lexicon.
    The preceding tokens are brought next to each token by shifted copies of
    the array, so every element is weighed in constant time.
    """
    window = lex.negation_window
    base = weights if weights is not None else F.transform(lw, lambda x: lex.weight_of(x))
    if window == 0:
        return base
    before = [_shifted(lw, k).alias(f"p{k}") for k in range(1, window + 1)]
    zipped = F.arrays_zip(base.alias("w"), *before)

    def weigh(z: Column) -> Column:
        negated = None
        for k in range(1, window + 1):
            hit = F.coalesce(lex.is_negator(z[f"p{k}"]), F.lit(False))
            negated = hit if negated is None else negated | hit
        return F.when(negated, -z["w"]).otherwise(z["w"])

    return F.transform(zipped, weigh)


def sentiment(weights: Column) -> Column:
    """``struct<polarity double, magnitude double>`` of an array of weights.

    One pass over the weights sums them and their absolute values.
    """
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("strength"))

    def step(acc: Column, w: Column) -> Column:
        return F.struct(
            (acc["total"] + w).alias("total"), (acc["strength"] + F.abs(w)).alias("strength")
        )

    def finish(acc: Column) -> Column:
        strength = acc["strength"]
        polarity = F.when(strength == 0, F.lit(0.0)).otherwise(
            acc["total"].cast("double") / strength
        )
        magnitude = strength.cast("double") / F.lit(float(MAX_WEIGHT))
        return F.struct(polarity.alias("polarity"), magnitude.alias("magnitude"))

    return F.aggregate(weights, zero, step, finish)


def _annotate_by_join(df: DataFrame, lex: Lexicon, text_col: str) -> DataFrame:
    """``annotate_text`` for a lexicon too large to compile into the plan.

    Each distinct text is tokenised once; its tokens meet the lexicon in a
    join on the lower-cased word, are put back in order, and are scored with
    the same expressions as the compiled path.  The annotations return to the
    rows by a join on the text (equal texts, equal annotations).
    """
    texts = df.select(F.col(text_col).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    toks = texts.select("_key", F.posexplode(tokens(F.col("_key"))).alias("i", "tok"))
    looked = toks.join(lex.table, F.lower(toks["tok"]) == lex.table["word"], "left")
    per = looked.groupBy("_key").agg(
        F.array_sort(
            F.collect_list(F.struct("i", "tok", F.col("pos").alias("lex_pos"), "weight"))
        ).alias("_t")
    )
    t = F.coalesce(F.col("_t"), F.array().cast(per.schema["_t"].dataType))
    scored = per.select(
        "_key",
        F.transform(
            t,
            lambda x: F.struct(lex.rule_tag(x["tok"], x["lex_pos"]).alias("partOfSpeech"), x["tok"].alias("content")),
        ).alias("_tokens"),
        sentiment(
            token_weights(
                F.transform(t, lambda x: F.lower(x["tok"])),
                lex,
                F.transform(t, lambda x: F.coalesce(x["weight"], F.lit(0))),
            )
        ).alias("_s"),
    )
    joined = df.join(scored, df[text_col] == scored["_key"], "left")
    has_text = F.col(text_col).isNotNull()
    empty = F.array().cast(scored.schema["_tokens"].dataType)
    return joined.select(
        *[joined[c] for c in df.columns],
        F.when(has_text, F.coalesce(F.col("_tokens"), empty)).alias("tokens"),
        F.when(has_text, F.coalesce(F.col("_s.polarity"), F.lit(0.0))).alias("polarity"),
        F.when(has_text, F.coalesce(F.col("_s.magnitude"), F.lit(0.0))).alias("magnitude"),
    )


def annotate_text(df: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` (tagged) and ``polarity``/``magnitude`` for a text column.

    A NULL text gives NULL annotations; an empty text gives an empty token
    array and zero scores.
    """
    if not lex.compiled:
        return _annotate_by_join(df, lex, text_col)
    toks = tokens(F.col(text_col))
    annotated = df.withColumn("_toks", toks).withColumn("_lw", lower_all(F.col("_toks")))
    scores = sentiment(token_weights(F.col("_lw"), lex))
    return (
        annotated.withColumn("tokens", tagged_tokens(F.col("_toks"), lex))
        .withColumn("_s", scores)
        .withColumn("polarity", F.col("_s.polarity"))
        .withColumn("magnitude", F.col("_s.magnitude"))
        .drop("_toks", "_lw", "_s")
    )


def token_rows_with_offsets(docs: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """One row per token: ``key, position, content, begin_offset``.

    The text is split into (gap, token) pairs that rebuild it exactly; a
    token's UTF-16 offset is the running width of all pairs up to it minus
    its own width.  The running sum is a window per document: when ``docs``
    is already hash-partitioned by ``key`` (as after de-duplication) it adds
    only a sort within each partition, not a shuffle.
    """
    pairs = F.arrays_zip(token_gaps(F.col(text)).alias("gap"), tokens(F.col(text)).alias("tok"))
    rows = docs.select(key, F.posexplode(pairs).alias("position", "p")).select(
        key,
        F.col("position").cast("int").alias("position"),
        F.col("p.tok").alias("content"),
        utf16_length(F.col("p.gap")).alias("_gap16"),
        utf16_length(F.col("p.tok")).alias("_tok16"),
    )
    upto = Window.partitionBy(key).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("_gap16") + F.col("_tok16")).over(upto)
    return rows.select(key, "position", "content", (end - F.col("_tok16")).cast("int").alias("begin_offset"))


# ---------------------------------------------------------------- messages


def message_post(messages: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``post_ok`` (data is a JSON object) and ``text`` (string or NULL)."""
    parsed = messages.select("*", jsonfn.parse(F.col(data_col)).alias("_v"))
    return parsed.select(
        *messages.columns,
        jsonfn.is_object(F.col("_v")).alias("post_ok"),
        jsonfn.string_at(F.col("_v"), "$.text").alias("text"),
    )


def messages_with_text(messages: DataFrame) -> DataFrame:
    """One row per distinct ``message_id`` whose data is an object with a string text.

    Redeliveries of a message id are identical rows, so any copy is kept.
    Deduplication is an aggregate with map-side combine, and the result is
    hash-partitioned by ``message_id`` for the per-message steps after it.
    """
    posts = keep(
        message_post(messages.select("message_id", "data")),
        F.col("post_ok") & F.col("text").isNotNull(),
    )
    return posts.groupBy("message_id").agg(F.first("text").alias("text"))
