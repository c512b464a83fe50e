"""Annotation with models: your own model per task, and a model trained in Spark.

``custom_annotator`` runs a Python model over every delivered message through
the per-task hook, capturing failures as error rows.

``model_sentiment`` learns the hosted service's scores from its own past
output stored in the enriched table, and re-scores messages with what it
learned:

* polarity - a linear regression (Spark ML) on a text's opinion words, those that
  the lexicon gives a weight, with words inside a negator's reach marked ``NOT_``.
  They are hashed and shared out, so that a text's parts add up to one: the
  regression learns what the service makes of each word, and a text gets the mean;
* magnitude - a linear regression on the lexicon's scores, the token count
  and the count of weighted tokens;
* tags - a unigram tagger: each word gets the tag the service gave it most
  often, with the rule-based fallback for unseen words.

Training reads usable stored rows whose post has a text; scoring computes the
same features from each distinct message's text.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.text import lower_all, tokens
from postlens.operators import annotate, custom, enrich, stored
from postlens.operators.annotate import _shifted
from postlens.operators.params import Lexicon
from postlens.sources.tables import read_table

# Hashed vocabulary size.  It keeps the model small whatever the data volume
# and lets the regressions use the normal-equation solver, which needs one
# distributed pass (a summed Gram matrix) instead of one job per iteration.
NUM_FEATURES = 1 << 11
POLARITY_REG = 0.0001
MAGNITUDE_REG = 0.01


def custom_annotator(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Python lexicon model over every delivered message, per task."""
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    msgs = enrich.with_post_fields(read_table(spark, folder, "post_messages").select("message_id", "data"))
    return custom.annotate_partitions(msgs, lambda: custom.LexiconAnnotator(lex))


def opinion_words(lw: Column, lex: Lexicon) -> Column:
    """The lower-cased words that have a weight, prefixed ``NOT_`` within reach of a preceding negator."""
    window = max(lex.negation_window, 1)
    zipped = F.arrays_zip(lw.alias("w"), *[_shifted(lw, k).alias(f"p{k}") for k in range(1, window + 1)])

    def tag(z: Column) -> Column:
        hit = None
        for k in range(1, window + 1):
            h = F.coalesce(lex.is_negator(z[f"p{k}"]), F.lit(False))
            hit = h if hit is None else hit | h
        return F.when(hit, F.concat(F.lit("NOT_"), z["w"])).otherwise(z["w"])

    return F.transform(F.filter(zipped, lambda z: lex.weight_of(z["w"]) != 0), tag)


def with_features(df: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``pol_features`` and ``mag_features`` vectors computed from a text."""
    scored = annotate.annotate_text(df, lex, text_col).withColumnRenamed("polarity", "lex_polarity")
    scored = scored.withColumnRenamed("magnitude", "lex_magnitude")
    scored = scored.withColumn("_lw", stored.token_contents(F.col("tokens")))
    lw = F.col("_lw")
    scored = scored.select(
        "*",
        opinion_words(lw, lex).alias("_words"),
        F.size(lw).cast("double").alias("_n"),
        F.size(F.filter(lw, lambda w: lex.weight_of(w) != 0)).cast("double").alias("_nw"),
    )
    bow = HashingTF(inputCol="_words", outputCol="_bow", numFeatures=NUM_FEATURES).transform(scored)
    bow = Normalizer(inputCol="_bow", outputCol="pol_features", p=1.0).transform(bow)
    mag = VectorAssembler(inputCols=["lex_polarity", "lex_magnitude", "_n", "_nw"], outputCol="mag_features")
    return mag.transform(bow).drop("_lw", "_words", "_bow", "_n", "_nw")


def learning_rows(enriched: DataFrame) -> DataFrame:
    """``text, polarity, magnitude, tokens`` of the usable stored rows, for both models."""
    rows = stored.usable_rows(enriched, ["post", "polarity", "magnitude", "tokens"])
    return rows.select(jsonfn.string_at(F.col("post"), "$.text").alias("text"), "polarity", "magnitude", "tokens")


def training_rows(enriched: DataFrame) -> DataFrame:
    """Usable stored rows with a post text and both scores: ``text, polarity, magnitude``."""
    return scored_texts(learning_rows(enriched))


def scored_texts(rows: DataFrame) -> DataFrame:
    """The learning rows that the regressions can use."""
    return rows.select("text", "polarity", "magnitude").dropna()


def train_sentiment(enriched: DataFrame, lex: Lexicon, iters: int = 100):
    """Fit the polarity and magnitude regressions on usable stored rows."""
    return fit_sentiment(learning_rows(enriched), lex, iters)


def fit_sentiment(rows: DataFrame, lex: Lexicon, iters: int = 100):
    """Fit the polarity and magnitude regressions on learning rows.

    The feature rows are persisted for the fits (each makes several passes)
    and released afterwards, so the JSON is parsed and annotated once.
    """
    data = with_features(
        scored_texts(rows).withColumnRenamed("polarity", "y_pol").withColumnRenamed("magnitude", "y_mag"),
        lex,
    ).select("pol_features", "mag_features", "y_pol", "y_mag").persist()
    pol = LinearRegression(
        featuresCol="pol_features", labelCol="y_pol", predictionCol="polarity",
        regParam=POLARITY_REG, maxIter=iters, standardization=False, solver="normal",
    ).fit(data)
    mag = LinearRegression(
        featuresCol="mag_features", labelCol="y_mag", predictionCol="magnitude",
        regParam=MAGNITUDE_REG, maxIter=iters, standardization=False, solver="normal",
    ).fit(data)
    data.unpersist()
    return pol, mag


def train_tagger(enriched: DataFrame) -> DataFrame:
    """``word, tag``: each lower-cased word's most frequent stored tag (ties by tag)."""
    return fit_tagger(learning_rows(enriched))


def fit_tagger(rows: DataFrame) -> DataFrame:
    """The tagger of ``train_tagger``, from learning rows."""
    toks = stored.token_rows(rows, with_topic_col=False).filter(F.col("type").isNotNull())
    counts = toks.groupBy("content", "type").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.col("content").alias("word")).agg(
        F.min_by("type", F.struct(-F.col("n"), F.col("type"))).alias("tag")
    )


def score(messages: DataFrame, lex: Lexicon, pol, mag, tagger: DataFrame) -> DataFrame:
    """Model polarity, magnitude and tokens per distinct message with text."""
    docs = annotate.messages_with_text(messages)
    feats = with_features(docs, lex)
    scored = mag.transform(pol.transform(feats)).select("message_id", "text", "polarity", "magnitude")
    sentiment = scored.select(
        "message_id",
        F.least(F.greatest(F.col("polarity"), F.lit(-1.0)), F.lit(1.0)).alias("polarity"),
        F.greatest(F.col("magnitude"), F.lit(0.0)).alias("magnitude"),
    )
    fallback = Lexicon({}, {})
    exploded = docs.select("message_id", F.posexplode(tokens(F.col("text"))).alias("pos", "content"))
    tagged = exploded.join(tagger, F.lower(exploded["content"]) == tagger["word"], "left").select(
        "message_id",
        "pos",
        F.struct(
            F.coalesce(F.col("tag"), fallback.tag(F.col("content"))).alias("partOfSpeech"),
            F.col("content").alias("content"),
        ).alias("t"),
    )
    per_doc = tagged.groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "t"))).alias("pt")
    )
    out = sentiment.join(per_doc, "message_id", "left")
    return out.select(
        "message_id",
        "polarity",
        "magnitude",
        F.coalesce(
            F.transform("pt", lambda x: x["t"]),
            F.array().cast("array<struct<partOfSpeech:string,content:string>>"),
        ).alias("tokens"),
    )


def model_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct message with models trained on the stored table."""
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    rows = learning_rows(read_table(spark, folder, "enriched_posts")).persist()  # parsed once for both models
    pol, mag = fit_sentiment(rows, lex)
    return score(read_table(spark, folder, "post_messages"), lex, pol, mag, fit_tagger(rows))
