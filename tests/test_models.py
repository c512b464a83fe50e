"""The per-task model hook and the trained model."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from postlens.operators import annotate, custom
from postlens.operators.params import Lexicon
from postlens.plans import model_jobs
from postlens.sources.tables import read_table
from tests.compare import spark_rows


def test_python_annotator_matches_builtin(spark, sf01):
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    docs = annotate.messages_with_text(read_table(spark, sf01, "post_messages"))
    got = custom.annotate_partitions(docs, lambda: custom.LexiconAnnotator(lex), error_kind=None)
    want = annotate.annotate_text(docs, lex).select("message_id", "polarity", "magnitude", "tokens")
    assert spark_rows(got.select("message_id", "polarity", "magnitude", "tokens")) == spark_rows(want)
    assert got.filter(F.col("error_kind").isNotNull()).count() == 0


class _Fussy:
    """Fails on texts containing 'boom' (an invented failure for the test)."""

    def annotate(self, text):
        if "boom" in text:
            raise ValueError("cannot annotate")
        return 0.5, 1.0, [("X", text)]


def test_failures_become_error_rows(spark):
    df = spark.createDataFrame(
        [("1", "fine", None), ("2", "boom", None), ("3", None, "no_text")],
        "message_id string, text string, error_kind string",
    )
    got = {r.message_id: r for r in custom.annotate_partitions(df, _Fussy).collect()}
    assert got["1"].polarity == 0.5 and got["1"].error_kind is None
    assert got["2"].error_kind == "annotator" and "cannot annotate" in got["2"].error_message
    assert got["2"].tokens is None
    assert got["3"].error_kind == "no_text"


def test_trained_model_on_held_out_rows(spark, sf01):
    enriched = read_table(spark, sf01, "enriched_posts")
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    train, test = enriched.randomSplit([0.8, 0.2], seed=5)
    pol, mag = model_jobs.train_sentiment(train, lex)
    rows = model_jobs.training_rows(test).withColumnRenamed("polarity", "y_pol").withColumnRenamed(
        "magnitude", "y_mag"
    )
    pred = mag.transform(pol.transform(model_jobs.with_features(rows, lex)))
    got = pred.select("y_pol", "polarity", "y_mag", "magnitude").collect()

    def rmse(pairs):
        return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))

    for label, predicted, limit in (("y_pol", "polarity", 0.8), ("y_mag", "magnitude", 1.1)):
        ys = [r[label] for r in got]
        mean = sum(ys) / len(ys)
        model = rmse([(r[label], r[predicted]) for r in got])
        constant = rmse([(y, mean) for y in ys])
        assert model < limit * constant, (label, model, constant)


def test_model_follows_the_service_on_texts_it_has_not_seen(spark, sf01):
    """Mean absolute error of polarity against that of the best constant, by distinct texts."""
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    rows = model_jobs.learning_rows(read_table(spark, sf01, "enriched_posts"))
    held_out = F.crc32("text") % 5 == 0
    pol, _ = model_jobs.fit_sentiment(rows.where(~held_out), lex)
    test = rows.where(held_out & F.col("polarity").isNotNull()).groupBy("text").agg(F.avg("polarity").alias("wanted"))
    found = pol.transform(model_jobs.with_features(test, lex)).select("wanted", "polarity").collect()
    middle = sorted(r.wanted for r in found)[len(found) // 2]
    constant = sum(abs(r.wanted - middle) for r in found)
    assert sum(abs(r.wanted - max(-1, min(1, r.polarity))) for r in found) < 0.45 * constant


def test_trained_tagger_accuracy_on_held_out_rows(spark, sf01):
    enriched = read_table(spark, sf01, "enriched_posts")
    train, test = enriched.randomSplit([0.8, 0.2], seed=5)
    tagger = model_jobs.train_tagger(train)
    from postlens.operators import stored

    toks = stored.token_rows(stored.usable_rows(test), with_topic_col=False).filter(F.col("type").isNotNull())
    joined = toks.join(tagger, toks["content"] == tagger["word"], "inner")
    total = joined.count()
    right = joined.filter(F.col("type") == F.col("tag")).count()
    assert total > 0 and right / total > 0.9


def test_model_sentiment_scores_every_message_with_text(spark, sf001):
    got = model_jobs.model_sentiment(spark, sf001)
    docs = annotate.messages_with_text(read_table(spark, sf001, "post_messages"))
    assert got.count() == docs.count()
    assert got.filter((F.col("polarity") < -1) | (F.col("polarity") > 1) | (F.col("magnitude") < 0)).count() == 0
