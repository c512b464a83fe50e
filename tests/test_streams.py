"""Streaming jobs equal their batch results, across a stop and a restart.

Input arrives as files in a landing folder: the first files are processed,
the job stops, more files land, and the job resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import enrich
from postlens.operators.params import Lexicon, TopicAliases, TrackTerms
from postlens.plans import stream_jobs
from postlens.plans import stored_analyses as sa
from postlens.sources.batches import read_batches
from postlens.sources.streams import read_latest, stream_feed_lines, stream_landing
from postlens.sources.tables import read_table
from postlens.streaming import jobs
from postlens.streaming.runtime import run_available
from tests.compare import spark_rows


def _land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def _two_arrivals(df):
    return df.randomSplit([1.0, 1.0], seed=11)


def test_enrichment_restart_equals_batch(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "post_messages")
    lex = Lexicon.from_table(read_table(spark, sf001, "lexicon"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    first, second = _two_arrivals(msgs)
    _land(first, landing, 2)
    stream_jobs.run_enrichment(spark, stream_landing(spark, landing, "post_messages", 1), lex, out)
    after_first = stream_jobs.read_typed(spark, f"{out}/table").count()
    assert after_first == first.count()
    _land(second, landing, 2)
    stream_jobs.run_enrichment(spark, stream_landing(spark, landing, "post_messages", 1), lex, out)
    # A third run finds nothing new and writes nothing.
    stream_jobs.run_enrichment(spark, stream_landing(spark, landing, "post_messages", 1), lex, out)
    table = stream_jobs.read_typed(spark, f"{out}/table")
    assert spark_rows(table) == spark_rows(enrich.enrich_typed(msgs, lex))
    for unit in os.listdir(f"{out}/table/rows"):
        parts = [d for d in os.listdir(f"{out}/table/rows/{unit}") if not d.startswith(("_", "."))]
        assert parts and all(d.startswith("event_date=") for d in parts)


def test_enrichment_keeps_late_and_repeated_rows(spark, scratch):
    lex = Lexicon({"good": "ADJ"}, {"good": 2})
    # Invented messages: one published a day late, one delivered twice, one truncated.
    rows = [
        ("1", '{"id_str":"a","text":"good"}', {"created_at": "Tue Oct 13 01:02:03 +0000 2026"}),
        ("2", '{"id_str":"b","text":"late"}', {"created_at": "2026-10-12T01:00:00Z"}),
        ("2", '{"id_str":"b","text":"late"}', {"created_at": "2026-10-12T01:00:00Z"}),
        ("3", '{"id_str":"c","text":', None),
    ]
    df = spark.createDataFrame(rows, "message_id string, data string, attributes map<string,string>").withColumn(
        "publish_time", F.current_timestamp()
    )
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    df.coalesce(1).write.parquet(landing)
    stream_jobs.run_enrichment(spark, stream_landing(spark, landing, "post_messages"), lex, out)
    got = stream_jobs.read_typed(spark, f"{out}/table").collect()
    assert len(got) == 4
    failed = [r for r in got if r.error_kind]
    assert [(r.message_id, r.error_kind, r.payload) for r in failed] == [("3", "parse", '{"id_str":"c","text":')]
    assert all(r.polarity is None and r.tokens is None for r in failed)


def test_dead_letters_restart_equals_batch(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "post_messages")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for part in _two_arrivals(msgs):
        _land(part, landing, 2)
        run_available(
            jobs.dead_letter_quarantine(
                stream_landing(spark, landing, "post_messages"), f"{out}/q", f"{out}/cp"
            )
        )
    want = enrich.dead_letters(msgs)
    assert spark_rows(read_batches(spark, f"{out}/q", want.schema)) == spark_rows(want)


def test_running_counts_survive_restart(spark, sf001, scratch):
    enriched = read_table(spark, sf001, "enriched_posts")
    aliases = TopicAliases.from_table(read_table(spark, sf001, "topic_aliases"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for part in _two_arrivals(enriched):
        _land(part, landing, 2)
        src = stream_landing(spark, landing, "enriched_posts")
        run_available(jobs.topic_counts(src, aliases, f"{out}/counts", f"{out}/cp_counts"))
        src = stream_landing(spark, landing, "enriched_posts")
        run_available(jobs.top_words(src, "NOUN", 12, f"{out}/top", f"{out}/cp_top"))
    counts = jobs.read_topic_counts(spark, f"{out}/counts")
    want = sa.labelled_rows(enriched, aliases).groupBy("topic").count()
    assert spark_rows(counts) == spark_rows(want)
    top = read_latest(spark, f"{out}/top", T.StructType.fromDDL("rank int, content string, count bigint"))
    assert spark_rows(top) == spark_rows(sa.top_words_df(enriched, "NOUN", 12))


def test_collector_publishes_admitted_lines_and_counts(spark, sf001, scratch):
    feed = read_table(spark, sf001, "feed_records")
    terms = TrackTerms.from_table(read_table(spark, sf001, "track_terms"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    seen = 0
    for part in _two_arrivals(feed):
        _land(part, landing, 2)
        q = run_available(jobs.collector(stream_landing(spark, landing, "feed_records"), terms, f"{out}/m", f"{out}/cp"))
        seen += sum(p["observedMetrics"]["ingest"]["n_seen"] for p in q.recentProgress if p.get("observedMetrics"))
        run_available(jobs.ingest_totals(stream_landing(spark, landing, "feed_records"), terms, f"{out}/t", f"{out}/cpt"))
    assert seen == feed.count()
    from postlens.operators import admission

    want = admission.as_messages(admission.admitted(feed, terms))
    assert spark_rows(read_batches(spark, f"{out}/m", want.schema)) == spark_rows(want)
    totals = jobs.read_ingest_totals(spark, f"{out}/t").collect()[0]
    assert totals.n_seen == feed.count()
    assert totals.n_admitted == want.count()


def test_collector_reads_landed_text_lines(spark, scratch):
    terms = TrackTerms(("Varga",))
    # Invented feed lines: an admitted post, a delete notice, junk and a truncated line.
    lines = [
        '{"id_str":"1","text":"Varga tonight","place":{"country_code":"US","place_type":"city"}}',
        '{"delete":{"status":{"id_str":"9"}}}',
        "null",
        '{"id_str":"2","text":"Varga',
    ]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    with open(os.path.join(landing, "part-0.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    q = run_available(jobs.collector(stream_feed_lines(spark, landing), terms, f"{out}/m", f"{out}/cp"))
    schema = T.StructType.fromDDL("id_str string, data string, received_at timestamp")
    got = read_batches(spark, f"{out}/m", schema).collect()
    assert [(r.id_str, r.data) for r in got] == [("1", lines[0])]
    assert got[0].received_at is not None
    metrics = [p["observedMetrics"]["ingest"] for p in q.recentProgress if p.get("observedMetrics")]
    assert sum(m["n_seen"] for m in metrics) == 4 and sum(m["n_invalid"] for m in metrics) == 2


def test_read_latest_takes_one_attempt_of_the_newest_batch(spark, scratch):
    path = os.path.join(scratch, "result")
    spark.createDataFrame([("old", 1)], "k string, n long").write.parquet(f"{path}/batch=0/attempt=a")
    # A replayed batch: the same rows written twice as two attempts.
    for attempt in ("b", "c"):
        spark.createDataFrame([("new", 2), ("other", 3)], "k string, n long").write.parquet(
            f"{path}/batch=1/attempt={attempt}"
        )
    got = read_latest(spark, path, T.StructType.fromDDL("k string, n long"))
    assert sorted(tuple(r) for r in got.collect()) == [("new", 2), ("other", 3)]
