"""Text that is nearly JSON, odd times, and tables kept as several files (all made up)."""

import os

from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_event_time
from postlens.operators.params import Lexicon, TrackTerms
from postlens.plans import stream_jobs
from postlens.sources.batches import append_batches, read_batches
from postlens.sources.streams import stream_table
from postlens.sources.tables import read_table
from postlens.streaming import jobs
from postlens.streaming.runtime import run_available
from tests.compare import spark_rows


def test_only_whole_texts_are_json(spark):
    texts = {
        '{"a":1}': True,
        ' {"a":1} ': True,
        "null": True,
        '{"a":1} trailing': False,
        '{"a":1}{"b":2}': False,
        "504 Gateway Timeout": False,
        "1,2": False,
        "": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", jsonfn.parse(F.col("text")).isNotNull()).collect()
    assert dict(map(tuple, found)) == texts


def test_times_out_of_range_are_null(spark):
    times = {
        "12345678901234567": None,
        "253402300800000": None,
        "253402300799999": "9999-12-31 23:59:59.999",
        "2026-10-13T01:02:03+0000": "2026-10-13 01:02:03",
        "2026-10-13T01:02Z": "2026-10-13 01:02:00",
        "2026-10-13T01:02:03.1234567Z": "2026-10-13 01:02:03.123456",
    }
    df = spark.createDataFrame([(t,) for t in times], "text string")
    found = df.select("text", parse_event_time(F.col("text")).cast("string")).collect()
    assert dict(map(tuple, found)) == times


def test_stream_passes_a_message_with_a_bad_time(spark, scratch):
    rows = [("1", '{"id_str":"a","text":"good"}', {"created_at": "12345678901234567"})]
    schema = "message_id string, data string, attributes map<string,string>, publish_time timestamp"
    messages = spark.createDataFrame([(*r, None) for r in rows], schema)
    messages.write.parquet(os.path.join(scratch, "post_messages.parquet"))
    out = os.path.join(scratch, "out")
    stream = stream_table(spark, scratch, "post_messages")
    stream_jobs.run_enrichment(spark, stream, Lexicon({"good": "ADJ"}, {"good": 2}), out)
    assert [r.event_time for r in stream_jobs.read_typed(spark, f"{out}/table").collect()] == [None]


def test_streams_read_tables_of_one_or_several_files(spark, sf001, scratch):
    for name in ("feed_records", "post_messages", "enriched_posts"):
        table = read_table(spark, sf001, name)
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
        for folder, run in ((sf001, "one"), (scratch, "several")):
            out = os.path.join(scratch, run, name)
            stream = stream_table(spark, folder, name)
            run_available(append_batches(stream, f"{out}/rows", f"{out}/checkpoint"))
            assert spark_rows(read_batches(spark, f"{out}/rows", table.schema)) == spark_rows(table)


def test_collected_posts_keep_their_time_when_enriched(spark, scratch):
    post = (
        '{"created_at":"Tue Oct 13 01:02:03 +0000 2026","id_str":"1","text":"good night",'
        '"place":{"country_code":"US","place_type":"city","full_name":"Austin, TX"}}'
    )
    feed = spark.createDataFrame([(post,)], "value string").withColumn("received_at", F.current_timestamp())
    feed.select("value", "received_at").write.parquet(os.path.join(scratch, "feed_records.parquet"))
    messages, out = os.path.join(scratch, "messages"), os.path.join(scratch, "out")
    lines = stream_table(spark, scratch, "feed_records")
    run_available(jobs.collector(lines, TrackTerms(["night"]), messages, os.path.join(scratch, "cp")))
    lex = Lexicon({"good": "ADJ"}, {"good": 2})
    run_available(jobs.enrichment_of_table(spark, messages, lex, f"{out}/table", f"{out}/checkpoint"))
    row = stream_jobs.read_typed(spark, f"{out}/table").select(F.col("event_time").cast("string"), "id").first()
    assert tuple(row) == ("2026-10-13 01:02:03", "1")


def test_repeated_keys_are_read_where_the_session_allows_them(spark):
    row = spark.createDataFrame([('{"text":"old","id":{"a":1,"a":2},"text":"new"}',)], "value string")
    read = lambda: row.select(jsonfn.string_at(jsonfn.parse(F.col("value")), "$.text")).first()[0]
    assert read() is None
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        assert read() == "new"
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
