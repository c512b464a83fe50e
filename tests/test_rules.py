"""Hand-worked cases for the row rules: admission, topics, states, usable rows, annotation."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import state_of_place
from postlens.operators import admission, annotate, stored
from postlens.operators.params import Lexicon, TopicAliases, TrackTerms

# Invented base post used by the cases below (made up for the tests).
BASE = {
    "id_str": "1",
    "text": "Varga had a great night",
    "created_at": "Tue Oct 13 01:02:03 +0000 2026",
    "place": {"country_code": "US", "place_type": "city", "full_name": "Austin, TX"},
}
TERMS = TrackTerms(("Varga", "Solberg", "townhall", "townhall2026"))
ALIASES = TopicAliases(
    {
        "varga": frozenset({"varga", "ansel", "anselvarga"}),
        "solberg": frozenset({"solberg", "mira", "mirasolberg"}),
    }
)
LEX = Lexicon(
    pos={"great": "ADJ", "good": "ADJ", "bad": "ADJ", "night": "NOUN", "not": "ADV", "but": "CONJ"},
    weight={"great": 3, "good": 2, "bad": -2},
)


def _with(**changes):
    post = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is _DROP:
            post.pop(k, None)
        else:
            post[k] = v
    return json.dumps(post)


_DROP = object()

ADMISSION = [
    (_with(), True),
    (_with(text=""), False),  # a post, but no keyword
    (_with(created_at=_DROP), True),
    (_with(id_str=1), False),
    (_with(text=_DROP), False),
    (_with(text=None), False),
    (_with(place=None), False),
    (_with(place={**BASE["place"], "country_code": "CA"}), False),
    (_with(place={**BASE["place"], "country_code": "us"}), False),
    (_with(place={**BASE["place"], "place_type": "admin"}), False),
    (_with(place={**BASE["place"], "place_type": "City"}), False),
    ("null", False),
    ('{"notice":1}', False),
    ('{"id_str":"1","text":"Varga', False),
    (_with(text="Varga's night"), True),
    (_with(text="Vargas night"), False),
    (_with(text="#townhall2026 tonight"), True),
]


def test_admission_cases(spark):
    rows = [(v, i) for i, (v, _) in enumerate(ADMISSION)]
    df = spark.createDataFrame(rows, "value string, i int").withColumn(
        "received_at", F.current_timestamp()
    )
    got = {r.i: r.is_admitted for r in admission.classified(df, TERMS).collect()}
    assert got == {i: want for i, (_, want) in enumerate(ADMISSION)}


def test_empty_text_is_a_post(spark):
    df = spark.createDataFrame([(_with(text=""),)], "value string")
    r = admission.classified(df, TERMS).collect()[0]
    assert r.is_post and not r.is_matched and r.reason == "no_keyword"


def test_rejection_reasons_in_order(spark):
    cases = {
        "[1,2]": "not_object",
        '{"id_str":1,"text":"Varga"}': "not_post",
        _with(text="nothing here"): "no_keyword",
        _with(place=None): "not_us_city",
        _with(): None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.reason for r in admission.classified(df, TERMS).collect()}
    assert got == cases


TOPICS = [
    (["VARGA", "won"], "varga"),
    (["@", "anselVarga"], "varga"),
    (["Ansel", "Duck"], "varga"),
    (["Mira", "Solberg"], "solberg"),
    (["Varga", "Varga", "MiraSolberg"], "common"),
    (["townhall"], "common"),
    (["#Varga", "vargas"], "common"),
    ([], "common"),
]


def test_topic_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOPICS)], "i int, toks array<string>")
    out = df.select("i", ALIASES.topic_of(F.transform("toks", lambda x: F.lower(x))).alias("topic"))
    assert {r.i: r.topic for r in out.collect()} == {i: want for i, (_, want) in enumerate(TOPICS)}


def test_topic_ignores_order_and_case(spark):
    df = spark.createDataFrame([(["a", "Mira", "b"],), (["MIRA", "b", "a"],)], "toks array<string>")
    out = df.select(ALIASES.topic_of(F.transform("toks", lambda x: F.lower(x))).alias("t")).collect()
    assert {r.t for r in out} == {"solberg"}


STATES = [
    ("Austin, TX", "TX"),
    ("Brooklyn", "Brooklyn"),
    ("Paradise, Clark, NV", "Clark, NV"),
    ("Albany,\tNY ", "NY"),
    ("Nowhere,", ""),
    ("Reno , NV ", "NV"),
]


def test_state_cases(spark):
    df = spark.createDataFrame(STATES, "name string, want string")
    for r in df.select("want", state_of_place(F.col("name")).alias("got")).collect():
        assert r.got == r.want


BASE_TOKENS = [
    {"partOfSpeech": "NOUN", "content": "Varga"},
    {"partOfSpeech": "VERB", "content": "had"},
    {"partOfSpeech": "DET", "content": "a"},
    {"partOfSpeech": "ADJ", "content": "great"},
    {"partOfSpeech": "NOUN", "content": "night"},
]
# Invented stored exception text, shaped like a service failure.
SERVICE_ERROR = "com.google.api.client.googleapis.json.GoogleJsonResponseException: 429 Too Many Requests"

STORED = [
    # (tweet_object, syntax, token rows, sentiment rows)
    (_with(), json.dumps(BASE_TOKENS), 5, 1),
    (
        _with(),
        json.dumps([{"partOfSpeech": "X", "content": c} for c in ["#", "&amp", "&AMP", "&amp;"]]),
        2,
        1,
    ),
    (_with(), "[]", 0, 1),
    (_with(), None, 0, 0),
    (_with(), json.dumps(BASE_TOKENS)[:30], 0, 0),
    (_with(), json.dumps(BASE_TOKENS[0]), 0, 0),
    (_with(), json.dumps(BASE_TOKENS[:4] + [None]), 0, 0),
    (_with(), json.dumps(BASE_TOKENS[:4] + [{"partOfSpeech": "NOUN"}]), 0, 0),
    (_with(), json.dumps(BASE_TOKENS[:4] + [{"partOfSpeech": "NUM", "content": 12}]), 0, 0),
    (_with(), json.dumps(BASE_TOKENS[:4] + [{"content": "night"}]), 5, 1),
    (SERVICE_ERROR, None, 0, 0),
    (_with(text="quoting GoogleJsonResponseException"), json.dumps(BASE_TOKENS), 0, 0),
    ("null", json.dumps(BASE_TOKENS), 5, 0),
    (_with(place=None), json.dumps(BASE_TOKENS), 5, 0),
    (_with(place={**BASE["place"], "place_type": "admin"}), json.dumps(BASE_TOKENS), 5, 0),
    (_with(place={"country_code": "US", "place_type": "city"}), json.dumps(BASE_TOKENS), 5, 0),
    (_with(place={**BASE["place"], "country_code": "CA"}), json.dumps(BASE_TOKENS), 5, 1),
]


@pytest.mark.parametrize("case", range(len(STORED)))
def test_stored_row_cases(spark, case):
    tweet, syntax, want_tokens, want_sentiment = STORED[case]
    df = spark.createDataFrame(
        [(tweet, 0.3, 0.9, syntax)], "tweet_object string, polarity double, magnitude double, syntax string"
    )
    rows = stored.with_topic(stored.usable_rows(df), ALIASES)
    assert stored.token_rows(rows).count() == want_tokens
    assert stored.sentiment_rows(rows).count() == want_sentiment


def test_stop_tokens_are_case_sensitive(spark):
    syntax = json.dumps([{"partOfSpeech": "X", "content": c} for c in ["#", "&amp", "&AMP", "&amp;"]])
    df = spark.createDataFrame([(_with(), syntax)], "tweet_object string, syntax string")
    got = sorted(r.content for r in stored.token_rows(stored.with_topic(stored.usable_rows(df), ALIASES)).collect())
    assert got == ["&amp", "&amp;"]


def test_empty_syntax_is_common(spark):
    df = spark.createDataFrame([(_with(), "[]")], "tweet_object string, syntax string")
    rows = stored.with_topic(stored.usable_rows(df), ALIASES).collect()
    assert [r.topic for r in rows] == ["common"]


SENTIMENT = [
    ("great night", 1.0, 0.75),
    ("not good", -1.0, 0.5),
    ("good but bad", 0.0, 1.0),
    ("", 0.0, 0.0),
    ("Not GOOD at all", -1.0, 0.5),
    ("not a very good night", -1.0, 0.5),  # the negator is three tokens back
    ("not so very much good", 1.0, 0.5),  # four tokens back: out of reach
    ("not the good one", -1.0, 0.5),
]


def test_sentiment_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SENTIMENT], "text string")
    got = {r.text: (r.polarity, r.magnitude) for r in annotate.annotate_text(df, LEX).collect()}
    assert got == {t: (p, m) for t, p, m in SENTIMENT}


def test_tokens_and_tags(spark):
    df = spark.createDataFrame([("Varga's 2 great nights 😀 &amp; #win @x",)], "text string")
    r = annotate.annotate_text(df, LEX).collect()[0]
    assert [(t.partOfSpeech, t.content) for t in r.tokens] == [
        ("NOUN", "Varga"),
        ("PUNCT", "'"),
        ("NOUN", "s"),
        ("NUM", "2"),
        ("ADJ", "great"),
        ("NOUN", "nights"),
        ("PUNCT", "😀"),
        ("NOUN", "&amp"),
        ("PUNCT", ";"),
        ("PUNCT", "#"),
        ("NOUN", "win"),
        ("PUNCT", "@"),
        ("NOUN", "x"),
    ]


def test_empty_text_has_no_tokens(spark):
    df = spark.createDataFrame([("",)], "text string")
    assert annotate.annotate_text(df, LEX).collect()[0].tokens == []


def test_utf16_offsets(spark):
    df = spark.createDataFrame([("m1", "😀 ok"), ("m2", " a\tb😀 ok")], "message_id string, text string")
    got = {
        (r.message_id, r.position): (r.content, r.begin_offset)
        for r in annotate.token_rows_with_offsets(df).collect()
    }
    assert got[("m1", 1)] == ("ok", 3)
    assert [got[("m2", i)] for i in range(4)] == [("a", 1), ("b", 3), ("😀", 4), ("ok", 7)]
