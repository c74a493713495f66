from pyspark.sql import functions as F

from trendlens.sources.feed import dedupe_feed_messages, parse_feed_messages, quarantine_feed_rejects

# Feed messages made up for the test, covering every accept and reject rule.
MESSAGES = [
    ('{"text":"Forza #Italia","lang":"en"}', None, "Forza #Italia"),
    ('{"text":"one\\ntwo"}', None, "one\ntwo"),
    ('{"text":""}', None, ""),
    ('{"text":"a","text":"b"}', None, "b"),
    ('{"text":"caf\\u00e9"}', None, "café"),
    ('{"limit":{"track":3}}', "no_text", None),
    ("{}", "no_text", None),
    ('{"text":null}', "text_not_string", None),
    ('{"text":5}', "text_not_string", None),
    ('{"text":true}', "text_not_string", None),
    ('{"text":{"x":1}}', "text_not_string", None),
    ('{"text":["a"]}', "text_not_string", None),
    ('[{"text":"a"}]', "not_object", None),
    ("null", "not_object", None),
    ('"text"', "not_object", None),
    ('{"text":"a"', "malformed", None),
    ("", "malformed", None),
    ("   ", "malformed", None),
    ("{'text':'a'}", "malformed", None),
    ('{"text":"a"} tail', "malformed", None),
]


def _feed(spark, values):
    rows = [(i, "trends", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq_no long, channel string, received_at timestamp, value string")


def test_every_message_is_accepted_or_quarantined(spark):
    feed = _feed(spark, [m[0] for m in MESSAGES])
    accepted = {r.seq_no: r.text for r in parse_feed_messages(feed).collect()}
    rejected = {r.seq_no: r.reason for r in quarantine_feed_rejects(feed).collect()}
    assert set(accepted) | set(rejected) == set(range(len(MESSAGES)))
    assert not set(accepted) & set(rejected)
    for i, (_, reason, text) in enumerate(MESSAGES):
        if reason is None:
            assert accepted[i] == text, i
        else:
            assert rejected[i] == reason, (i, rejected.get(i))


def test_post_fields(spark):
    values = [
        '{"created_at":"Mon May 04 01:18:21 +0000 2026","id":42,"text":"t","lang":"en",'
        '"coordinates":{"type":"Point","coordinates":[-3.5,40.25]}}',
        '{"id":"42","text":"t","lang":5,"coordinates":{"coordinates":[1,"2"]},"created_at":"yesterday"}',
        '{"id":1.5,"text":"t","coordinates":null}',
        '{"id":12345678901234567890,"text":"t"}',
    ]
    out = parse_feed_messages(_feed(spark, values)).orderBy("seq_no").collect()
    assert out[0].post_id == 42 and out[0].lang == "en" and (out[0].lon, out[0].lat) == (-3.5, 40.25)
    assert str(out[0].created_at) == "2026-05-04 01:18:21"
    assert out[1].post_id is None and out[1].lang is None and out[1].lon is None and out[1].created_at is None
    assert out[2].post_id is None and out[2].lon is None
    assert out[3].post_id is None


def test_dedupe_keeps_first_arrival_and_is_idempotent(spark):
    rows = [(1, "trends", "2026-05-04 00:00:02", "a"), (2, "trends", "2026-05-04 00:00:01", "a"),
            (3, "trends", "2026-05-04 00:00:01", "a"), (4, "teams", "2026-05-04 00:00:00", "a"),
            (5, "trends", "2026-05-04 00:00:00", "a "), (5, "trends", "2026-05-04 00:00:00", "a ")]
    feed = spark.createDataFrame(rows, "seq_no long, channel string, received_at string, value string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    once = dedupe_feed_messages(feed)
    got = sorted((r.seq_no, r.channel, r.value, r.copies) for r in once.collect())
    assert got == [(2, "trends", "a", 3), (4, "teams", "a", 1), (5, "trends", "a ", 2)]
    assert sum(g[3] for g in got) == len(rows)
    twice = sorted((r.seq_no, r.copies) for r in dedupe_feed_messages(once.drop("copies")).collect())
    assert twice == [(2, 1), (4, 1), (5, 1)]


def test_only_whole_json_values_are_accepted(spark):
    """Messages made up for this test."""
    expected = {
        '{"text":"a"}\n': None, '{"text":"a"}\r\n': None, ' {"text":"a"}\t': None, '{"text":"a"}{"text":"b"}': "malformed", '{"text":"a"}}': "malformed",
        '{"text":"a"} // c}': "malformed", "null x": "malformed", "5 6": "malformed", "1],[2": "malformed", "5": "not_object", "[1]": "not_object", "": "malformed",
    }
    from trendlens.sources import feed as messages

    df = spark.createDataFrame([(x,) for x in expected], "value string")
    assert {r.value: r.reason for r in messages.classify(df).select("value", "reason").collect()} == expected


def test_created_at_needs_a_weekday(spark):
    from trendlens.sources.feed import _created_at

    df = spark.createDataFrame([("Mon May 04 01:18:21 +0000 2026",), ("XXXXMay 04 01:18:21 +0000 2026",)], "s string")
    assert [r[0] is not None for r in df.select(_created_at(df.s)).collect()] == [True, False]


def test_terms_end_at_letters_of_any_plane(spark):
    from trendlens.functions.text import mentions_any

    df = spark.createDataFrame([("𝐀#covid",), ("x #covid",), ("😀#covid",), ("#covid",)], "s string")
    assert [r[0] for r in df.select(mentions_any(df.s, ["#covid"])).collect()] == [False, True, True, True]
