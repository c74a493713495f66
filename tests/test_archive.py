import datetime as dt

from trendlens.operators.archive import feed_versions, latest_post_versions, merge_versions

T0 = dt.datetime(2026, 5, 4, 10, 0, 0)
POSTS = "post_id long, created_at timestamp, author_id long, author_handle string, text string, lang string, " \
        "lon double, lat double, ingested_at timestamp"


def _archive(spark):
    h = dt.timedelta(hours=1)
    rows = [
        (1, T0, 7, "a", "old", "en", None, None, T0),
        (1, T0, 7, "a", "new", None, None, None, T0 + h),
        (1, T0, 7, "a", "new", None, None, None, T0 + h),
        (2, T0, 8, None, "two", "fr", 1.0, 2.0, T0 + 2 * h),
        (3, T0, 9, "c", None, "en", None, None, T0),
    ]
    return spark.createDataFrame(rows, POSTS)


def _feed(spark):
    h = dt.timedelta(hours=1)
    rows = [(10, "trends", T0 + 2 * h, 2, "feed two", "en", None, None, T0, 8, "b"),
            (11, "trends", T0 + 3 * h, 3, "feed three", "en", None, None, T0, 9, "c"),
            (12, "trends", T0 + 3 * h, 3, "feed three again", "en", None, None, T0, 9, "c"),
            (13, "teams", T0, 4, "only feed", "en", None, None, T0, 5, None)]
    return spark.createDataFrame(rows, "seq_no long, channel string, received_at timestamp, post_id long, "
                                       "text string, lang string, lon double, lat double, created_at timestamp, "
                                       "author_id long, author_handle string")


def test_latest_versions_keep_nulls_of_the_newest_row(spark):
    got = {r.post_id: r for r in latest_post_versions(_archive(spark)).collect()}
    assert got[1].text == "new" and got[1].lang is None and got[1].versions == 2
    assert got[3].text is None and got[3].versions == 1


def test_merge_newest_wins_archive_on_ties_and_is_idempotent(spark):
    merged = merge_versions(_archive(spark), feed_versions(_feed(spark)))
    got = {r.post_id: (r.text, r.source) for r in merged.collect()}
    assert got == {1: ("new", "archive"), 2: ("two", "archive"), 3: ("feed three", "feed"), 4: ("only feed", "feed")}
    again = merge_versions(merged, feed_versions(_feed(spark)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
