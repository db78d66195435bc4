"""Small hand-made inputs with known answers, including odd rows."""

import pytest
from pyspark.sql import functions as F

from clickscope.operators import (
    ads,
    categories,
    sessions,
    text,
)
from tests import builders as b

USERS = [
    {"user_id": 1, "age": 20, "professional": "teacher", "city": "Alton", "sex": "F"},
    {"user_id": 2, "age": 60, "professional": "doctor", "city": "Brook", "sex": "M"},
    {"user_id": 3, "age": 61, "professional": "doctor", "city": "Cedar", "sex": "F"},
    {"user_id": 4, "age": 30, "professional": "driver", "city": "Nowhere", "sex": "M"},
]

ACTIONS = [
    dict(user_id=1, session_id="s1", page_id=1, action_time="2024-01-01 10:00:00", search_keyword="phone"),
    dict(user_id=1, session_id="s1", page_id=2, action_time="2024-01-01 10:00:01", click_category_id=1, click_product_id=10),
    dict(user_id=1, session_id="s1", page_id=2, action_time="2024-01-01 10:00:02", click_category_id=2, click_product_id=11),
    dict(user_id=1, session_id="s1", page_id=3, action_time="2024-01-01 10:00:03", order_category_ids="2"),
    dict(user_id=2, session_id="s2", page_id=1, action_time="2024-01-01 10:59:30", click_category_id=1, click_product_id=10),
    dict(user_id=2, session_id="s2", page_id=2, action_time="2024-01-01 11:00:00", click_category_id=2, click_product_id=12),
    dict(user_id=2, session_id="s2", page_id=2, action_time="2024-01-01 11:00:30", pay_category_ids="1,2"),
    dict(user_id=2, session_id="s3", page_id=1, action_time="2024-01-01 11:10:00", click_category_id=3, click_product_id=13),
    dict(user_id=3, session_id="s4", page_id=1, action_time="2024-01-01 11:00:00", click_category_id=1, click_product_id=10),
    dict(user_id=4, session_id="s5", page_id=2, action_time="2024-01-01 11:00:00", click_category_id=4, click_product_id=10),
    dict(user_id=4, session_id="s5", page_id=2, action_time="2024-01-01 11:30:00", order_category_ids="9"),
    dict(user_id=99, session_id="s6", page_id=1, action_time="2024-01-01 11:00:00", click_category_id=1, click_product_id=10),
]

CITIES = [(1, "Alton", "East"), (2, "Brook", "East"), (3, "Cedar", "South")]
PRODUCTS = [
    (10, "p10", '{"product_status": 0}'),
    (11, "p11", '{"product_status": 1}'),
    (12, "p12", "{}"),
    (13, "p13", '{"product_status": 2}'),
]
TASK = '{"ages": [20, 60], "cities": [], "page_flow": [1, 2, 3, 4]}'


def _spans(spark, seconds):
    rows = []
    for i, d in enumerate(seconds):
        start = 1_704_067_200 + i * 10_000
        for t in (start, start + d):
            rows.append(
                dict(session_id=f"d{i}", user_id=1, page_id=1, action_time=_fmt(spark, t))
            )
    return b.actions(spark, rows)


def _fmt(spark, epoch):
    import datetime as dt

    return dt.datetime.fromtimestamp(epoch, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def test_duration_bucket_edges(spark):
    edges = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 59, 60, 179, 180, 599, 600, 1799, 1800]
    dist = sessions.session_duration_distribution(sessions.session_summary(_spans(spark, edges)))
    got = {r.bucket: r.sessions for r in dist.collect()}
    assert got == {label: (1 if label == "30m" else 2) for label, _, _ in sessions.DURATION_BUCKETS}
    assert sum(r.ratio for r in dist.collect()) == pytest.approx(17 / 18)


def test_step_bucket_edges(spark):
    rows = []
    for i, steps in enumerate([1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]):
        rows += [dict(session_id=f"s{i}", user_id=1, page_id=1, action_time="2024-01-01 10:00:00")] * steps
    dist = sessions.session_step_distribution(sessions.session_summary(b.actions(spark, rows)))
    got = {r.bucket: r.sessions for r in dist.collect()}
    assert got == {label: (1 if label == "60" else 2) for label, _, _ in sessions.STEP_BUCKETS}
    assert sum(r.ratio for r in dist.collect()) == pytest.approx(1.0)


def test_no_sessions_gives_null_ratios(spark):
    empty = b.actions(spark, [])
    row = sessions.session_aggr_stat(sessions.session_summary(empty)).first()
    assert row.session_count == 0 and row["1s_3s"] is None


def test_word_split_keeps_leading_and_interior_empty_words(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a  b "), ("f", 2, "   "), ("f", 3, ""), ("f", 4, " The\tthe")],
        "file_name string, line_no bigint, value string",
    )
    got = {r.word: r.num for r in text.word_count(lines).collect()}
    assert got == {"a": 1, "": 3, "b": 1, "The\tthe": 1}


def test_ad_line_parsing_rejects_malformed(spark):
    log = b.ad_log(
        spark,
        [
            (0, 0, _ts("2024-01-01 10:00:00"), ""),
            (0, 1, _ts("2024-01-01 10:00:00"), "1704103200000 P1 C1 1"),
            (0, 2, _ts("2024-01-01 10:00:00"), "x P1 C1 1 7"),
            (0, 3, _ts("2024-01-01 10:00:00"), "1704103200000\tP1  C1 1 7"),
            (0, 4, _ts("2024-01-01 10:00:00"), "  1704103200000 P1 C1 1 7 extra  "),
            (0, 5, _ts("2024-01-01 10:00:00"), None),
            (0, 6, _ts("2024-01-01 10:00:00"), "1704103200000 P1 C1 1.5 7"),
        ],
    )
    ok = ads.parse_ad_clicks(log).collect()
    assert sorted(r.log_offset for r in ok) == [3, 4]
    assert {(r.province, r.city, r.user_id, r.ad_id) for r in ok} == {("P1", "C1", 1, 7)}
    assert sorted(r.log_offset for r in ads.rejected_ad_messages(log).collect()) == [0, 1, 2, 5, 6]


def _ts(text):
    import datetime as dt

    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_id_lists_trim_dedupe_and_drop_empty(spark):
    acts = b.actions(
        spark,
        [
            dict(session_id="a", action_time="2024-01-01 10:00:00", click_category_id=5, order_category_ids="5, 6,"),
            dict(session_id="a", action_time="2024-01-01 10:00:01", pay_category_ids="6,6, 5"),
        ],
    )
    got = {
        r.category_id: (r.click_count, r.order_count, r.pay_count)
        for r in categories.category_action_counts(acts).collect()
    }
    assert got == {5: (1, 1, 1)}


def test_sliding_windows_hold_each_click_sixty_times(spark):
    clicks = spark.createDataFrame(
        [(_ts("2024-01-01 10:00:30"), 1)], "ts timestamp, ad_id bigint"
    )
    windows = ads.sliding_ad_clicks(ads.minute_ad_clicks(clicks)).where(F.col("click_count") == 1)
    assert windows.count() == 60


def test_weekly_retention_by_first_week(spark):
    from clickscope.operators.profiles import user_retention_by_week

    rows = [
        # User 1: weeks of 2024-01-01 (Monday) and 2024-01-15; repeated rows.
        dict(user_id=1, session_id="a", page_id=1, action_time="2024-01-01 09:00:00"),
        dict(user_id=1, session_id="a", page_id=1, action_time="2024-01-01 09:00:00"),
        dict(user_id=1, session_id="b", page_id=1, action_time="2024-01-17 09:00:00"),
        # User 2: Sunday 2024-01-07 is still the first week; then the next week.
        dict(user_id=2, session_id="c", page_id=1, action_time="2024-01-07 23:59:59"),
        dict(user_id=2, session_id="d", page_id=1, action_time="2024-01-08 00:00:00"),
        # User 3 starts a week later; a bad time and a null user take no part.
        dict(user_id=3, session_id="e", page_id=1, action_time="2024-01-10 12:00:00"),
        dict(user_id=3, session_id="e", page_id=1, action_time="2024-01-01 bad"),
        dict(user_id=None, session_id="f", page_id=1, action_time="2023-12-01 00:00:00"),
    ]
    got = {
        (str(r.cohort_week), r.week_offset): (r.cohort_users, r.active_users, r.retention)
        for r in user_retention_by_week(b.actions(spark, rows)).collect()
    }
    assert got == {
        ("2024-01-01", 0): (2, 2, 1.0),
        ("2024-01-01", 1): (2, 1, 0.5),
        ("2024-01-01", 2): (2, 1, 0.5),
        ("2024-01-08", 0): (1, 1, 1.0),
    }
