"""Learned scores: held-out accuracy on made-up data with a known signal."""

import random

from pyspark.sql import functions as F

from clickscope.operators import models
from clickscope.operators.ads import parse_ad_clicks
from clickscope.sources.tables import Tables
from tests import builders as b


def test_fraud_score_ranks_listed_users_first_on_real_tables(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    scores = models.click_fraud_scores(parse_ad_clicks(t.ad_log()), t.ad_blacklist())
    means = {r.listed: r.m for r in scores.groupBy("listed").agg(F.avg("fraud_score").alias("m")).collect()}
    assert means[True] > means[False]
    assert scores.count() == scores.select("user_id").distinct().count()


def test_fraud_score_separates_bursty_clickers(spark):
    # Made-up clicks: users 0-9 click one ad hundreds of times a day; the rest click a few ads.
    rng = random.Random(1)
    start = 1_704_067_200_000
    rows, offset = [], 0
    for user in range(60):
        bursty = user < 10
        n = rng.randint(150, 250) if bursty else rng.randint(3, 30)
        for _ in range(n):
            ts = start + rng.randint(0, 3 if bursty else 20) * 86_400_000 + rng.randint(0, 3_600_000)
            ad = 1 if bursty else rng.randint(1, 40)
            rows.append((0, offset, None, f"{ts} P{user % 3} C{rng.randint(1, 9)} {user} {ad}"))
            offset += 1
    import datetime as dt

    rows = [(p, o, dt.datetime(2024, 1, 9), v) for p, o, _, v in rows]
    clicks = parse_ad_clicks(b.ad_log(spark, rows))
    listed = spark.createDataFrame([(u,) for u in range(0, 10, 2)], "user_id bigint")
    scores = {r.user_id: r.fraud_score for r in models.click_fraud_scores(clicks, listed).collect()}
    held_out_bursty = [scores[u] for u in range(1, 10, 2)]
    normal = [scores[u] for u in range(10, 60)]
    assert min(held_out_bursty) > max(normal)


def test_purchase_propensity_beats_chance_on_held_out_sessions(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    scored = models.session_purchase_propensity(t.actions(), t.users())
    assert scored.count() == scored.select("session_id").distinct().count()
    assert scored.where("held_out").count() > 0
    assert models.held_out_auc(scored, "paid", "probability") > 0.7


def test_early_features_use_only_the_first_actions(spark):
    # Made-up session: a search, a click, an order, then a payment and more clicks.
    rows = [
        dict(session_id="s", user_id=1, page_id=p, action_time=f"2024-01-01 10:00:0{i}", **kind)
        for i, (p, kind) in enumerate(
            [
                (1, {"search_keyword": "x"}),
                (2, {"click_category_id": 1}),
                (3, {"order_category_ids": "1"}),
                (4, {"pay_category_ids": "1"}),
                (5, {"click_category_id": 2}),
            ]
        )
    ]
    people = b.users(spark, [{"user_id": 1, "age": 30, "sex": "f"}])
    row = models.session_outcomes(b.actions(spark, rows), people).first()
    assert (row.early_actions, row.early_searches, row.early_clicks, row.early_orders) == (3, 1, 1, 1)
    assert row.early_span_s == 2 and row.paid == 1.0 and row.is_female == 1.0 and row.age == 30


def test_a_payment_within_the_first_actions_is_not_predicted(spark):
    # Made-up session that pays at once and only looks around afterwards.
    rows = [
        dict(session_id="s", user_id=1, page_id=i, action_time=f"2024-01-01 10:00:0{i}", pay_category_ids="1" if i == 0 else None)
        for i in range(5)
    ]
    assert models.session_outcomes(b.actions(spark, rows), b.users(spark, [])).first().paid == 0.0


def test_purchase_propensity_is_fitted_on_earlier_sessions(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    scored = models.session_purchase_propensity(t.actions(), t.users())
    times = t.actions().groupBy("session_id").agg(F.min(models.parse_action_time()).alias("started"))
    edge = scored.join(times, "session_id").groupBy("held_out").agg(F.min("started").alias("a"), F.max("started").alias("b"))
    found = {r.held_out: (r.a, r.b) for r in edge.collect()}
    assert found[False][1] < found[True][0]


def test_scores_without_rows_or_with_one_class(spark):
    # Made-up click and session.
    import datetime as dt

    listed = spark.createDataFrame([], "user_id bigint")
    assert models.click_fraud_scores(parse_ad_clicks(b.ad_log(spark, [])), listed).count() == 0
    log = b.ad_log(spark, [(0, 0, dt.datetime(2024, 1, 9), "1704067200000 P C 7 1")])
    assert [r.fraud_score for r in models.click_fraud_scores(parse_ad_clicks(log), listed).collect()] == [0.0]

    assert models.session_purchase_propensity(b.actions(spark, []), b.users(spark, [])).count() == 0
    row = dict(session_id="s", user_id=1, page_id=1, action_time="2024-01-01 10:00:00")
    scored = models.session_purchase_propensity(b.actions(spark, [row]), b.users(spark, [])).collect()
    assert [(r.session_id, r.held_out, r.probability) for r in scored] == [("s", False, 0.0)]
