"""Laws of the repeatable samples, checked against a brute-force count."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickscope.functions.times import parse_action_time, utc_hour
from clickscope.operators import sampling
from clickscope.sources.tables import Tables
from tests import builders as b


@pytest.fixture(scope="module")
def actions(spark, data_root):
    return Tables(spark, f"{data_root}/odd").actions()


def brute_force_quotas(starts: pd.Series, n: int) -> dict:
    counts = starts.value_counts().sort_index()
    total = int(counts.sum())
    m = min(n, total)
    base = {h: (m * c) // total for h, c in counts.items()}
    rem = {h: (m * c) % total for h, c in counts.items()}
    left = m - sum(base.values())
    for h in sorted(rem, key=lambda h: (-rem[h], h))[:left]:
        base[h] += 1
    return {h: q for h, q in base.items() if q}


def test_session_sample_size_and_hour_quotas(actions):
    starts = sampling.session_starts(actions).select(utc_hour("start").alias("hour")).toPandas()
    expected = brute_force_quotas(starts["hour"], 1000)
    sample = sampling.sample_sessions_by_hour(actions, n=1000, seed=7).toPandas()
    assert len(sample) == min(1000, len(starts)) == sample["session_id"].nunique()
    assert sample.groupby("hour").size().to_dict() == expected


def test_session_sample_all_when_fewer_than_n(actions):
    sessions = sampling.session_starts(actions).count()
    sample = sampling.sample_sessions_by_hour(actions, n=sessions + 5)
    assert sample.count() == sessions


def test_session_sample_does_not_depend_on_partitioning(actions):
    a = sampling.sample_sessions_by_hour(actions, seed=3).toPandas()
    b = sampling.sample_sessions_by_hour(actions.repartition(13, "user_id"), seed=3).toPandas()
    c = sampling.sample_sessions_by_hour(actions, seed=4).toPandas()
    assert set(a["session_id"]) == set(b["session_id"])
    assert set(a["session_id"]) != set(c["session_id"])


def test_action_sample_per_hour_quota_and_membership(actions):
    quotas = sampling.hourly_sample_quota(actions).toPandas()
    expected = {h: q for h, q in zip(quotas["hour"], quotas["quota"]) if q}
    draws = sampling.sample_actions_by_hour(actions, seed=11)
    got = draws.groupBy("hour").count().toPandas()
    assert dict(zip(got["hour"], got["count"])) == expected
    members = actions.select(
        utc_hour(parse_action_time()).alias("hour"), "session_id", "action_time", "search_keyword"
    )
    assert draws.join(members.distinct(), ["hour", "session_id", "action_time"], "left_anti").count() == 0


def test_action_sample_does_not_depend_on_partitioning(actions):
    cols = ["hour", "session_id", "action_time", "search_keyword"]
    a = sampling.sample_actions_by_hour(actions, seed=5).toPandas().sort_values(cols, na_position="first")
    b = (
        sampling.sample_actions_by_hour(actions.repartition(17), seed=5)
        .toPandas()
        .sort_values(cols, na_position="first")
    )
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))


def test_action_draws_are_with_replacement_and_spread(spark):
    rows = [(f"s{i}", "2024-01-01 10:00:00") for i in range(3)]
    acts = spark.createDataFrame(rows, "session_id string, action_time string").select(
        F.lit("2024-01-01").alias("date"),
        F.lit(1).cast("long").alias("user_id"),
        "session_id",
        F.lit(1).cast("long").alias("page_id"),
        "action_time",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("search_keyword", "string"), ("click_category_id", "long"), ("click_product_id", "long"),
            ("order_category_ids", "string"), ("order_product_ids", "string"),
            ("pay_category_ids", "string"), ("pay_product_ids", "string")]],
    )
    draws = sampling.sample_actions_by_hour(acts, n=1000, seed=1)
    assert draws.count() == 3
    many = sampling.sample_actions_by_hour(acts.unionByName(acts).unionByName(acts), n=1000, seed=1)
    assert many.count() == 9
    assert {r.session_id for r in many.collect()} <= {"s0", "s1", "s2"}


def test_sampled_sessions_are_chosen_from_starts_stored_once(spark, tmp_path):
    rows = [{"session_id": str(i), "action_time": f"2024-03-01 1{i}:00:00"} for i in range(5)]
    rows += [{"session_id": "0", "action_time": None}, {"session_id": "untimed", "action_time": "noon"}]
    b.actions(spark, rows).write.parquet(f"{tmp_path}/actions")
    sampled = sampling.sample_sessions_by_hour(spark.read.parquet(f"{tmp_path}/actions"))
    assert sorted(r.session_id for r in sampled.collect()) == ["0", "1", "2", "3", "4"]
    assert "FileScan" not in sampled._jdf.queryExecution().executedPlan().toString()
