"""Day-by-day loads against one full run."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickscope.operators import sessions
from clickscope.operators.areas import user_areas
from clickscope.plans import daily
from clickscope.plans.daily import DailyTables
from clickscope.session import work_root
from clickscope.sinks.actions import ActionTable
from clickscope.sources.tables import Tables
from tests import builders as b


def _same(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).count() == other.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """Five load days as raw actions, daily tables and typed actions."""
    t = Tables(spark, f"{data_root}/odd")
    days = sorted(r[0] for r in t.actions().select("date").distinct().collect())[3:8]
    actions, areas = t.actions().where(F.col("date").isin(days)), user_areas(t.users(), t.cities())
    root = f"{work_root(spark).rstrip('/')}/test-ranges-{uuid.uuid4().hex[:8]}"
    tables, typed = DailyTables(spark, root), ActionTable(spark, root)
    for day in days:
        tables.load(day, actions.where(F.col("date") == day), areas, t.products().select("product_id"))
    typed.load(actions)
    return t, days, actions, areas, tables, typed


def test_whole_days_need_no_rows(loaded):
    t, days, _, areas, tables, _ = loaded
    found = tables.area_clicks_between(None, areas, t.products(), f"{days[1]} 00:00:00", f"{days[2]} 23:59:59")
    assert found.count() > 0


def test_loads_do_not_broadcast_the_users(spark, tmp_path, monkeypatch):
    b.users(spark, [{"user_id": i, "city": "Arlo"} for i in range(20)]).write.parquet(f"{tmp_path}/user_info.parquet")
    b.cities(spark, [(1, "Arlo", "North")]).write.parquet(f"{tmp_path}/city_info.parquet")
    b.products(spark, [(7, "cup", None)]).write.parquet(f"{tmp_path}/product_info.parquet")
    clicks = [{"user_id": i, "session_id": str(i), "click_product_id": 7, "action_time": "2024-03-01 10:00:00"} for i in range(20)]
    b.actions(spark, clicks).write.parquet(f"{tmp_path}/user_visit_action.parquet")
    plans = []

    def load(tables, day, actions, user_area, known):
        joined = actions.join(user_area, "user_id")
        assert joined.count() == 20
        plans.append(joined._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(DailyTables, "load", load)
    daily.load_all_days(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
