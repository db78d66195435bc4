"""Nightly loads: session and product-click tables that grow by one load day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.times import format_action_time, parse_action_time
from clickscope.operators import products, sessions
from clickscope.operators.areas import user_areas
from clickscope.operators.joins import broadcast_if_small
from clickscope.session import new_run_folder, work_root
from clickscope.sinks.actions import DAY_SECONDS, LOAD_DAY, ActionTable, time_span
from clickscope.sinks.tables import ChangeLog, VersionedTable
from clickscope.sources.tables import Tables

INCREMENTAL_DAILY_LOAD_SQL = """
with days as (select distinct date from user_visit_action),
rows as (select date, session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as ts from user_visit_action),
upto as (
  select d.date, r.session_id, count(*) as steps, count_if(r.date = d.date) as today, min(r.date) as first_date,
         epoch(max(r.ts)) - epoch(min(r.ts)) as duration
  from days d join rows r on r.date <= d.date group by 1, 2)
select date, sum(today)::bigint as actions, count_if(first_date = date) as new_sessions,
       count_if(today > 0 and first_date < date) as changed_sessions, count(*) as session_count,
       sum(steps) / count(*) as mean_steps, avg(duration) as mean_duration_s
from upto group by 1
"""


class DailyTables:
    """Sessions and product clicks under one folder, kept current load day by load day.

    What a load day adds is stored by itself, as one row per session and per day, city and
    product, so a rerun of the day replaces it. Stored sessions are then renewed only
    where the day has rows. The order of the days does not matter.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.session_parts = VersionedTable(spark, f"{root}/session_parts", LOAD_DAY)
        self.sessions_log = ChangeLog(spark, f"{root}/sessions", ["session_id"])
        self.clicks = VersionedTable(spark, f"{root}/product_clicks", LOAD_DAY)

    def load(self, day: str, actions: DataFrame, user_area: DataFrame, known: DataFrame) -> None:
        """Add the actions of one load day; ``known`` are the products whose clicks count."""
        before = self.session_parts.read(parts=[day])
        summary = sessions.session_summary(actions).drop("duration_s").withColumn(LOAD_DAY, F.lit(day))
        self.session_parts.write(summary, parts=[day])
        self.clicks.write(_city_product_clicks(actions, user_area, known).withColumn(LOAD_DAY, F.lit(day)), parts=[day])

        touched = self.session_parts.read(parts=[day]).select("session_id")
        if before is not None:
            touched = touched.union(before.select("session_id")).distinct()
        touched = touched.hint("merge")  # every load would send a broadcast through the driver
        whole = sessions.merge_summaries(self.session_parts.read().join(touched, "session_id", "left_semi"))
        if before is not None:  # a rerun may leave a session without rows
            whole = touched.join(whole, "session_id", "left").fillna({"step_len": 0})
        last = self.sessions_log.last_batch()
        self.sessions_log.append(whole, 0 if last is None else last + 1)

    def sessions(self) -> DataFrame:
        """Every session so far, with the columns of ``session_summary``."""
        return self.sessions_log.current().where("step_len > 0")

    def area_clicks(self) -> DataFrame:
        """(day, area, product_id, click_count) of all clicks so far; clicks without a time have no day."""
        return self.clicks.read().groupBy("day", "area", "product_id").agg(F.sum("click_count").alias("click_count"))

    def area_clicks_between(
        self, actions: ActionTable, user_area: DataFrame, catalogue: DataFrame, start: str | None = None, end: str | None = None
    ) -> DataFrame:
        """``area_product_clicks`` of the actions from ``start`` to ``end``, both included.

        Whole UTC days come from the stored daily counts. Only a first or last day that
        the range cuts is counted from its ``actions``, which must hold the same load days.
        """
        low, high = time_span(self.clicks.spark, start, end)
        first, after = -(-low // DAY_SECONDS), (high + 1) // DAY_SECONDS  # whole days: first <= day < after
        counts = self.clicks.read().where(F.unix_date("day").between(first, after - 1)).drop(LOAD_DAY)
        cut = [(low, high)] if first >= after else [(low, first * DAY_SECONDS - 1), (after * DAY_SECONDS, high)]
        known = catalogue.select("product_id")
        for begin, until in cut:
            if begin <= until:
                rows = actions.between(begin, until).withColumn("action_time", format_action_time("action_time"))
                counts = counts.unionByName(_city_product_clicks(rows, user_area, known))
        return products.sum_area_clicks(counts, "click_count", catalogue)


def _city_product_clicks(actions: DataFrame, user_area: DataFrame, known: DataFrame) -> DataFrame:
    """Clicks per UTC day, city and product, counted per user before they meet the cities."""
    per_user = (
        actions.where("click_product_id is not null")
        .groupBy(F.to_date(parse_action_time()).alias("day"), "user_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("n"))
    )
    return (
        per_user.join(known, "product_id", "left_semi")
        .join(user_area, "user_id")
        .groupBy("day", "area", "city_name", "product_id")
        .agg(F.sum("n").alias("click_count"))
    )


def load_all_days(spark: SparkSession, tables_dir: str, output_dir: str) -> DailyTables:
    """Load the stored actions as nightly runs would, in ascending order of load days."""
    t = Tables(spark, tables_dir)
    actions, tables = t.actions(), DailyTables(spark, output_dir)
    work_root(spark)
    # Users are many and meet every day's clicks: a broadcast would send them all through the driver each time.
    areas = user_areas(t.users(), t.cities()).checkpoint().hint("merge")
    known = broadcast_if_small(products.product_labels(t.products()).select("product_id"))
    for row in actions.select("date").distinct().orderBy("date").collect():
        tables.load(row.date, actions.where(F.col("date") == row.date), areas, known)
    return tables


def incremental_daily_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load all days one after the other and report the sessions after each."""
    tables = load_all_days(spark, tables_dir, output_dir or new_run_folder(spark, "daily"))
    parts = tables.session_parts.read()
    if parts is None:
        parts = sessions.session_summary(Tables(spark, tables_dir).actions()).withColumn(LOAD_DAY, F.lit(""))
    return sessions.growth_by_day(parts)
