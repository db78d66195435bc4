"""Session statistics over all page actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import sessions as ops
from clickscope.sources.tables import Tables

_DURATION_SQL = """
with s as (
  select session_id, count(*) as step_len,
         min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) as start_time,
         max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) as end_time
  from user_visit_action group by session_id)
select session_id, step_len, start_time, end_time,
       (epoch(end_time) - epoch(start_time))::bigint as duration_s
from s
"""

SESSION_SUMMARY_SQL = _DURATION_SQL

SESSION_AGGR_STAT_SQL = f"""
with s as ({_DURATION_SQL}), c as (select count(*) as n,
  count(*) filter (where duration_s between 1 and 3) as d1,
  count(*) filter (where duration_s between 4 and 6) as d2,
  count(*) filter (where duration_s between 7 and 9) as d3,
  count(*) filter (where duration_s between 10 and 30) as d4,
  count(*) filter (where duration_s between 31 and 59) as d5,
  count(*) filter (where duration_s between 60 and 179) as d6,
  count(*) filter (where duration_s between 180 and 599) as d7,
  count(*) filter (where duration_s between 600 and 1799) as d8,
  count(*) filter (where duration_s >= 1800) as d9,
  count(*) filter (where step_len between 1 and 3) as s1,
  count(*) filter (where step_len between 4 and 6) as s2,
  count(*) filter (where step_len between 7 and 9) as s3,
  count(*) filter (where step_len between 10 and 30) as s4,
  count(*) filter (where step_len between 31 and 60) as s5,
  count(*) filter (where step_len >= 61) as s6 from s)
select n as session_count,
  d1 / nullif(n, 0) as "1s_3s", d2 / nullif(n, 0) as "4s_6s", d3 / nullif(n, 0) as "7s_9s",
  d4 / nullif(n, 0) as "10s_30s", d5 / nullif(n, 0) as "30s_60s", d6 / nullif(n, 0) as "1m_3m",
  d7 / nullif(n, 0) as "3m_10m", d8 / nullif(n, 0) as "10m_30m", d9 / nullif(n, 0) as "30m",
  s1 / nullif(n, 0) as "1_3", s2 / nullif(n, 0) as "4_6", s3 / nullif(n, 0) as "7_9",
  s4 / nullif(n, 0) as "10_30", s5 / nullif(n, 0) as "30_60", s6 / nullif(n, 0) as "60"
from c
"""

SESSION_DURATION_DISTRIBUTION_SQL = f"""
with s as ({_DURATION_SQL}),
b(bucket, lo, hi) as (values ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9),
  ('10s_30s', 10, 30), ('30s_60s', 31, 59), ('1m_3m', 60, 179), ('3m_10m', 180, 599),
  ('10m_30m', 600, 1799), ('30m', 1800, 9223372036854775807))
select b.bucket,
  (select count(*) from s where duration_s between b.lo and b.hi) as sessions,
  (select count(*) from s where duration_s between b.lo and b.hi)
    / nullif((select count(*) from s), 0) as ratio
from b
"""

SESSION_STEP_DISTRIBUTION_SQL = f"""
with s as ({_DURATION_SQL}),
b(bucket, lo, hi) as (values ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9),
  ('10_30', 10, 30), ('30_60', 31, 60), ('60', 61, 9223372036854775807))
select b.bucket,
  (select count(*) from s where step_len between b.lo and b.hi) as sessions,
  (select count(*) from s where step_len between b.lo and b.hi)
    / nullif((select count(*) from s), 0) as ratio
from b
"""

DAILY_SESSION_REPORT_SQL = """
with t as (select session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as ts
           from user_visit_action),
s as (select session_id, count(*) as steps, min(ts) as st, max(ts) as en
      from t where ts is not null group by session_id)
select st::date as day, count(*) as sessions, sum(steps)::bigint as actions,
       sum(steps) / count(*) as avg_steps,
       avg(epoch(en) - epoch(st))::double as avg_duration_s
from s group by 1
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, first and last time and duration of every session."""
    return ops.session_summary(Tables(spark, tables_dir).actions())


def session_aggr_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session count and the fifteen bucket ratios over all sessions."""
    return ops.session_aggr_stat(ops.session_summary(Tables(spark, tables_dir).actions()))


def session_duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per duration bucket and their share."""
    return ops.session_duration_distribution(
        ops.session_summary(Tables(spark, tables_dir).actions())
    )


def session_step_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per step bucket and their share."""
    return ops.session_step_distribution(
        ops.session_summary(Tables(spark, tables_dir).actions())
    )


def daily_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions started per day with their actions, depth and duration."""
    return ops.daily_session_report(Tables(spark, tables_dir).actions())


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration."""
    return ops.approx_session_duration_quantiles(
        ops.session_summary(Tables(spark, tables_dir).actions())
    )
