"""Repeatable time-stratified samples of actions and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import sampling as ops
from clickscope.session import new_run_folder
from clickscope.sinks.tables import replaced_task_result
from clickscope.sources.tables import Tables

HOURLY_SAMPLE_QUOTA_SQL = """
with h as (select date_trunc('hour', try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) as hour,
                  count(*) as action_count
           from user_visit_action
           where try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null group by 1),
t as (select sum(action_count)::bigint as total from h)
select hour, action_count, action_count / total as share,
       (least(1000, total) * action_count // total)::bigint as quota
from h, t
"""


def hourly_sample_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour, their share and the hour's quota out of 1000."""
    return ops.hourly_sample_quota(Tables(spark, tables_dir).actions())


def sample_actions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's quota of action rows, drawn with replacement."""
    return ops.sample_actions_by_hour(Tables(spark, tables_dir).actions())


def sample_sessions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1000 distinct sessions in proportion to their start hour."""
    return ops.sample_sessions_by_hour(Tables(spark, tables_dir).actions())


def session_random_extract(
    spark: SparkSession, tables_dir: str, task_id: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Write time span and keywords of 1000 sessions sampled by start hour."""
    actions = Tables(spark, tables_dir).actions()
    extract = ops.session_random_extract(actions, ops.sample_sessions_by_hour(actions))
    out = output_dir or new_run_folder(spark, "random-extract")
    return replaced_task_result(extract, f"{out}/session_random_extract", task_id)
