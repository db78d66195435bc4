"""User, traffic and search profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import profiles as ops
from clickscope.operators.areas import user_areas
from clickscope.sources.tables import Tables

USER_ACTIVITY_PROFILE_SQL = """
select user_id, count(distinct session_id) as sessions, count(*) as actions,
       count(*) filter (where search_keyword is not null) as searches,
       count(*) filter (where click_category_id is not null or click_product_id is not null)
         as clicks,
       count(*) filter (where order_category_ids is not null) as orders,
       count(*) filter (where pay_category_ids is not null) as payments,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) as first_time,
       max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) as last_time
from user_visit_action where user_id is not null group by user_id
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
select ci.area, hour(try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S'))::int as hour_of_day,
       count(*) as actions, count(distinct a.session_id) as sessions,
       count(distinct a.user_id) as users
from user_visit_action a join user_info u on a.user_id = u.user_id
join city_info ci on u.city = ci.city_name
where try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') is not null
group by 1, 2
"""

APPROX_DISTINCT_USERS_PER_PAGE_EXACT_SQL = """
select try_strptime(action_time, '%Y-%m-%d %H:%M:%S')::date as day, page_id,
       count(distinct user_id) as users
from user_visit_action
where try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null
  and user_id is not null and page_id is not null
group by 1, 2
"""

SEARCH_KEYWORD_RANKING_SQL = """
with k as (select try_strptime(action_time, '%Y-%m-%d %H:%M:%S')::date as day,
                  lower(regexp_replace(search_keyword, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
                    as keyword
           from user_visit_action where search_keyword is not null),
c as (select day, keyword, count(*) as searches from k
      where day is not null and keyword <> '' group by 1, 2)
select day, keyword, searches, rank from (
  select *, (row_number() over (partition by day order by searches desc, keyword))::int as rank
  from c) where rank <= 10
"""


USER_RETENTION_BY_WEEK_SQL = """
with w as (select distinct user_id,
                  date_trunc('week', try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::date as week
           from user_visit_action
           where user_id is not null
             and try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null),
f as (select user_id, min(week) as cohort_week from w group by user_id),
a as (select f.cohort_week, ((w.week - f.cohort_week) // 7)::int as week_offset,
             count(*) as active_users
      from w join f using (user_id) group by 1, 2)
select a.cohort_week, a.week_offset, c.active_users as cohort_users, a.active_users,
       a.active_users / c.active_users as retention
from a join a c on c.cohort_week = a.cohort_week and c.week_offset = 0
"""

def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, actions by kind and active span per user."""
    return ops.user_activity_profile(Tables(spark, tables_dir).actions())


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions, sessions and users per sales area and hour of day."""
    t = Tables(spark, tables_dir)
    return ops.hourly_traffic_profile(t.actions(), user_areas(t.users(), t.cities()))


def search_keyword_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most searched keywords of each day."""
    return ops.search_keyword_ranking(Tables(spark, tables_dir).actions())


def approx_distinct_users_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day and page."""
    return ops.approx_distinct_users_per_page(Tables(spark, tables_dir).actions())


def user_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of users grouped by the week of their first action."""
    return ops.user_retention_by_week(Tables(spark, tables_dir).actions())
