"""Category rankings over all page actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import categories as ops
from clickscope.operators.areas import user_areas
from clickscope.session import new_run_folder
from clickscope.sinks.tables import replaced_task_result
from clickscope.sources.tables import Tables

_CATEGORY_EVENTS_SQL = """
select click_category_id as category_id, 'click' as kind, user_id, session_id
from user_visit_action where click_category_id is not null
union all
select distinct_ids.category_id, 'order', user_id, session_id from (
  select user_id, session_id,
         unnest(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','),
                lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as category_id, rid
  from (select *, row_number() over () as rid from user_visit_action
        where order_category_ids is not null)) distinct_ids
union all
select distinct_ids.category_id, 'pay', user_id, session_id from (
  select user_id, session_id,
         unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
                lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as category_id, rid
  from (select *, row_number() over () as rid from user_visit_action
        where pay_category_ids is not null)) distinct_ids
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
select category_id,
       count(*) filter (where kind = 'click') as click_count,
       count(*) filter (where kind = 'order') as order_count,
       count(*) filter (where kind = 'pay') as pay_count
from ({_CATEGORY_EVENTS_SQL}) e
group by category_id
having count(*) filter (where kind = 'click') > 0
"""

TOP_CATEGORIES_SQL = f"""
select (row_number() over (order by click_count desc, order_count desc, pay_count desc,
        category_id))::int as rank, *
from ({CATEGORY_ACTION_COUNTS_SQL}) c
order by click_count desc, order_count desc, pay_count desc, category_id
limit 10
"""

CATEGORY_CONVERSION_RATES_SQL = f"""
select *, order_count / click_count as order_rate, pay_count / click_count as pay_rate
from ({CATEGORY_ACTION_COUNTS_SQL}) c
"""

CATEGORY_SESSION_CLICKS_SQL = f"""
select click_category_id as category_id, session_id, count(*) as click_count
from user_visit_action
where click_category_id in (select category_id from ({TOP_CATEGORIES_SQL}) t)
group by 1, 2
"""

TOP_CATEGORY_SESSIONS_SQL = f"""
select * from (
  select *, (row_number() over (partition by category_id
             order by click_count desc, session_id))::int as rank
  from ({CATEGORY_SESSION_CLICKS_SQL}) c) where rank <= 10
"""

AREA_TOP_CATEGORIES_SQL = f"""
with e as ({_CATEGORY_EVENTS_SQL}),
a as (select e.*, ci.area from e join user_info u on e.user_id = u.user_id
      join city_info ci on u.city = ci.city_name),
c as (select area, category_id,
        count(*) filter (where kind = 'click') as click_count,
        count(*) filter (where kind = 'order') as order_count,
        count(*) filter (where kind = 'pay') as pay_count
      from a group by area, category_id
      having count(*) filter (where kind = 'click') > 0)
select * from (
  select *, (row_number() over (partition by area order by click_count desc,
             order_count desc, pay_count desc, category_id))::int as rank from c)
where rank <= 10
"""


def category_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, orders and payments per category clicked at least once."""
    return ops.category_action_counts(Tables(spark, tables_dir).actions())


def top_categories(
    spark: SparkSession, tables_dir: str, task_id: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Write the ten categories ranked highest by clicks, orders, payments."""
    top = ops.top_categories(ops.category_action_counts(Tables(spark, tables_dir).actions()))
    out = output_dir or new_run_folder(spark, "top-categories")
    return replaced_task_result(top, f"{out}/top10_category", task_id)


def category_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and payment rates per clicked category."""
    return ops.category_conversion_rates(
        ops.category_action_counts(Tables(spark, tables_dir).actions())
    )


def category_session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per session on each of the ten top categories."""
    actions = Tables(spark, tables_dir).actions()
    top = ops.top_categories(ops.category_action_counts(actions))
    return ops.category_session_clicks(actions, top)


def top_category_sessions(
    spark: SparkSession, tables_dir: str, task_id: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Write the ten sessions clicking most on each top category."""
    actions = Tables(spark, tables_dir).actions()
    top = ops.top_categories(ops.category_action_counts(actions))
    leaders = ops.top_category_sessions(ops.category_session_clicks(actions, top))
    out = output_dir or new_run_folder(spark, "top-category-sessions")
    return replaced_task_result(leaders, f"{out}/top10_category_session", task_id)


def area_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten top categories of each sales area."""
    t = Tables(spark, tables_dir)
    return ops.area_top_categories(t.actions(), user_areas(t.users(), t.cities()))
