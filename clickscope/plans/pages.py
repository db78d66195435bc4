"""Page views, conversion and page moves over all page actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import pages as ops
from clickscope.operators.pagerank import page_transition_rank as rank_pages
from clickscope.sources.tables import Tables

PAGE_VIEW_COUNTS_SQL = """
select f.page_id::bigint as page_id, count(a.page_id) as views
from (select unnest(range(1, 10)) as page_id) f
left join user_visit_action a on a.page_id = f.page_id
group by f.page_id
"""

PAGE_CONVERSION_RATE_SQL = f"""
with v as ({PAGE_VIEW_COUNTS_SQL})
select (a.page_id)::int as step, a.page_id as from_page, b.page_id as to_page,
       coalesce(b.views / nullif(a.views, 0), 0.0)::double as rate
from v a join v b on b.page_id = a.page_id + 1
"""

_TRANSITIONS_SQL = """
select session_id, page_id as from_page,
       lead(page_id) over (partition by session_id order by ts, page_id) as to_page
from (select session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as ts
      from user_visit_action) r
where ts is not null and page_id is not null
"""

PAGE_TRANSITION_COUNTS_SQL = f"""
select from_page, to_page, count(*) as moves, count(distinct session_id) as sessions
from ({_TRANSITIONS_SQL}) t where to_page is not null group by 1, 2
"""

SESSION_PAGE_FUNNEL_SQL = f"""
with t as ({_TRANSITIONS_SQL}),
v as (select page_id, count(*) as views from user_visit_action
      where try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null and page_id is not null
      group by page_id),
f as (select unnest(range(1, 9)) as step)
select f.step::int as step, f.step::bigint as from_page, (f.step + 1)::bigint as to_page,
       (select count(*) from t where t.from_page = f.step and t.to_page = f.step + 1) as moves,
       coalesce((select count(*) from t where t.from_page = f.step and t.to_page = f.step + 1)
                / nullif((select views from v where v.page_id = f.step), 0), 0.0)::double as rate
from f
"""


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows on each page of the standard flow 1-9."""
    return ops.page_view_counts(Tables(spark, tables_dir).actions(), ops.DEFAULT_PAGE_FLOW)


def page_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ratio of each adjacent pair of the standard flow 1-9."""
    return ops.page_conversion_rate(Tables(spark, tables_dir).actions(), ops.DEFAULT_PAGE_FLOW)


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between pages inside sessions, with the sessions making them."""
    return ops.page_transition_counts(ops.page_transitions(Tables(spark, tables_dir).actions()))


def session_page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-jump conversion along the standard flow from in-session moves."""
    return ops.session_page_funnel(Tables(spark, tables_dir).actions(), ops.DEFAULT_PAGE_FLOW)


def page_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages over the weighted in-session move graph."""
    return rank_pages(ops.page_transitions(Tables(spark, tables_dir).actions()))


def session_funnel_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions completing each step of the standard flow 1-9 in order."""
    return ops.session_funnel_depth(Tables(spark, tables_dir).actions(), ops.DEFAULT_PAGE_FLOW)
