"""Batch queries over the ad-click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import ads as ops
from clickscope.session import new_run_folder
from clickscope.sources.tables import Tables

VALID_CLICKS_SQL = """
select log_partition, log_offset, arrival_time::timestamp as arrival_time,
       make_timestamp(f[1]::bigint * 1000) as ts, f[2] as province, f[3] as city,
       f[4]::bigint as user_id, f[5]::bigint as ad_id
from (select *, regexp_split_to_array(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+') as f
      from ad_click_log) s
where len(f) >= 5
  and regexp_full_match(f[1], '[+-]?[0-9]+') and try_cast(f[1] as bigint) is not null
  and regexp_full_match(f[4], '[+-]?[0-9]+') and try_cast(f[4] as bigint) is not null
  and regexp_full_match(f[5], '[+-]?[0-9]+') and try_cast(f[5] as bigint) is not null
"""

PARSE_AD_CLICKS_SQL = VALID_CLICKS_SQL

PROVINCE_AD_CLICKS_SQL = f"""
select strftime(ts, '%Y%m%d') as date, province, ad_id, count(*) as click_count
from ({VALID_CLICKS_SQL}) c group by 1, 2, 3
"""

PROVINCE_TOP_ADS_SQL = f"""
select date, province, ad_id, click_count from (
  select *, row_number() over (partition by date, province order by click_count desc, ad_id) rk
  from ({PROVINCE_AD_CLICKS_SQL}) p) where rk <= 3
"""

CLEAN_CLICKS_SQL = f"""
select * from ({VALID_CLICKS_SQL}) c
where user_id not in (select user_id from ad_blacklist where user_id is not null)
"""

EXCLUDE_BLACKLISTED_CLICKS_SQL = CLEAN_CLICKS_SQL

AD_CLICK_TREND_LAST_HOUR_SQL = f"""
with m as (select date_trunc('minute', ts) as minute, ad_id, count(*) as click_count
           from ({CLEAN_CLICKS_SQL}) c group by 1, 2)
select * from m where minute >= (select max(minute) from m) - interval 59 minute
"""

APPROX_DISTINCT_AD_USERS_EXACT_SQL = f"""
select ts::date as day, ad_id, count(distinct user_id) as users, count(*) as clicks
from ({VALID_CLICKS_SQL}) c group by 1, 2
"""

AD_CLICK_FRAUD_REPORT_SQL = f"""
with a as (select ts::date as day, user_id, ad_id, count(*) as n from ({VALID_CLICKS_SQL}) c group by 1, 2, 3),
d as (select day, user_id, sum(n)::bigint as clicks, max(n) as t,
             arg_min(ad_id, (-n, ad_id)) as top_ad_id from a group by 1, 2),
u as (select x.day, x.user_id, count(*) as days, sum(y.clicks) as c, sum(y.t) as t
      from d x join d y on (x.user_id = y.user_id and x.day <> y.day)
        or not exists (select 1 from d z where z.user_id = x.user_id and z.day <> x.day)
      group by 1, 2)
select d.day, d.user_id, d.clicks, d.clicks / 1440 as clicks_per_minute,
       u.c / u.days / 1440 as usual_clicks_per_minute, d.top_ad_id,
       d.t / d.clicks as top_share, u.t / u.c as usual_top_share
from d join u on d.day = u.day and d.user_id = u.user_id
where d.clicks * u.days > 3 * u.c or (d.t * u.c > 3 * u.t * d.clicks and d.t * u.days > u.t)
"""

_BATCHED_SQL = f"""
select *, strftime(ts, '%Y-%m-%d') as day,
       floor(epoch_us(arrival_time) / 2000000)::bigint as batch_id
from ({VALID_CLICKS_SQL}) c
"""

_LISTED_SQL = f"""
with b as ({_BATCHED_SQL}),
r as (select user_id, batch_id,
        row_number() over (partition by day, user_id, ad_id order by batch_id) as rn from b)
select user_id, min(batch_id) as listed_batch from r where rn = 101 group by user_id
"""

STREAM_BLACKLIST_SQL = f"""
select user_id, make_timestamp((listed_batch + 1) * 2000000) as listed_at from ({_LISTED_SQL}) l
"""

_FLAGGED_SQL = f"""
with b as ({_BATCHED_SQL}), l as ({_LISTED_SQL})
select b.*, (b.user_id in (select user_id from ad_blacklist where user_id is not null)
             or coalesce(l.listed_batch < b.batch_id, false)) as removed
from b left join l on b.user_id = l.user_id
"""

STREAM_CLEAN_CLICKS_SQL = f"""
select log_partition, log_offset, arrival_time, ts, province, city, user_id, ad_id
from ({_FLAGGED_SQL}) f where not removed
"""

BLACKLIST_IMPACT_SQL = f"""
select day as date, ad_id, count(*) as total_clicks,
       count(*) filter (where removed) as removed_clicks,
       count(*) filter (where removed) / count(*) as removed_ratio
from ({_FLAGGED_SQL}) f group by 1, 2
"""


def _clicks(t: Tables) -> DataFrame:
    return ops.parse_ad_clicks(t.ad_log())


def parse_ad_clicks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed clicks of the valid log messages; the others are written to
    ``ad_click_rejects`` with their partition, offset and text."""
    out = output_dir or new_run_folder(spark, "parse-ad-clicks")
    rejected_ad_messages(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/ad_click_rejects")
    return _clicks(Tables(spark, tables_dir))


def rejected_ad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages that cannot be typed."""
    return ops.rejected_ad_messages(Tables(spark, tables_dir).ad_log())


def province_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks per province and ad, no blacklist."""
    return ops.province_ad_clicks(_clicks(Tables(spark, tables_dir)))


def province_top_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked ads per province and day."""
    return ops.province_top_ads(ops.province_ad_clicks(_clicks(Tables(spark, tables_dir))))


def exclude_blacklisted_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks of users not on the stored blacklist."""
    t = Tables(spark, tables_dir)
    return ops.exclude_blacklisted(_clicks(t), t.ad_blacklist())


def ad_click_trend_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clicks per ad and minute over the log's last hour of event time."""
    t = Tables(spark, tables_dir)
    return ops.ad_click_trend_last_hour(ops.exclude_blacklisted(_clicks(t), t.ad_blacklist()))


def approx_distinct_ad_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clicking users and exact clicks per day and ad."""
    return ops.approx_distinct_ad_users(_clicks(Tables(spark, tables_dir)))


def live_blacklist_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the live blacklist lists, with the end of the listing batch."""
    return ops.stream_blacklist(_clicks(Tables(spark, tables_dir)))


def live_clean_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks kept when the blacklist grows batch by batch."""
    t = Tables(spark, tables_dir)
    return ops.stream_clean_clicks(_clicks(t), t.ad_blacklist())


def blacklist_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks per day and ad, and those the live blacklist removed."""
    t = Tables(spark, tables_dir)
    return ops.blacklist_impact(_clicks(t), t.ad_blacklist())


def ad_click_fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a user's ad clicks are far from usual, without a fixed limit."""
    return ops.click_fraud_report(ops.parse_ad_clicks(Tables(spark, tables_dir).ad_log()))
