"""Orders, payments and what led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import purchases as ops
from clickscope.plans.ads import VALID_CLICKS_SQL
from clickscope.sources.tables import Tables

UNPAID_ORDERS_SQL = """
with a as (select *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as ts
           from user_visit_action where user_id is not null),
o as (select user_id, session_id, ts, try_cast(trim(unnest(string_split(order_product_ids, ','))) as bigint) as product_id
      from a where ts is not null),
p as (select user_id, ts, try_cast(trim(unnest(string_split(pay_product_ids, ','))) as bigint) as product_id
      from a where ts is not null),
last as (select user_id, product_id, max(ts) as ordered_at from o where product_id is not null group by 1, 2)
select l.user_id, l.product_id, l.ordered_at,
       (select min(session_id) from o
        where o.user_id = l.user_id and o.product_id = l.product_id and o.ts = l.ordered_at) as session_id
from last l
where not exists (select 1 from p where p.user_id = l.user_id and p.product_id = l.product_id and p.ts >= l.ordered_at)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
with s as (select distinct session_id, try_cast(trim(x) as bigint) as product
           from (select session_id, unnest(string_split(pay_product_ids, ',')) as x from user_visit_action) u
           where try_cast(trim(x) as bigint) is not null),
n as (select product, count(*) as n from s group by 1)
select a.product as product_a, b.product as product_b, count(*) as sessions,
       count(*) / any_value(na.n) as confidence_ab, count(*) / any_value(nb.n) as confidence_ba,
       count(*) * (select count(distinct session_id) from s) / (any_value(na.n) * any_value(nb.n)) as lift
from s a join s b on a.session_id = b.session_id and a.product < b.product
join n na on na.product = a.product join n nb on nb.product = b.product
group by 1, 2
"""

AD_PURCHASE_ATTRIBUTION_SQL = f"""
with c as (select user_id, ts, ad_id from ({VALID_CLICKS_SQL}) v),
last as (select user_id, ts, min(ad_id) as ad_id from c group by 1, 2),
p as (select user_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as ts from user_visit_action
      where user_id is not null and (pay_category_ids is not null or pay_product_ids is not null)),
credited as (select l.ad_id, count(*) as payments, count(distinct p.user_id) as buyers
             from (select * from p where ts is not null) p
             asof left join last l on p.user_id = l.user_id and p.ts >= l.ts group by 1),
clicked as (select ad_id, count(*) as clicks from c group by 1)
select coalesce(k.ad_id, r.ad_id) as ad_id, coalesce(k.clicks, 0) as clicks,
       coalesce(r.payments, 0) as payments, coalesce(r.buyers, 0) as buyers,
       coalesce(r.payments, 0) / k.clicks as payment_rate
from clicked k full join credited r on k.ad_id = r.ad_id
"""


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that users ordered and have not paid for since, for reminders."""
    return ops.unpaid_orders(Tables(spark, tables_dir).actions())


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products paid for in the same session, and how much more often than chance."""
    return ops.products_bought_together(Tables(spark, tables_dir).actions())


def ad_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments credited to the last ad clicked before them."""
    t = Tables(spark, tables_dir)
    return ops.ad_purchase_attribution(t.ad_log(), t.actions())
