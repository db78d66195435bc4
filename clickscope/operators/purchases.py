"""Orders, payments and what led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.ids import id_list
from clickscope.functions.times import parse_action_time
from clickscope.operators.ads import with_click_fields
from clickscope.session import work_root

_DAY_MS = 86_400_000


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """(user_id, product_id, ordered_at, session_id): what a user ordered and has not paid for since.

    A payment settles earlier orders and orders of the same second, in any
    session. ``session_id`` is the lowest of the sessions of the latest order.
    Every (user, product) is one aggregate, combined before the shuffle.
    """
    timed = actions.where("user_id is not null").withColumn("ts", parse_action_time()).where("ts is not null")
    kinds = F.array(
        F.struct(id_list("order_product_ids").alias("ids"), F.lit(True).alias("ordered")),
        F.struct(id_list("pay_product_ids").alias("ids"), F.lit(False).alias("ordered")),
    )
    events = (
        timed.where("order_product_ids is not null or pay_product_ids is not null")
        .select("user_id", "session_id", "ts", F.inline(kinds))
        .select("user_id", "session_id", "ts", "ordered", F.explode("ids").alias("product_id"))
    )
    # The least (negated time, session) is the latest order's lowest session.
    latest = F.struct((-F.unix_seconds("ts")).alias("back"), "session_id")
    return (
        events.groupBy("user_id", "product_id")
        .agg(
            F.max(F.when(F.col("ordered"), F.col("ts"))).alias("ordered_at"),
            F.max(F.when(~F.col("ordered"), F.col("ts"))).alias("paid_at"),
            F.min(F.when(F.col("ordered"), latest))["session_id"].alias("session_id"),
        )
        .where("ordered_at is not null and (paid_at is null or paid_at < ordered_at)")
        .select("user_id", "product_id", "ordered_at", "session_id")
    )


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Pairs of products paid for in one session, with confidence and lift.

    (product_a, product_b, sessions, confidence_ab, confidence_ba, lift), a
    below b. Sessions are reduced to their distinct products first, so a
    session's pairs are bounded by the catalogue, not by its actions; the join
    on the session splits where one session is very large.
    """
    spark = actions.sparkSession
    work_root(spark)
    paid = (
        actions.where("pay_product_ids is not null")
        .select("session_id", F.explode(id_list("pay_product_ids")).alias("product"))
        .distinct()
        .checkpoint()
    )
    sessions = paid.select("session_id").distinct().count()
    sizes = paid.groupBy("product").agg(F.count("*").alias("n"))
    a, b = (paid.withColumnRenamed("product", f"product_{x}") for x in "ab")
    pairs = (
        a.join(b, "session_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("sessions"))
    )
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")), f"product_{x}")
    together = F.col("sessions").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "sessions",
        (together / F.col("n_a")).alias("confidence_ab"),
        (together / F.col("n_b")).alias("confidence_ba"),
        (together * sessions / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def ad_purchase_attribution(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Credit each payment to the last ad that its user clicked before it.

    (ad_id, clicks, payments, buyers, payment_rate); payments without an
    earlier click stand in a row with a null ``ad_id``. Of clicks in the same
    millisecond the lowest ad counts.

    Clicks and payments are ordered one day of a user at a time, and the last
    ad of earlier days is carried over in a table of one row per user and day,
    so no task orders the whole history of a very active user.
    """
    clicks = with_click_fields(log).where("valid").select("user_id", F.col("_ms").alias("ms"), "ad_id")
    payments = (
        actions.where("user_id is not null and (pay_category_ids is not null or pay_product_ids is not null)")
        .select("user_id", F.unix_millis(parse_action_time()).alias("ms"))
        .where("ms is not null")
    )
    moments = (
        clicks.select("user_id", "ms", "ad_id", F.lit(0).alias("payment"))
        .union(payments.select("user_id", "ms", F.lit(None).cast("long"), F.lit(1)))
        .groupBy("user_id", "ms")
        .agg(F.min("ad_id").alias("ad_id"), F.sum("payment").alias("payments"))
        .withColumn("day", F.floor(F.col("ms") / _DAY_MS))
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("ms")
    over_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_of_day = F.max_by("ad_id", F.when(F.col("ad_id").isNotNull(), F.col("ms")))
    carried = (
        moments.groupBy("user_id", "day")
        .agg(last_of_day.alias("last_ad"))
        .select("user_id", "day", F.last("last_ad", ignorenulls=True).over(over_days).alias("carried"))
    )
    credited = (
        moments.withColumn("today", F.last("ad_id", ignorenulls=True).over(in_day))
        .where("payments > 0")
        .join(carried, ["user_id", "day"])
        .groupBy(F.coalesce("today", "carried").alias("ad_id"), "user_id")
        .agg(F.sum("payments").alias("payments"))
        .groupBy("ad_id")
        .agg(F.lit(0).cast("long").alias("clicks"), F.sum("payments").alias("payments"), F.count("*").alias("buyers"))
    )
    clicked = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    none = F.lit(0).cast("long")
    return (
        clicked.select("ad_id", "clicks", none.alias("payments"), none.alias("buyers"))
        .union(credited)
        .groupBy("ad_id")
        .agg(*(F.sum(c).alias(c) for c in ("clicks", "payments", "buyers")))
        .withColumn("payment_rate", F.when(F.col("clicks") > 0, F.col("payments") / F.col("clicks")))
    )
