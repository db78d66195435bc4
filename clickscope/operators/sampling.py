"""Repeatable, time-stratified samples of actions and sessions.

Draws depend only on a seed and on row content, never on partitioning:
every pseudo-random choice is an ``xxhash64`` of the seed and a stable key.
No hour's rows are gathered into one task: rows are spread over hash
buckets and only per-bucket counts and at most ``n`` draws are handled per
hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.numbers import floor_div
from clickscope.functions.times import format_action_time, parse_action_time, utc_hour
from clickscope.operators.joins import broadcast_bounded, broadcast_if_small
from clickscope.session import work_root
from clickscope.sources.tables import ACTION_SCHEMA

DEFAULT_SAMPLE_SIZE = 1000
DEFAULT_SEED = 42
# Rows of one hour are numbered within hash buckets of about this many rows.
_TARGET_BUCKET_ROWS = 200_000


def _uniform_long(*parts: Column) -> Column:
    """Non-negative pseudo-random long from the hash of ``parts``."""
    return F.abs(F.xxhash64(*parts) % F.lit(2**62))


def hourly_sample_quota(actions: DataFrame, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Rows per calendar hour, their share, and the hour's sample quota.

    quota = floor(min(n, total) * rows / total) in exact integer arithmetic,
    where total counts rows with a parseable time.
    """
    hours = (
        actions.select(utc_hour(parse_action_time()).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("action_count"))
    )
    total = hours.agg(F.sum("action_count")).scalar()
    return hours.select(
        "hour",
        "action_count",
        (F.col("action_count") / total).alias("share"),
        floor_div(F.least(F.lit(n).cast("long"), total) * F.col("action_count"), total)
        .alias("quota"),
    )


def sample_actions_by_hour(
    actions: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each hour's quota of rows, drawn uniformly with replacement.

    Rows of an hour are put in a stable order: hash bucket, then row hash,
    then content. Draw j of hour h picks position ``hash(seed, h, j) mod
    rows_h`` in that order. Bucket sizes turn the position into (bucket,
    offset), and only the bucket's rows are numbered, so a busy hour is
    split across many tasks. The draws, at most n, are the only rows
    matched back.
    """
    cols = [f.name for f in ACTION_SCHEMA.fields]
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    rows = actions.select(
        *cols, utc_hour(parse_action_time()).alias("hour"), row_hash.alias("_h")
    ).where(F.col("hour").isNotNull())
    quota = hourly_sample_quota(actions, n).where(F.col("quota") > 0)
    buckets_per_hour = F.greatest(
        F.lit(1), F.ceil(F.col("action_count") / F.lit(_TARGET_BUCKET_ROWS))
    ).cast("long")
    hour_info = broadcast_if_small(
        quota.select("hour", "action_count", "quota", buckets_per_hour.alias("_nb")),
        materialize=True,
    )
    rows = rows.join(hour_info.select("hour", "_nb"), "hour", "inner").withColumn(
        "_b", F.pmod(F.col("_h"), F.col("_nb"))
    )
    bucket_sizes = rows.groupBy("hour", "_b").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.partitionBy("hour").orderBy("_b")
    bucket_ranges = bucket_sizes.select(
        "hour",
        "_b",
        (F.sum("_size").over(w) - F.col("_size")).alias("_start"),
    )
    draws = hour_info.select(
        "hour",
        "action_count",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("quota"))).alias("draw"),
    ).select(
        "hour",
        "draw",
        F.pmod(_uniform_long(F.lit(seed), F.col("hour"), F.col("draw")), F.col("action_count"))
        .alias("_pos"),
    )
    # Sorted together, a draw falls into the last bucket that starts at or before
    # it, so no draw is compared with all buckets of its hour.
    none = F.lit(None).cast("long")
    marks = bucket_ranges.select("hour", F.col("_start").alias("_pos"), F.lit(0).cast("long").alias("draw"), "_b", "_start")
    upto = Window.partitionBy("hour").orderBy("_pos", "draw")
    located = (
        draws.select("hour", "_pos", "draw", none.alias("_b"), none.alias("_start"))
        .unionByName(marks)
        .select("hour", "_pos", "draw", *(F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("_b", "_start")))
        .where("draw > 0")
        .select("hour", "_b", (F.col("_pos") - F.col("_start") + 1).alias("_rn"), "draw")
    )
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    needed = located.select("hour", "_b").distinct()
    numbered = rows.join(broadcast_bounded(needed, n), ["hour", "_b"], "left_semi").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("hour", "_b").orderBy(*order))
    )
    picked = numbered.join(broadcast_bounded(located, n), ["hour", "_b", "_rn"], "inner")
    return picked.select("hour", "session_id", "action_time", "search_keyword")


def session_starts(actions: DataFrame) -> DataFrame:
    """(session_id, start, end) over parseable times; sessions without any are absent."""
    ts = parse_action_time()
    spans = actions.groupBy("session_id").agg(F.min(ts).alias("start"), F.max(ts).alias("end"))
    return spans.where(F.col("start").isNotNull())


def session_hour_quotas(starts: DataFrame, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """(hour, sessions, quota): largest-remainder seats for min(n, S) sessions.

    Each hour gets floor(m * c_h / S); the seats left go one each to the
    hours with the largest remainders, ties to the earlier hour. The input
    here is one row per hour, so the global ranking is small.
    """
    per_hour = starts.groupBy(utc_hour("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    total = per_hour.agg(F.sum("sessions")).scalar()
    m = F.least(F.lit(n).cast("long"), total)
    with_base = per_hour.select(
        "hour",
        "sessions",
        floor_div(m * F.col("sessions"), total).alias("base"),
        F.pmod(m * F.col("sessions"), total).alias("remainder"),
    )
    left = m - with_base.agg(F.sum("base")).scalar()
    order = Window.orderBy(F.desc("remainder"), F.asc("hour"))
    return with_base.select(
        "hour",
        "sessions",
        (
            F.col("base")
            + F.when(F.row_number().over(order) <= left, F.lit(1)).otherwise(F.lit(0))
        )
        .cast("long")
        .alias("quota"),
    )


def sample_sessions_by_hour(
    actions: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """min(n, S) distinct sessions, each start hour giving its quota.

    Within an hour the sessions with the smallest seeded hashes are taken,
    a uniform choice. The literal bound n on the rank lets each task keep
    at most n sessions per hour before the shuffle. The starts feed the quotas
    and the choice, so they are stored once.
    """
    work_root(actions.sparkSession)
    spans = session_starts(actions).select("session_id", "start").checkpoint()
    starts = spans.select("session_id", utc_hour("start").alias("hour"))
    quotas = session_hour_quotas(spans, n)
    key = F.xxhash64(F.lit(seed), F.col("session_id"))
    w = Window.partitionBy("hour").orderBy(key, F.col("session_id"))
    ranked = starts.withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= F.lit(n)
    )
    return (
        ranked.join(broadcast_if_small(quotas.select("hour", "quota"), materialize=True), "hour")
        .where(F.col("_rank") <= F.col("quota"))
        .select("hour", "session_id")
    )


def session_random_extract(actions: DataFrame, sampled: DataFrame) -> DataFrame:
    """First and last time and distinct keywords of each sampled session.

    ``sampled`` holds at most n session ids (the sample size); its size is
    checked before it is broadcast into a semi join.
    """
    ids = broadcast_if_small(sampled.select("session_id"), materialize=True)
    rows = actions.join(ids, "session_id", "left_semi").select(
        "session_id", parse_action_time().alias("ts"), "search_keyword"
    )
    return rows.groupBy("session_id").agg(
        format_action_time(F.min("ts")).alias("start_time"),
        format_action_time(F.max("ts")).alias("end_time"),
        F.array_join(F.array_sort(F.collect_set("search_keyword")), ",").alias(
            "search_keywords"
        ),
    )


def session_detail(actions: DataFrame, sampled: DataFrame) -> DataFrame:
    """Every action of the sampled sessions, all columns but ``date``."""
    ids = broadcast_if_small(sampled.select("session_id"), materialize=True)
    return actions.join(ids, "session_id", "left_semi").select(
        *[f.name for f in ACTION_SCHEMA.fields if f.name != "date"]
    )
