"""Session statistics: per-session summary, depth and duration profiles.

A session is every row sharing a ``session_id``; it is never inferred from
time gaps. All aggregates are grouped plans with map-side partial
aggregation, so a very long session or a busy user collapses before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.times import parse_action_time, whole_seconds_between

# Duration buckets of a session: label, lowest and highest second (inclusive).
DURATION_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 59),
    ("1m_3m", 60, 179),
    ("3m_10m", 180, 599),
    ("10m_30m", 600, 1799),
    ("30m", 1800, None),
)

# Step (depth) buckets of a session: label, lowest and highest row count.
STEP_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
)


def _in_bucket(value: Column, low: int, high: int | None) -> Column:
    return value >= F.lit(low) if high is None else value.between(F.lit(low), F.lit(high))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: step_len, start_time, end_time, duration_s.

    ``step_len`` counts every row, with or without a parseable time; the
    times and the duration come from parseable times only and are null when
    the session has none.
    """
    ts = parse_action_time()
    return (
        actions.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("step_len"),
            F.min(ts).alias("start_time"),
            F.max(ts).alias("end_time"),
        )
        .withColumn("duration_s", whole_seconds_between("start_time", "end_time"))
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Summaries of parts of sessions, such as their rows of one load day, as whole sessions."""
    return (
        parts.groupBy("session_id")
        .agg(
            F.sum("step_len").alias("step_len"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
        )
        .withColumn("duration_s", whole_seconds_between("start_time", "end_time"))
    )


def growth_by_day(parts: DataFrame) -> DataFrame:
    """How the sessions grow from one load day to the next.

    ``parts`` has a session's summary per load day (``load_date``). Per day: its
    actions, sessions that are new or go on, and number, mean depth and mean duration
    (null while no session has a time) of all sessions up to then. Each session is
    compared with itself a day earlier, so no day is counted anew from all before it.
    """
    upto = Window.partitionBy("session_id").orderBy("load_date")
    length = whole_seconds_between(F.min("start_time").over(upto), F.max("end_time").over(upto))
    before = F.lag("length").over(upto)
    zero = F.lit(0).cast("long")
    days = (
        parts.withColumn("length", length)
        .select(
            "load_date",
            "step_len",
            (F.row_number().over(upto) == 1).alias("new"),
            (F.coalesce("length", zero) - F.coalesce(before, zero)).alias("longer"),
            (F.col("length").isNotNull() & before.isNull()).alias("timed"),
        )
        .groupBy(F.col("load_date").alias("date"))
        .agg(
            F.sum("step_len").alias("actions"),
            F.count_if("new").alias("new_sessions"),
            F.count_if(~F.col("new")).alias("changed_sessions"),
            F.sum("longer").alias("longer"),
            F.count_if("timed").alias("timed"),
        )
    )
    so_far = lambda c: F.sum(c).over(Window.orderBy("date"))  # a row per load day
    return days.select(
        "date",
        "actions",
        "new_sessions",
        "changed_sessions",
        so_far("new_sessions").alias("session_count"),
        (so_far("actions") / so_far("new_sessions")).alias("mean_steps"),
        F.try_divide(so_far("longer"), so_far("timed")).alias("mean_duration_s"),
    )


def _bucket_counts(summary: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("session_count")]
    for label, low, high in DURATION_BUCKETS:
        aggs.append(F.count_if(_in_bucket(F.col("duration_s"), low, high)).alias(label))
    for label, low, high in STEP_BUCKETS:
        aggs.append(F.count_if(_in_bucket(F.col("step_len"), low, high)).alias(label))
    return summary.agg(*aggs)


def session_aggr_stat(summary: DataFrame) -> DataFrame:
    """One row: session_count and each bucket's share of all sessions.

    Sessions of zero seconds, or without time, are in no duration bucket but
    count in the denominator. With no sessions the ratios are null.
    """
    counts = _bucket_counts(summary)
    labels = [b[0] for b in DURATION_BUCKETS] + [b[0] for b in STEP_BUCKETS]
    return counts.select(
        "session_count",
        *[
            F.try_divide(F.col(f"`{label}`").cast("double"), F.col("session_count")).alias(label)
            for label in labels
        ],
    )


def _distribution(summary: DataFrame, buckets) -> DataFrame:
    counts = _bucket_counts(summary)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("bucket"), F.col(f"`{label}`").alias("sessions"))
                for label, _, _ in buckets
            ]
        )
    ).alias("b")
    return counts.select("session_count", rows).select(
        F.col("b.bucket").alias("bucket"),
        F.col("b.sessions").alias("sessions"),
        F.try_divide(F.col("b.sessions").cast("double"), F.col("session_count")).alias("ratio"),
    )


def session_duration_distribution(summary: DataFrame) -> DataFrame:
    """Sessions and share of all sessions in each of the nine duration buckets."""
    return _distribution(summary, DURATION_BUCKETS)


def session_step_distribution(summary: DataFrame) -> DataFrame:
    """Sessions and share of all sessions in each of the six step buckets."""
    return _distribution(summary, STEP_BUCKETS)


def daily_session_report(actions: DataFrame) -> DataFrame:
    """Per UTC day of a session's first action: sessions, actions, averages.

    Only rows with a parseable time take part.
    """
    timed = actions.select("session_id", parse_action_time().alias("ts")).where(
        F.col("ts").isNotNull()
    )
    per_session = timed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
    )
    return (
        per_session.groupBy(F.to_date("start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("steps").alias("actions"),
            F.avg(whole_seconds_between("start", "end").cast("double")).alias("avg_duration_s"),
        )
        .select(
            "day",
            "sessions",
            "actions",
            (F.col("actions") / F.col("sessions")).alias("avg_steps"),
            "avg_duration_s",
        )
    )


def approx_session_duration_quantiles(
    summary: DataFrame,
    percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate duration quantiles of sessions with time.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    whole set of durations is never sorted in one place; its rank error is
    at most ``1 / accuracy`` of the count.
    """
    q = summary.where(F.col("duration_s").isNotNull()).agg(
        F.percentile_approx("duration_s", list(percentiles), accuracy).alias("q")
    )
    return q.select(
        F.posexplode(F.array(*[F.lit(p) for p in percentiles])).alias("i", "p"), "q"
    ).select(
        F.col("p").cast("double").alias("p"),
        F.col("q")[F.col("i")].cast("long").alias("duration_s"),
    )
