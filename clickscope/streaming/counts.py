"""Running ad-click counts as stateful streaming aggregations.

Each query is a streaming ``groupBy().count()`` in update mode: Spark keeps
the running counts in its state store, and every micro-batch emits only the
keys whose count changed. ``foreachBatch`` appends those rows to a change
log, so the stored table always holds the latest count per key; a replayed
micro-batch re-emits the same rows. Without a watermark the state keeps
every key, as the counts are cumulative; ``watermark`` bounds it for
long-running use, at the price of ignoring clicks later than that delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickscope.operators import ads
from clickscope.sinks.tables import ChangeLog


def clean_click_stream(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Streaming clicks without users of a stored blacklist (stream-static anti join)."""
    return ads.exclude_blacklisted(clicks, blacklist)


# Leading characters of a time as text that name its day.
DAY_CHARS = 10


@dataclass(frozen=True)
class CountSpec:
    """Grouping keys of a running count and the key names of its table."""

    keys: Callable[[], Sequence[Column]]
    names: tuple[str, ...]


USER_AD = CountSpec(
    lambda: [ads.day_key().alias("date"), F.col("user_id"), F.col("ad_id")],
    ("date", "user_id", "ad_id"),
)
GEO_AD = CountSpec(
    lambda: [ads.date_key().alias("date"), F.col("province"), F.col("city"), F.col("ad_id")],
    ("date", "province", "city", "ad_id"),
)
MINUTE_TREND = CountSpec(
    lambda: [ads.hour_key().alias("date"), F.col("ad_id"), ads.minute_key().alias("minute")],
    ("date", "ad_id", "minute"),
)


# One key per minute and ad; sliding windows are summed up from minutes. Grouping
# by Spark's own time window lets a watermark drop old minutes from the state.
MINUTE_AD = CountSpec(
    lambda: [F.window("ts", "1 minute").alias("minute"), F.col("ad_id")],
    ("minute", "ad_id"),
)


def running_counts(
    clicks: DataFrame, spec: CountSpec, watermark: str | None = None
) -> DataFrame:
    """Streaming counts per key of ``spec`` (changed keys only, in update mode)."""
    if watermark:
        clicks = clicks.withWatermark("ts", watermark)
    counts = clicks.groupBy(*spec.keys()).agg(F.count(F.lit(1)).alias("click_count"))
    # A time window is named by its start.
    windows = {f.name for f in counts.schema if isinstance(f.dataType, StructType)}
    return counts.select(*(F.col(c)["start"].alias(c) if c in windows else c for c in counts.columns))


def start_count_query(
    counts: DataFrame,
    sink: ChangeLog,
    checkpoint: str,
    trigger: dict | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed counts into ``sink``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sink.append(batch, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "2 seconds"}))
    return writer.start()


def province_top_refresher(
    geo_sink: ChangeLog, top_sink: ChangeLog, n: int = 3
) -> Callable[[DataFrame, int], None]:
    """After geo counts are stored, re-rank every touched (date, province).

    The ranking reads the stored cumulative totals of those groups, not the
    micro-batch, and the new top n replace each group as a whole.
    """

    def refresh(changed: DataFrame, batch_id: int) -> None:
        touched = changed.select("date", "province").distinct()
        totals = geo_sink.current(before_batch=batch_id + 1, parts=geo_sink.parts_of(changed)).join(
            touched, ["date", "province"], "left_semi"
        )
        top = ads.province_top_ads(ads.sum_to_province(totals), n)
        top_sink.append(top, batch_id)

    return refresh


def sliding_window_refresher(
    minutes: ChangeLog, windows: ChangeLog, keep_minutes: int | None = None
) -> Callable[[DataFrame, int], None]:
    """After minute counts are stored, renew every sliding hour that holds a changed one.

    ``minutes`` must be kept in parts by day (``DAY_CHARS``). Only the days around
    the changed minutes are read. With ``keep_minutes`` days that ended longer than that
    before the latest minute are let go; it must cover the watermark of the
    stream and one hour more, so that no later click needs them. Clicks that come
    after the watermark are in no window.
    """
    hour = F.expr("interval 1 hour")

    def refresh(changed: DataFrame, batch_id: int) -> None:
        around = F.array(F.col("minute") - hour, F.col("minute"), F.col("minute") + hour)
        days = minutes.parts_of(changed.select(F.explode(around).alias("minute")))
        counts = minutes.current(before_batch=batch_id + 1, parts=days)
        touched = changed.select("minute", "ad_id", F.lit(True).alias("changed"))
        marked = counts.join(touched, ["minute", "ad_id"], "left")
        windows.append(ads.sliding_ad_clicks(marked, changed="changed"), batch_id)
        latest = changed.agg(F.max("minute")).first()[0] if keep_minutes is not None else None
        if latest is not None:
            minutes.keep_from(str(latest - timedelta(minutes=keep_minutes))[:DAY_CHARS], batch_id)

    return refresh
