"""Streaming queries over the stored ad-click log.

Each query runs its Structured Streaming job over the log table as a file
stream with an ``availableNow`` trigger, so it processes everything stored
and stops; the result is the job's output table afterwards. Output and
checkpoints go to a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import ads
from clickscope.plans.ads import (
    CLEAN_CLICKS_SQL,
    STREAM_BLACKLIST_SQL,
    STREAM_CLEAN_CLICKS_SQL,
    VALID_CLICKS_SQL,
)
from clickscope.session import new_run_folder
from clickscope.sinks.tables import ChangeLog
from clickscope.sources.tables import Tables
from clickscope.streaming import counts as sc
from clickscope.streaming.pipeline import (
    AD_BLACKLIST,
    AdTables,
    process_click_batch,
    start_ad_pipeline,
)
from clickscope.streaming.sources import log_file_stream, stored_log_path

_REPLAY = {"availableNow": True}

STREAM_USER_AD_COUNTS_SQL = f"""
select strftime(ts, '%Y-%m-%d') as date, user_id, ad_id, count(*) as click_count
from ({VALID_CLICKS_SQL}) c group by 1, 2, 3
"""

STREAM_GEO_AD_COUNTS_SQL = f"""
select strftime(ts, '%Y%m%d') as date, province, city, ad_id, count(*) as click_count
from ({CLEAN_CLICKS_SQL}) c group by 1, 2, 3, 4
"""

STREAM_PROVINCE_TOP_ADS_SQL = f"""
select date, province, ad_id, click_count from (
  select *, row_number() over (partition by date, province order by click_count desc, ad_id) rk
  from (select date, province, ad_id, sum(click_count)::bigint as click_count
        from ({STREAM_GEO_AD_COUNTS_SQL}) g group by 1, 2, 3) p) where rk <= 3
"""

STREAM_AD_CLICK_TREND_SQL = f"""
select strftime(ts, '%Y%m%d%H') as date, ad_id, strftime(ts, '%M') as minute,
       count(*) as click_count
from ({CLEAN_CLICKS_SQL}) c group by 1, 2, 3
"""

STREAM_SLIDING_AD_CLICKS_SQL = f"""
select date_trunc('minute', ts) - to_minutes(k) as window_start,
       date_trunc('minute', ts) - to_minutes(k) + interval 60 minute as window_end,
       ad_id, count(*) as click_count
from ({CLEAN_CLICKS_SQL}) c, (select unnest(range(0, 60)) as k) ks
group by 1, 2, 3
"""

AD_CLICK_STREAM_JOB_SQL = f"""
select strftime(ts, '%Y%m%d') as date, province, city, ad_id, count(*) as click_count
from ({STREAM_CLEAN_CLICKS_SQL}) c group by 1, 2, 3, 4
"""

STREAM_BLACKLIST_LISTED_SQL = STREAM_BLACKLIST_SQL
STREAM_CLEAN_CLICKS_LIVE_SQL = STREAM_CLEAN_CLICKS_SQL


def _click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.parse_ad_clicks(log_file_stream(spark, stored_log_path(tables_dir)))


def _run_counts(
    spark: SparkSession,
    tables_dir: str,
    spec: sc.CountSpec,
    label: str,
    clean: bool,
    top_n: int | None = None,
) -> tuple[ChangeLog, ChangeLog | None]:
    out = new_run_folder(spark, label)
    clicks = _click_stream(spark, tables_dir)
    if clean:
        clicks = sc.clean_click_stream(clicks, Tables(spark, tables_dir).ad_blacklist())
    partition_by = "date" if "date" in spec.names else None
    sink = ChangeLog(
        spark, f"{out}/counts", list(spec.names), partition_by=partition_by, partition_chars=8
    )
    top_sink = None
    on_batch = None
    if top_n is not None:
        top_sink = ChangeLog(
            spark, f"{out}/top", ["date", "province", "ad_id"], ["date", "province"], "date"
        )
        on_batch = sc.province_top_refresher(sink, top_sink, top_n)
    counts = sc.running_counts(clicks, spec)
    query = sc.start_count_query(counts, sink, f"{out}/_checkpoint", _REPLAY, on_batch)
    query.awaitTermination()
    if sink.last_batch() is None:  # a log without messages starts no micro-batch
        none = spark.createDataFrame([], counts.schema)
        sink.append(none, 0)
        if on_batch is not None:
            on_batch(none, 0)
    return sink, top_sink


def stream_user_ad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clicks per day, user and ad; the blacklist does not filter them."""
    sink, _ = _run_counts(spark, tables_dir, sc.USER_AD, "user-ad-counts", clean=False)
    return sink.current().select("date", "user_id", "ad_id", "click_count")


def stream_geo_ad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clean clicks per day, province, city and ad."""
    sink, _ = _run_counts(spark, tables_dir, sc.GEO_AD, "geo-ad-counts", clean=True)
    return sink.current().select("date", "province", "city", "ad_id", "click_count")


def stream_province_top_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top three ads per province, re-ranked from running totals each batch."""
    _, top = _run_counts(spark, tables_dir, sc.GEO_AD, "province-top-ads", clean=True, top_n=3)
    return top.current().select("date", "province", "ad_id", "click_count")


def stream_ad_click_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clean clicks per event hour, ad and minute."""
    sink, _ = _run_counts(spark, tables_dir, sc.MINUTE_TREND, "ad-click-trend", clean=True)
    return sink.current().select("date", "ad_id", "minute", "click_count")


def stream_sliding_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clicks per ad in one-hour event-time windows sliding by a minute."""
    out = new_run_folder(spark, "sliding-ad-clicks")
    clicks = sc.clean_click_stream(_click_stream(spark, tables_dir), Tables(spark, tables_dir).ad_blacklist())
    counts = sc.running_counts(clicks, sc.MINUTE_AD)
    minutes = ChangeLog(spark, f"{out}/minutes", ["minute", "ad_id"], None, "minute", sc.DAY_CHARS)
    windows = ChangeLog(spark, f"{out}/windows", ["window_start", "ad_id"], None, "window_start", sc.DAY_CHARS)
    refresh = sc.sliding_window_refresher(minutes, windows)
    sc.start_count_query(counts, minutes, f"{out}/_checkpoint", _REPLAY, refresh).awaitTermination()
    if windows.last_batch() is None:  # a log without messages starts no micro-batch
        none = spark.createDataFrame([], counts.schema)
        minutes.append(none, 0)
        refresh(none, 0)
    return windows.current()


def _run_pipeline(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> AdTables:
    tables = AdTables(spark, output_dir or new_run_folder(spark, "ad-stream"))
    stored = Tables(spark, tables_dir)
    ends = stored.ad_log().groupBy("log_partition").agg(F.max("log_offset")).collect()
    log = log_file_stream(spark, stored_log_path(tables_dir))
    query = start_ad_pipeline(
        log, tables, stored.ad_blacklist(), trigger=_REPLAY, log_ends=dict(map(tuple, ends))
    )
    query.awaitTermination()
    if tables.held.last_batch() is None:  # a log without messages starts no micro-batch
        process_click_batch(tables, stored.ad_log(), 0)
    return tables


def ad_click_stream_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ad stream job over the whole log; its final clean city counts."""
    tables = _run_pipeline(spark, tables_dir, output_dir)
    return tables.geo_counts.current().select("date", "province", "city", "ad_id", "click_count")


def stream_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the stream job lists, with the end of the interval that listed them."""
    tables = _run_pipeline(spark, tables_dir)
    return (
        tables.listed_users()
        .where(F.col("listed_at").isNotNull())
        .select("user_id", "listed_at")
    )


def stream_clean_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks the stream job counts after applying the live blacklist."""
    tables = _run_pipeline(spark, tables_dir)
    return tables.clean_clicks.current().select(*ads.CLICK_COLUMNS)


def compact_ad_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ad stream job over the whole log and compact the tables it leaves.

    Returns each table's current rows and clicks, and its stored files before and after.
    """
    tables = _run_pipeline(spark, tables_dir)
    logs = tables.counted()
    before = {name: log.files.count_files() for name, log in logs.items()}
    tables.compact()
    report = []
    for name, log in logs.items():
        if name == AD_BLACKLIST:
            rows, clicks = F.count_distinct("user_id"), F.lit(None).cast("long")
        else:
            rows, clicks = F.count("*"), F.coalesce(F.sum("click_count"), F.lit(0))
        report.append(
            log.current().agg(rows.alias("rows"), clicks.alias("click_count")).select(
                F.lit(name).alias("table_name"),
                "rows",
                "click_count",
                F.lit(before[name]).cast("long").alias("files_before"),
                F.lit(log.files.count_files()).cast("long").alias("files_after"),
            )
        )
    return reduce(DataFrame.union, report)
