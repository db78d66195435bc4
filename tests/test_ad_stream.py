"""The ad-click stream job over a fixed sequence of micro-batches.

Three batches arrive two seconds apart; the blacklist limit is 2. The job is
stopped after every batch and restarted from its checkpoint, one batch is
replayed as after a failure, and the same clicks in a single micro-batch give
the same result.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from clickscope.session import work_root
from clickscope.streaming import counts as sc
from clickscope.sources.tables import AD_LOG_SCHEMA
from clickscope.streaming.pipeline import AdTables, process_click_batch, seed_blacklist, start_ad_pipeline
from clickscope.streaming.sources import log_file_stream
from clickscope.operators import ads
from clickscope.sinks.tables import ChangeLog
from tests import builders as b

CLICKS = [
    (0, "2024-01-01 10:00:05", "P1", "C1", 1, 7),
    (0, "2024-01-01 10:00:10", "P1", "C1", 1, 7),
    (0, "2024-01-01 10:00:20", "P1", "C2", 2, 7),
    (1, "2024-01-01 10:01:00", "P1", "C1", 1, 7),
    (1, "2024-01-01 10:01:10", "P1", "C2", 2, 7),
    (2, "2024-01-01 10:02:00", "P1", "C1", 1, 8),
    (2, "2024-01-01 10:00:30", "P1", "C2", 3, 8),
    (2, "2024-01-02 00:00:00", "P1", "C2", 2, 7),
]
BASE_ARRIVAL = dt.datetime(2024, 1, 2, 1, 0, 0)
LIMIT = 2


def _epoch_ms(text):
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def log_rows(batches):
    rows = []
    for offset, (batch, ts, province, city, user, ad) in enumerate(CLICKS):
        if batch in batches:
            arrival = BASE_ARRIVAL + dt.timedelta(seconds=2 * batch, milliseconds=offset)
            rows.append((0, offset, arrival, f"{_epoch_ms(ts)} {province} {city} {user} {ad}"))
    return rows


def _folder(spark, label):
    return f"{work_root(spark).rstrip('/')}/test-{label}-{uuid.uuid4().hex[:8]}"


def _empty_blacklist(spark):
    return spark.createDataFrame([], "user_id bigint")


def run_pipeline(spark, source, tables):
    query = start_ad_pipeline(
        log_file_stream(spark, source), tables, _empty_blacklist(spark), LIMIT,
        trigger={"availableNow": True},
    )
    query.awaitTermination()


def check_tables(tables):
    counts = {(r.date, r.user_id, r.ad_id): r.click_count for r in tables.user_counts.current().collect()}
    assert counts == {
        ("2024-01-01", 1, 7): 3,
        ("2024-01-01", 1, 8): 1,
        ("2024-01-01", 2, 7): 2,
        ("2024-01-01", 3, 8): 1,
        ("2024-01-02", 2, 7): 1,
    }
    listed = tables.listed_users().collect()
    assert [(r.user_id, r.listed_at) for r in listed] == [(1, BASE_ARRIVAL + dt.timedelta(seconds=4))]
    clean = tables.clean_clicks.current()
    assert clean.count() == 7
    assert clean.where("user_id = 1 and ad_id = 8").count() == 0
    geo = {(r.date, r.city, r.ad_id): r.click_count for r in tables.geo_counts.current().collect()}
    assert geo == {
        ("20240101", "C1", 7): 3,
        ("20240101", "C2", 7): 2,
        ("20240101", "C2", 8): 1,
        ("20240102", "C2", 7): 1,
    }
    top = {(r.date, r.ad_id): r.click_count for r in tables.province_top3.current().collect()}
    assert top == {("20240101", 7): 5, ("20240101", 8): 1, ("20240102", 7): 1}
    trend = {(r.date, r.ad_id, r.minute): r.click_count for r in tables.trend.current().collect()}
    assert trend == {
        ("2024010110", 7, "00"): 3,
        ("2024010110", 7, "01"): 2,
        ("2024010200", 7, "00"): 1,
        ("2024010110", 8, "00"): 1,
    }


def test_pipeline_restarted_after_every_batch(spark):
    source, tables = _folder(spark, "log"), AdTables(spark, _folder(spark, "out"))
    for batch in range(3):
        b.ad_log(spark, log_rows({batch})).coalesce(1).write.mode("append").parquet(source)
        run_pipeline(spark, source, tables)
    check_tables(tables)


def test_pipeline_single_micro_batch_gives_same_result(spark):
    source, tables = _folder(spark, "log"), AdTables(spark, _folder(spark, "out"))
    b.ad_log(spark, log_rows({0, 1, 2})).coalesce(1).write.parquet(source)
    run_pipeline(spark, source, tables)
    check_tables(tables)


def _uneven(read_first):
    """CLICKS dealt over two log partitions, one of them read ahead of the other."""
    rows = [(o % 2, o // 2, at, value) for _, o, at, value in log_rows({0, 1, 2})]
    return [r for r in rows if r[0] == read_first], [r for r in rows if r[0] != read_first]


@pytest.mark.parametrize("read_first", [0, 1])
def test_partitions_read_unevenly_give_the_same_tables(spark, read_first):
    tables = AdTables(spark, _folder(spark, "uneven"))
    seed_blacklist(tables, _empty_blacklist(spark))
    first, second = _uneven(read_first)
    ends = {0: 3, 1: 3}
    for batch_id, rows in enumerate((first[:3], first[3:], second[:2], second[2:])):
        for _ in range(2):  # every micro-batch is replayed once
            process_click_batch(tables, b.ad_log(spark, rows), batch_id, LIMIT, ends)
        if batch_id == 1:
            assert tables.geo_counts.current().count() == 0
    check_tables(tables)


def test_stream_starts_without_clean_clicks(spark):
    """First only malformed lines, then only clicks of a banned user, then an empty batch."""
    source, tables = _folder(spark, "log"), AdTables(spark, _folder(spark, "out"))
    ms = _epoch_ms("2024-01-01 10:00:00")
    banned = spark.createDataFrame([(9,), (None,)], "user_id bigint")
    early = [(0, i, BASE_ARRIVAL - dt.timedelta(hours=1), v) for i, v in enumerate(("", "x y", f"{ms} P C 9 7"))]
    for rows in (early[:2], early[2:], [], [(0, o + 3, *r) for _, o, *r in log_rows({0, 1, 2})]):
        b.ad_log(spark, rows).coalesce(1).write.mode("append").parquet(source)
        start_ad_pipeline(
            log_file_stream(spark, source), tables, banned, LIMIT, trigger={"availableNow": True}
        ).awaitTermination()
        assert tables.rejects.current().count() == 2
    assert tables.clean_clicks.current().count() == 7
    counts = {(r.user_id, r.ad_id): r.click_count for r in tables.user_counts.current().collect()}
    assert counts[9, 7] == 1 and counts[1, 7] == 3


def test_compacted_tables_go_on(spark):
    tables = AdTables(spark, _folder(spark, "compacted"))
    seed_blacklist(tables, _empty_blacklist(spark))
    for batch in range(3):
        process_click_batch(tables, b.ad_log(spark, log_rows({batch})), batch, LIMIT)
        tables.compact()
        tables.compact()
        process_click_batch(tables, b.ad_log(spark, log_rows({batch})), batch, LIMIT)
    check_tables(tables)
    assert {name: log.files.count_files() for name, log in tables.counted().items()} == {
        "ad_user_click_count": 2, "ad_blacklist": 1, "ad_stat": 2, "ad_province_top3": 2, "ad_click_trend": 2,
    }


def test_replayed_micro_batch_changes_nothing(spark):
    tables = AdTables(spark, _folder(spark, "out"))
    from clickscope.streaming.pipeline import seed_blacklist

    seed_blacklist(tables, _empty_blacklist(spark))
    for batch in range(3):
        process_click_batch(tables, b.ad_log(spark, log_rows({batch})), batch, LIMIT)
    process_click_batch(tables, b.ad_log(spark, log_rows({2})), 2, LIMIT)
    check_tables(tables)


def test_batch_replay_equals_stream(spark):
    log = b.ad_log(spark, log_rows({0, 1, 2}))
    clean = ads.stream_clean_clicks(ads.parse_ad_clicks(log), _empty_blacklist(spark), LIMIT)
    assert clean.count() == 7
    listed = ads.stream_blacklist(ads.parse_ad_clicks(log), LIMIT).collect()
    assert [(r.user_id, r.listed_at) for r in listed] == [(1, BASE_ARRIVAL + dt.timedelta(seconds=4))]


@pytest.mark.parametrize("spec, expected", [
    (sc.USER_AD, {("2024-01-01", 1, 7): 3, ("2024-01-01", 1, 8): 1, ("2024-01-01", 2, 7): 2,
                  ("2024-01-01", 3, 8): 1, ("2024-01-02", 2, 7): 1}),
    (sc.GEO_AD, {("20240101", "P1", "C1", 7): 3, ("20240101", "P1", "C2", 7): 2, ("20240101", "P1", "C1", 8): 1,
                 ("20240101", "P1", "C2", 8): 1, ("20240102", "P1", "C2", 7): 1}),
    (sc.MINUTE_AD, {(dt.datetime(2024, 1, 1, 10, 0), 7): 3, (dt.datetime(2024, 1, 1, 10, 1), 7): 2,
                    (dt.datetime(2024, 1, 1, 10, 2), 8): 1, (dt.datetime(2024, 1, 1, 10, 0), 8): 1,
                    (dt.datetime(2024, 1, 2, 0, 0), 7): 1}),
    (sc.MINUTE_TREND, {("2024010110", 7, "00"): 3, ("2024010110", 7, "01"): 2,
                       ("2024010110", 8, "02"): 1, ("2024010110", 8, "00"): 1,
                       ("2024010200", 7, "00"): 1}),
])
def test_running_counts_survive_restarts(spark, spec, expected):
    source, out = _folder(spark, "log"), _folder(spark, "counts")
    sink = ChangeLog(spark, f"{out}/counts", list(spec.names))
    for batch in range(3):
        b.ad_log(spark, log_rows({batch})).coalesce(1).write.mode("append").parquet(source)
        clicks = ads.parse_ad_clicks(log_file_stream(spark, source))
        query = sc.start_count_query(
            sc.running_counts(clicks, spec), sink, f"{out}/_checkpoint", {"availableNow": True}
        )
        query.awaitTermination()
    got = {tuple(r[n] for n in spec.names): r.click_count for r in sink.current().collect()}
    assert got == expected


def test_sliding_hours_follow_the_stream_and_old_minutes_go(spark):
    """Four days of clicks, a batch per twelve hours, each with one click an hour late and one too late."""
    source, out = _folder(spark, "log"), _folder(spark, "windows")
    minutes = ChangeLog(spark, f"{out}/minutes", ["minute", "ad_id"], None, "minute", sc.DAY_CHARS)
    windows = ChangeLog(spark, f"{out}/windows", ["window_start", "ad_id"], None, "window_start", sc.DAY_CHARS)
    start, counted, kept = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), [], []
    for batch in range(8):
        at = start + dt.timedelta(hours=12 * (batch + 1))
        times = [at - dt.timedelta(minutes=m) for m in (0, 1, 61)]
        late = [at - dt.timedelta(hours=20)] if batch > 3 else []
        counted += times
        rows = [(0, 9 * batch + i, BASE_ARRIVAL, f"{int(t.timestamp() * 1000)} P C 1 7") for i, t in enumerate(times + late)]
        b.ad_log(spark, rows).coalesce(1).write.mode("append").parquet(source)
        counts = sc.running_counts(ads.parse_ad_clicks(log_file_stream(spark, source)), sc.MINUTE_AD, "2 hours")
        refresh = sc.sliding_window_refresher(minutes, windows, keep_minutes=180)
        sc.start_count_query(counts, minutes, f"{out}/_checkpoint", {"availableNow": True}, refresh).awaitTermination()
        kept.append(minutes.current().count())
    assert max(kept) <= 9
    expected = {}
    for t in counted:
        for k in range(60):
            key = t.replace(tzinfo=None) - dt.timedelta(minutes=k)
            expected[key] = expected.get(key, 0) + 1
    assert {r.window_start: r.click_count for r in windows.current().collect()} == expected


@pytest.mark.parametrize("cut", range(1, 6))
def test_a_cut_inside_an_arrival_interval_changes_nothing(spark, cut):
    """User 1 passes the limit with its third click; all five and one more of user 9,
    who is stored as banned, arrive in one interval, the last click in the next."""
    users = [1, 1, 1, 1, 9, 1]
    seconds = [0, 0, 0, 0, 0, 2]
    ms = _epoch_ms("2024-01-01 10:00:00")
    rows = [
        (0, i, BASE_ARRIVAL + dt.timedelta(seconds=s, milliseconds=i), f"{ms} P C {u} 7")
        for i, (u, s) in enumerate(zip(users, seconds, strict=True))
    ]
    tables = AdTables(spark, _folder(spark, f"cut-{cut}"))
    seed_blacklist(tables, spark.createDataFrame([(9,)], "user_id bigint"))
    for batch_id, part in enumerate((rows[:cut], rows[cut:])):
        process_click_batch(tables, spark.createDataFrame(part, AD_LOG_SCHEMA), batch_id, LIMIT)
    assert sorted(r.log_offset for r in tables.clean_clicks.current().collect()) == [0, 1, 2, 3]


def test_listing_from_earlier_counts(spark):
    """Limit 2: user 1 has 1 click before and passes with its second; user 2 was past the
    limit before; user 3 stays at it; user 4 passes within one batch."""
    rows = [(1, 10), (1, 11), (2, 10), (3, 10), (4, 12), (4, 12), (4, 12), (4, 13)]
    day = dt.datetime(2024, 1, 1, 10, 0)
    clicks = spark.createDataFrame(
        [(day, u, 7, batch) for u, batch in rows], "ts timestamp, user_id bigint, ad_id bigint, batch_id bigint"
    )
    prior = spark.createDataFrame(
        [("2024-01-01", 1, 7, 1), ("2024-01-01", 2, 7, 3), ("2024-01-01", 3, 7, 1)],
        "date string, user_id bigint, ad_id bigint, click_count bigint",
    )
    listed = {r.user_id: r.batch_id for r in ads.listing_batches(clicks, 2, prior).collect()}
    assert listed == {1: 11, 4: 12}


@pytest.mark.parametrize("length", ["60 minutes", "5 minutes"])
@pytest.mark.parametrize("changed", [None, "changed"])
def test_sliding_hours_equal_those_of_single_minutes(spark, length, changed):
    """Around midnight, with gaps, shared minutes, no ad and no time."""
    at = [0, 1, 2, 30, 59, 60, 61, 200, 1380, 1381, 1439, 1440, 1441, 1500, 2880, 4320]
    rows = [(60 * m, ad, 1 + (m * ad) % 7, [True, False, None][(m + ad) % 3]) for m in at for ad in (1, 2)]
    rows += [(60, None, 4, True), (None, 1, 9, True), (60 * 30, 1, 2, True)]
    counts = spark.createDataFrame(rows, "s long, ad_id long, click_count long, changed boolean")
    counts = counts.withColumn("minute", F.timestamp_seconds("s")).drop("s")
    of_interest = F.bool_or(F.coalesce("changed", F.lit(False))) if changed else F.lit(True)
    expected = (
        counts.groupBy(F.window("minute", length, "1 minute").alias("w"), "ad_id")
        .agg(F.sum("click_count").alias("click_count"), of_interest.alias("kept"))
        .where("kept")
        .select("w.start", "w.end", "ad_id", "click_count")
    )
    found = ads.sliding_ad_clicks(counts, length, changed)
    assert found.dtypes == [("window_start", "timestamp"), ("window_end", "timestamp"), ("ad_id", "bigint"), ("click_count", "bigint")]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_sliding_hours_are_written_out_after_the_shuffle(spark):
    counts = spark.range(5).select(F.timestamp_seconds(F.col("id") * 60).alias("minute"), F.lit(1).alias("ad_id"), F.lit(1).alias("click_count"))
    plan = ads.sliding_ad_clicks(counts)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Aggregate" not in plan and plan.count("Exchange") == 1
