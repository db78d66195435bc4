"""Result sinks: task partitions, versions and change logs."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickscope.session import work_root
from clickscope.sinks.tables import (
    MERGE_RUNS,
    ChangeLog,
    VersionedTable,
    append_absent,
    merge_upsert,
    read_task_result,
    refresh_groups,
    replace_groups,
    upsert_into,
    write_task_result,
)


def _folder(spark, label):
    return f"{work_root(spark).rstrip('/')}/test-{label}-{uuid.uuid4().hex[:8]}"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rerun_replaces_only_that_task(spark):
    path = _folder(spark, "task")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_task_result(first, path, 3)
    write_task_result(spark.createDataFrame([(9, "z")], "k int, v string"), path, 7)
    write_task_result(spark.createDataFrame([(1, "c")], "k int, v string"), path, 3)
    got = read_task_result(spark, path)
    assert got.columns[0] == "task_id"
    assert _rows(got, "task_id", "k", "v") == [(3, 1, "c"), (7, 9, "z")]


def test_upsert_replaces_known_keys_and_keeps_others(spark):
    table = VersionedTable(spark, _folder(spark, "versioned"))
    table.write(spark.createDataFrame([("d", 1, 5), ("d", 2, 1)], "date string, user_id int, click_count int"))
    update = spark.createDataFrame([("d", 2, 4), ("e", 1, 1)], "date string, user_id int, click_count int")
    upsert_into(table, update, ["date", "user_id"])
    once = _rows(table.read(), "date", "user_id", "click_count")
    upsert_into(table, update, ["date", "user_id"])
    assert _rows(table.read(), "date", "user_id", "click_count") == once == [
        ("d", 1, 5), ("d", 2, 4), ("e", 1, 1)
    ]
    assert table.latest_version() == 2
    assert _rows(table.read(0), "user_id", "click_count") == [(1, 5), (2, 1)]


def test_group_refresh_leaves_no_stale_leader(spark):
    table = VersionedTable(spark, _folder(spark, "groups"))
    schema = "date string, province string, ad_id int, click_count int"
    table.write(spark.createDataFrame([("d", "P", 1, 9), ("d", "P", 2, 8), ("d", "Q", 1, 1)], schema))
    refresh_groups(table, spark.createDataFrame([("d", "P", 3, 20)], schema), ["date", "province"])
    assert _rows(table.read(), "province", "ad_id") == [("P", 3), ("Q", 1)]


def test_append_absent_never_duplicates_or_removes(spark):
    path = _folder(spark, "blacklist")
    spark.createDataFrame([(1,), (1,), (None,)], "user_id bigint").write.parquet(path)
    offenders = spark.createDataFrame([(1,), (5,), (5,)], "user_id bigint")
    append_absent(spark, path, offenders, ["user_id"])
    append_absent(spark, path, offenders, ["user_id"])
    got = sorted((r.user_id is None, r.user_id or 0) for r in spark.read.parquet(path).collect())
    assert got == [(False, 1), (False, 1), (False, 5), (True, 0)]


def test_change_log_latest_row_and_replay(spark):
    log = ChangeLog(spark, _folder(spark, "log"), ["k"])
    log.append(spark.createDataFrame([(1, 1), (2, 1)], "k int, n int"), 0)
    log.append(spark.createDataFrame([(1, 3)], "k int, n int"), 1)
    log.append(spark.createDataFrame([(1, 3)], "k int, n int"), 1)
    assert _rows(log.current(), "k", "n") == [(1, 3), (2, 1)]
    assert _rows(log.current(before_batch=1), "k", "n") == [(1, 1), (2, 1)]


def test_partitioned_change_log_reads_only_named_parts(spark):
    schema = "date string, k int, n int"
    log = ChangeLog(spark, _folder(spark, "plog"), ["date", "k"], partition_by="date")
    log.append(spark.createDataFrame([("20240101", 1, 1), ("2024-01-02", 1, 2), (None, 2, 1)], schema), 0)
    log.append(spark.createDataFrame([("20240101", 1, 5)], schema), 1)
    assert log.current().columns == ["date", "k", "n"]
    everything = {(r.date, r.k): r.n for r in log.current().collect()}
    assert everything == {("20240101", 1): 5, ("2024-01-02", 1): 2, (None, 2): 1}
    one_day = log.current(parts=["20240101"])
    assert {(r.date, r.k): r.n for r in one_day.collect()} == {("20240101", 1): 5}
    assert {(r.date, r.k) for r in log.current(parts=[None]).collect()} == {(None, 2)}
    assert log.current(parts=[]).count() == 0
    assert log.current(before_batch=1, parts=["20240101"]).first().n == 1
    assert all("_part=20240101" in f for f in one_day.inputFiles())
    assert sorted(log.parts_of(spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], schema))) == ["a", "b"]


def test_reads_stay_level_over_many_batches(spark):
    schema = "date string, k int, n int"
    log = ChangeLog(spark, _folder(spark, "long-log"), ["date", "k"], partition_by="date")
    files, stored = [], []
    for batch in range(40):
        rows = [("d1", batch % 5, batch), ("d2", batch, 1)][: 1 + (batch % 7 == 0)]
        log.append(spark.createDataFrame(rows, schema), batch)
        files.append(len(log.current(parts=["d1"]).inputFiles()))
        stored.append(log.files.count_files())
    assert max(files) <= 3 * (MERGE_RUNS - 1) and max(stored[20:]) <= max(stored[:20]) + MERGE_RUNS
    expected = [("d1", k, 35 + k) for k in range(5)] + [("d2", k, 1) for k in range(0, 40, 7)]
    assert _rows(log.current(), "date", "k", "n") == expected
    log.compact()
    assert log.files.count_files() == 2
    log.compact()
    log.append(spark.createDataFrame([("d1", 0, 99)], schema), 40)
    assert _rows(log.current(), "date", "k", "n") == [("d1", 0, 99), *expected[1:]]


def test_a_failed_merge_leaves_the_log_readable(spark, monkeypatch):
    log = ChangeLog(spark, _folder(spark, "failed-merge"), ["k"])
    for batch in range(MERGE_RUNS - 1):
        log.append(spark.createDataFrame([(batch, 1)], "k int, n int"), batch)
    before = _rows(log.current(), "k", "n")
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(ChangeLog, "_merge", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        log.append(spark.createDataFrame([(0, 2)], "k int, n int"), MERGE_RUNS - 1)
    assert _rows(log.current(), "k", "n") == before
    log.append(spark.createDataFrame([(0, 2)], "k int, n int"), MERGE_RUNS - 1)
    assert _rows(log.current(), "k", "n") == [(0, 2), *before[1:]]


def test_an_update_writes_only_its_days(spark):
    schema = "date string, user_id int, click_count int"
    table = VersionedTable(spark, _folder(spark, "by-day"), partition_by="date")
    table.write(spark.createDataFrame([("d1", 1, 5), ("d2", 1, 7), (None, 1, 1)], schema))
    before = set(table.read().inputFiles())
    upsert_into(table, spark.createDataFrame([("d2", 1, 8), ("d2", 2, 1), ("d3", 1, 1)], schema), ["date", "user_id"])
    new = set(table.read().inputFiles()) - before
    assert new and all("_part=d2" in f or "_part=d3" in f for f in new)
    refresh_groups(table, spark.createDataFrame([("d1", 9, 9)], schema), ["date"])
    got = {(r.date, r.user_id): r.click_count for r in table.read().collect()}
    assert got == {("d1", 9): 9, ("d2", 1): 8, ("d2", 2): 1, ("d3", 1): 1, (None, 1): 1}


def test_pure_merges(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert _rows(merge_upsert(cur, new, ["k"]), "k", "v") == [(1, "a"), (2, "B"), (3, "C")]
    assert _rows(replace_groups(cur, new, ["k"]), "k", "v") == [(1, "a"), (2, "B"), (3, "C")]
    with pytest.raises(Exception):
        merge_upsert(cur, new.withColumn("extra", F.lit(1)).drop("v"), ["k"]).collect()


def test_a_result_can_become_empty(spark):
    path = _folder(spark, "empty-result")
    none = spark.createDataFrame([], "k int, v string")
    write_task_result(none, path, 3)
    assert read_task_result(spark, path).columns == ["task_id", "k", "v"]
    assert read_task_result(spark, path).count() == 0
    write_task_result(spark.createDataFrame([(1, "a")], "k int, v string"), path, 3)
    write_task_result(spark.createDataFrame([(2, "b")], "k int, v string"), path, 4)
    write_task_result(none, path, 3)
    assert _rows(read_task_result(spark, path), "task_id", "k") == [(4, 2)]
