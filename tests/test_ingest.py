"""Loading raw actions day by day into the typed table."""

import uuid

from clickscope.plans import tasks
from clickscope.session import work_root
from clickscope.sinks.actions import ActionTable
from tests import builders as b


def _write(spark, folder, rows):
    b.actions(spark, rows).write.parquet(f"{folder}/user_visit_action.parquet")
    return folder


def test_reloading_one_day_keeps_all_others(spark):
    root = f"{work_root(spark).rstrip('/')}/test-ingest-{uuid.uuid4().hex[:8]}"
    rows = [
        {"session_id": "a", "date": "2024-03-13", "action_time": "2024-03-13 10:00:00"},
        {"session_id": "b", "date": "2024-03-14", "action_time": "2024-03-13 23:59:00"},  # late
        {"session_id": "c", "date": "2024-03-14", "action_time": "2024-03-14 10:00:00"},
        {"session_id": "d", "date": "2024-03-14", "action_time": "no time"},
        {"session_id": "e", "date": "2024-03-13", "action_time": None},
    ]
    everything = _write(spark, f"{root}/all", rows)
    one_day = _write(spark, f"{root}/day", [r for r in rows if r["date"] == "2024-03-14"])

    def state(source):
        loaded = tasks.ingest_user_visit_action(spark, source, f"{root}/out")
        rejects = ActionTable(spark, f"{root}/out").rejects.read()
        return sorted((str(r.date), r.session_id, r.late) for r in loaded.collect()), sorted(
            r.session_id for r in rejects.collect()
        )

    first = state(everything)
    assert first == (
        [("2024-03-13", "a", False), ("2024-03-13", "b", True), ("2024-03-14", "c", False)],
        ["d", "e"],
    )
    assert state(one_day) == first
    # Without its late and its rejected row, the day leaves neither behind.
    on_time = _write(spark, f"{root}/on-time", [rows[2]])
    assert state(on_time) == ([first[0][0], first[0][2]], ["e"])


def test_a_time_range_reads_only_load_days_that_can_hold_it(spark):
    table = ActionTable(spark, f"{work_root(spark).rstrip('/')}/test-range-{uuid.uuid4().hex[:8]}")
    rows = [
        {"session_id": f"s{day}{hour}", "date": f"2024-03-{day}", "action_time": f"2024-03-{day} {hour}:00:00"}
        for day in (10, 11, 12, 13)
        for hour in (10, 20)
    ]
    rows.append({"session_id": "late", "date": "2024-03-13", "action_time": "2024-03-11 15:00:00"})
    table.load(b.actions(spark, rows))
    found = table.read("2024-3-11 12:00:00", "2024-03-11 23:00:00")
    assert sorted(r.session_id for r in found.collect()) == ["late", "s1120"]
    days = {f.split("_part=")[1].split("/")[0] for f in found.inputFiles()}
    assert days == {"2024-03-11", "2024-03-12", "2024-03-13"} - {"2024-03-12"}
    assert table.read(end="2024-03-10 11:00:00").count() == 1
    assert table.read("2025-01-01 00:00:00").count() == 0
    assert table.read().count() == 9
