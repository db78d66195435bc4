"""Running every saved task: outcomes per task and results that reruns replace."""

import os
import uuid
from clickscope.plans import tasks
from clickscope.session import work_root
from clickscope.sinks.tables import read_task_result
from clickscope.sources.tables import Tables
from tests import builders as b


def _result_rows(spark, out: str) -> dict[str, list]:
    tables = sorted(d for d in os.listdir(out) if not d.startswith((".", "_")))
    return {
        name: sorted(
            (tuple(str(v) for v in r) for r in read_task_result(spark, f"{out}/{name}").collect())
        )
        for name in tables
    }


def test_outcomes_follow_validation_and_reruns_replace(spark, data_root):
    tables_dir = f"{data_root}/odd"
    out = f"{work_root(spark).rstrip('/')}/test-saved-{uuid.uuid4().hex[:8]}"
    checked = {
        r.task_id: (r.task_type, r.valid)
        for r in tasks.task_params(spark, tables_dir).collect()
    }
    first = tasks.run_saved_tasks(spark, tables_dir, output_dir=out).collect()
    assert sorted(r.task_id for r in first) == sorted(checked)
    for r in first:
        task_type, valid = checked[r.task_id]
        known = task_type in tasks.TASK_TYPES
        assert r.status == ("done" if known and valid else "rejected")
        assert (r.error is None) == (r.status == "done")
    done = {r.task_id for r in first if r.status == "done"}
    results = _result_rows(spark, out)
    assert results, "valid tasks write result tables"
    for rows in results.values():
        assert {int(row[0]) for row in rows} <= done

    again = tasks.run_saved_tasks(spark, tables_dir, output_dir=out, parallel_tasks=3).collect()
    assert sorted(again) == sorted(first)
    assert _result_rows(spark, out) == results


def test_session_tasks_read_the_actions_once(spark, tmp_path, monkeypatch):
    b.users(spark, [{"user_id": i, "age": 20 + i} for i in range(6)]).write.parquet(f"{tmp_path}/user_info.parquet")
    rows = [{"user_id": i % 6, "session_id": str(i), "action_time": f"2024-03-01 10:00:{i:02}"} for i in range(12)]
    b.actions(spark, rows).write.parquet(f"{tmp_path}/user_visit_action.parquet")
    saved = [(1, "session", "{}"), (2, "session", '{"ages": [20, 22]}'), (3, "session", '{"ages": [90, 99]}')]
    b.tasks(spark, saved).write.parquet(f"{tmp_path}/task.parquet")
    reads = []
    actions = Tables.actions
    monkeypatch.setattr(Tables, "actions", lambda self: reads.append(1) or actions(self))
    out = str(tmp_path / "out")
    report = tasks.run_saved_tasks(spark, str(tmp_path), output_dir=out).collect()
    assert [(r.task_id, r.status) for r in report] == [(1, "done"), (2, "done"), (3, "done")]
    stats = read_task_result(spark, f"{out}/{tasks.SESSION_AGGR_STAT}").collect()
    assert {r.task_id: r.session_count for r in stats} == {1: 12, 2: 6, 3: 0}
    assert len(reads) == 1
