"""Jobs started by name."""

import uuid

import pytest

from clickscope.__main__ import main
from clickscope.session import work_root
from clickscope.sinks.tables import read_task_result


def test_a_task_job_writes_its_result(spark, data_root):
    out = f"{work_root(spark).rstrip('/')}/test-main-{uuid.uuid4().hex[:8]}"
    main(["hot-products", f"{data_root}/sf0.001", out, "--task-id", "3"])
    assert {r.task_id for r in read_task_result(spark, f"{out}/hot_goods_info").collect()} <= {3}


@pytest.mark.parametrize("args", [["hot-products", "a", "b"], ["ad-stream", "a", "b"], ["other", "a", "b"]])
def test_missing_or_unknown_arguments_stop(args):
    with pytest.raises(SystemExit):
        main(args)
