"""Jobs started by name, each with what became of it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import streams, tasks
from clickscope.session import new_run_folder
from clickscope.sinks.tables import read_task_result
from clickscope.sources.tasks import TaskParameterError
from clickscope.streaming.pipeline import AD_STAT, AdTables

#: Jobs that run a saved task, with their main result table.
TASK_JOBS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "session_analysis_job": (tasks.session_analysis_job, tasks.SESSION_AGGR_STAT),
    "page_conversion_job": (tasks.page_conversion_job, tasks.PAGE_SPLIT_CONVERT_RATE),
    "hot_products_job": (tasks.hot_products_job, tasks.HOT_GOODS_INFO),
}
AD_STREAM_JOB = "ad_click_stream_job"

#: Submissions of the report: every job once, and three that cannot run as given.
SUBMISSIONS: tuple[tuple[str, int | None], ...] = (
    ("session_analysis_job", 1),
    ("page_conversion_job", 2),
    ("hot_products_job", 3),
    (AD_STREAM_JOB, None),
    ("page_conversion_job", 8),
    ("hot_products_job", None),
    ("session_analysis_job", -1),
)


class SubmissionError(ValueError):
    """A job that does not exist or lacks its task."""


def run_job(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str, task_id: int | None = None
) -> tuple[str, int]:
    """Run a job and return its main result table and the rows that it left there.

    Raises ``SubmissionError`` or ``TaskParameterError`` if the job cannot start.
    """
    if name == AD_STREAM_JOB:
        streams.ad_click_stream_job(spark, tables_dir, output_dir)
        return AD_STAT, AdTables(spark, output_dir).geo_counts.current().count()
    if name not in TASK_JOBS:
        raise SubmissionError(f"no job is called {name}")
    if task_id is None:
        raise SubmissionError(f"{name} needs a task")
    job, table = TASK_JOBS[name]
    job(spark, tables_dir, task_id=task_id, output_dir=output_dir)
    return table, read_task_result(spark, f"{output_dir}/{table}", task_id).count()


def submit_jobs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    submissions: Sequence[tuple[str, int | None]] = SUBMISSIONS,
) -> DataFrame:
    """Run the submissions (job, task) in turn and report each one's success and result size.

    One that cannot start does not stop the others.
    """
    out = output_dir or new_run_folder(spark, "jobs")
    report = []
    for number, (name, task_id) in enumerate(submissions, 1):
        try:
            table, rows = run_job(spark, name, tables_dir, out, task_id)
            report.append((number, name, task_id, True, table, rows))
        except (SubmissionError, TaskParameterError):
            report.append((number, name, task_id, False, None, None))
    return spark.createDataFrame(
        report,
        "submission int, job string, task_id bigint, succeeded boolean, result_table string, result_rows bigint",
    )
