"""Run one job from the command line or ``spark-submit``.

``python -m clickscope hot-products /data/clickstream /results --task-id 3``
"""

from __future__ import annotations

import argparse

from clickscope.plans import jobs, tasks
from clickscope.session import apply_job_settings, build_session
from clickscope.sources.tables import Tables
from clickscope.streaming.pipeline import AdTables, start_ad_pipeline
from clickscope.streaming.sources import log_file_stream

TASK_JOBS = {name.removesuffix("_job").replace("_", "-"): job for name, (job, _) in jobs.TASK_JOBS.items()}
OTHER_JOBS = {
    "saved-tasks": tasks.run_saved_tasks,
    "ingest": tasks.ingest_user_visit_action,
}


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickscope", description="Run one clickstream job.")
    parser.add_argument("job", choices=[*TASK_JOBS, *OTHER_JOBS, "ad-stream"])
    parser.add_argument("tables_dir", help="folder with the clickstream tables")
    parser.add_argument("output_dir", help="folder for the job's result tables")
    parser.add_argument("--task-id", type=int, help="saved task to run")
    parser.add_argument("--log", help="folder that ad-click log files arrive in (ad-stream)")
    given = parser.parse_args(args)
    if given.job in TASK_JOBS and given.task_id is None:
        parser.error(f"{given.job} needs --task-id")
    if given.job == "ad-stream" and not given.log:
        parser.error("ad-stream needs --log")
    spark = build_session()
    apply_job_settings(spark)
    if given.job in TASK_JOBS:
        TASK_JOBS[given.job](spark, given.tables_dir, task_id=given.task_id, output_dir=given.output_dir).show()
    elif given.job in OTHER_JOBS:
        OTHER_JOBS[given.job](spark, given.tables_dir, output_dir=given.output_dir).show()
    else:
        stored = Tables(spark, given.tables_dir).ad_blacklist()
        start_ad_pipeline(log_file_stream(spark, given.log), AdTables(spark, given.output_dir), stored).awaitTermination()


if __name__ == "__main__":
    main()
