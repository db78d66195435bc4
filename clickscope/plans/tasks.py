"""Task-driven jobs: each reads a saved task, validates it and runs.

The session, page conversion and hot product jobs write their results into
tables under an output folder, where rerunning a task replaces only that task's
rows. Results are stamped with the task id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import categories, cohort, pages, products, sampling, sessions
from clickscope.operators.areas import user_areas
from clickscope.operators import text as text_ops
from clickscope.plans.products import AREA_LEVEL_SQL, PRODUCT_STATUS_LABELS_SQL
from clickscope.plans.sessions import SESSION_AGGR_STAT_SQL
from clickscope.plans.text import WORD_COUNT_SQL
from clickscope.session import new_run_folder, work_root
from clickscope.sinks.actions import ActionTable
from clickscope.sinks.tables import replaced_task_result, read_task_result, stamp_task, write_task_result
from clickscope.sources.tables import Tables
from clickscope.sources.tasks import (
    HOT_GOODS_TASK,
    PAGE_CONVERT_TASK,
    SESSION_TASK,
    TASK_TYPES,
    TaskParameterError,
    TaskParams,
    load_task_params,
    task_params_report,
)

# Default tasks of the saved-task table used when a job is started without one.
DEFAULT_SESSION_TASK = 1
DEFAULT_PAGE_TASK = 2
DEFAULT_HOT_GOODS_TASK = 3
DEFAULT_COHORT_TASK = 2

SESSION_AGGR_STAT = "session_aggr_stat"
SESSION_RANDOM_EXTRACT = "session_random_extract"
SESSION_DETAIL = "session_detail"
TOP10_CATEGORY = "top10_category"
TOP10_CATEGORY_SESSION = "top10_category_session"
PAGE_SPLIT_CONVERT_RATE = "page_split_convert_rate"
HOT_GOODS_INFO = "hot_goods_info"


_COHORT_USERS_SQL = """
with p as (select task_param::json as j from task where task_id = {task_id})
select u.* from user_info u, p
where (json_type(j, '$.ages') is null or json_type(j, '$.ages') = 'NULL'
       or u.age between json_extract(j, '$.ages[0]')::int and json_extract(j, '$.ages[1]')::int)
  and (coalesce(json_array_length(j, '$.genders'), 0) = 0
       or list_contains(from_json(json_extract(j, '$.genders'), '["VARCHAR"]'), u.sex))
  and (coalesce(json_array_length(j, '$.professionals'), 0) = 0
       or list_contains(from_json(json_extract(j, '$.professionals'), '["VARCHAR"]'), u.professional))
  and (coalesce(json_array_length(j, '$.cities'), 0) = 0
       or list_contains(from_json(json_extract(j, '$.cities'), '["VARCHAR"]'), u.city))
"""

_TIME_RANGE_SQL = """
with p as (select task_param::json as j from task where task_id = {task_id})
select a.* from user_visit_action a, p
where try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') is not null
  and (json_extract_string(j, '$.start_time') is null
       or try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S')
          >= json_extract_string(j, '$.start_time')::timestamp)
  and (json_extract_string(j, '$.end_time') is null
       or try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S')
          <= json_extract_string(j, '$.end_time')::timestamp)
"""

# Without bounds, clicks whose time does not parse count as well.
_OPTIONAL_TIME_RANGE_SQL = _TIME_RANGE_SQL.replace(
    "where try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') is not null",
    "where (coalesce(json_extract_string(j, '$.start_time'), json_extract_string(j, '$.end_time')) is null"
    " or try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') is not null)",
)

_COHORT_ACTIONS_SQL = """
select * from ({time_range}) a
where a.user_id in (select user_id from ({cohort}) c)
"""

_HOT_PRODUCTS_SQL = """
with c as (select ci.area, ci.city_name, a.click_product_id as product_id
           from ({actions}) a join user_info u on a.user_id = u.user_id
           join city_info ci on u.city = ci.city_name
           where a.click_product_id is not null),
g as (select area, product_id, count(*) as click_count,
             array_to_string(list_sort(list_distinct(list(city_name))), ',') as city_names
      from c group by area, product_id),
j as (select g.*, p.product_name, p.product_status from g
      join ({labels}) p on g.product_id = p.product_id)
select {task_id}::bigint as task_id, area, {level} as area_level, product_id, city_names,
       click_count, product_name, product_status
from (select *, row_number() over (partition by area order by click_count desc, product_id) rk
      from j) where rk <= 3
"""


def hot_products_sql(task_id: int, use_cohort: bool) -> str:
    """Reference SQL of a task's top three products per area."""
    time_range = _OPTIONAL_TIME_RANGE_SQL.format(task_id=task_id)
    actions = (
        _COHORT_ACTIONS_SQL.format(
            time_range=time_range, cohort=_COHORT_USERS_SQL.format(task_id=task_id)
        )
        if use_cohort
        else time_range
    )
    return _HOT_PRODUCTS_SQL.format(
        actions=actions, labels=PRODUCT_STATUS_LABELS_SQL, task_id=task_id, level=AREA_LEVEL_SQL
    )


FILTER_USER_COHORT_SQL = _COHORT_USERS_SQL.format(task_id=DEFAULT_SESSION_TASK)
FILTER_TIME_RANGE_SQL = _TIME_RANGE_SQL.format(task_id=DEFAULT_PAGE_TASK)
COHORT_ACTIONS_SQL = _COHORT_ACTIONS_SQL.format(
    time_range=_TIME_RANGE_SQL.format(task_id=DEFAULT_COHORT_TASK),
    cohort=_COHORT_USERS_SQL.format(task_id=DEFAULT_COHORT_TASK),
)
COHORT_HOT_PRODUCTS_SQL = hot_products_sql(DEFAULT_COHORT_TASK, use_cohort=True)
HOT_PRODUCTS_JOB_SQL = hot_products_sql(DEFAULT_HOT_GOODS_TASK, use_cohort=False)

SESSION_ANALYSIS_JOB_SQL = f"""
select {DEFAULT_SESSION_TASK}::bigint as task_id, * from (
  {SESSION_AGGR_STAT_SQL.replace(
      "from user_visit_action",
      "from (select * from user_visit_action where user_id in (select user_id from ("
      + _COHORT_USERS_SQL.format(task_id=DEFAULT_SESSION_TASK) + ") c))")})
"""

PAGE_CONVERSION_JOB_SQL = f"""
with a as ({_COHORT_ACTIONS_SQL.format(
    time_range=_TIME_RANGE_SQL.format(task_id=DEFAULT_PAGE_TASK),
    cohort=_COHORT_USERS_SQL.format(task_id=DEFAULT_PAGE_TASK))}),
f as (select unnest(from_json(json_extract(task_param, '$.page_flow'), '["BIGINT"]')) as page_id,
             generate_subscripts(from_json(json_extract(task_param, '$.page_flow'), '["BIGINT"]'), 1)
               as pos
      from task where task_id = {DEFAULT_PAGE_TASK}),
v as (select f.pos, f.page_id, (select count(*) from a where a.page_id = f.page_id) as views from f),
r as (select x.pos as step, x.page_id as from_page, y.page_id as to_page,
             coalesce(y.views / nullif(x.views, 0), 0.0) as rate
      from v x join v y on y.pos = x.pos + 1)
select {DEFAULT_PAGE_TASK}::bigint as task_id,
       string_agg(from_page || '_' || to_page || '=' || round(rate::decimal(38, 10), 4)::decimal(38, 4)::varchar,
                  '|' order by step) as convert_rate
from r
"""

WORD_COUNT_JOB_SQL = WORD_COUNT_SQL

INGEST_USER_VISIT_ACTION_SQL = """
select try_strptime(action_time, '%Y-%m-%d %H:%M:%S')::date as date, user_id, session_id, page_id,
       try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as action_time, search_keyword,
       click_category_id, click_product_id,
       list_sort(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','),
         lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as order_category_ids,
       list_sort(list_distinct(list_filter(list_transform(string_split(order_product_ids, ','),
         lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as order_product_ids,
       list_sort(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
         lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as pay_category_ids,
       list_sort(list_distinct(list_filter(list_transform(string_split(pay_product_ids, ','),
         lambda x: try_cast(trim(x) as bigint)), lambda x: x is not null))) as pay_product_ids,
       date <> strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') as late
from user_visit_action
where try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null
"""


def _output(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_folder(spark, label)


def task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded parameters, validity and error of every saved task."""
    return task_params_report(Tables(spark, tables_dir).tasks())


def filter_user_cohort(
    spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_SESSION_TASK
) -> DataFrame:
    """The users of a task's cohort."""
    t = Tables(spark, tables_dir)
    return cohort.filter_user_cohort(t.users(), load_task_params(t.tasks(), task_id))


def filter_time_range(
    spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_PAGE_TASK
) -> DataFrame:
    """The actions within a task's optional time range."""
    t = Tables(spark, tables_dir)
    return cohort.filter_time_range(t.actions(), load_task_params(t.tasks(), task_id))


def cohort_actions(
    spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_COHORT_TASK
) -> DataFrame:
    """The actions of a task's cohort within its time range."""
    t = Tables(spark, tables_dir)
    return cohort.cohort_actions(t.actions(), t.users(), load_task_params(t.tasks(), task_id))


def hot_products_result(t: Tables, params, use_cohort: bool) -> DataFrame:
    """Top three products per area in the task's time range, stamped with the task."""
    actions = t.actions()
    if params.start_time or params.end_time:
        actions = cohort.filter_time_range(actions, params)
    if use_cohort:
        actions = cohort.cohort_actions(actions, t.users(), params, use_time_range=False)
    area_clicks = products.area_product_clicks(actions, user_areas(t.users(), t.cities()), t.products())
    return stamp_task(products.area_top_products(area_clicks), params.task_id)


def cohort_hot_products(
    spark: SparkSession, tables_dir: str, task_id: int = DEFAULT_COHORT_TASK
) -> DataFrame:
    """Top three products per area from the clicks of a task's cohort in range."""
    t = Tables(spark, tables_dir)
    return hot_products_result(t, load_task_params(t.tasks(), task_id), use_cohort=True)


def hot_products_job(
    spark: SparkSession,
    tables_dir: str,
    task_id: int = DEFAULT_HOT_GOODS_TASK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the three most clicked products per area in a task's time range."""
    t = Tables(spark, tables_dir)
    params = load_task_params(t.tasks(), task_id)
    out = _output(spark, output_dir, "hot-products")
    return replaced_task_result(
        hot_products_result(t, params, use_cohort=False), f"{out}/{HOT_GOODS_INFO}", task_id
    )


def page_conversion_job(
    spark: SparkSession,
    tables_dir: str,
    task_id: int = DEFAULT_PAGE_TASK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the view ratio of each adjacent page pair of a task's flow."""
    t = Tables(spark, tables_dir)
    params = load_task_params(t.tasks(), task_id)
    flow = params.require_page_flow()
    actions = cohort.cohort_actions(t.actions(), t.users(), params)
    report = stamp_task(pages.conversion_report(pages.page_conversion_rate(actions, flow)), task_id)
    out = _output(spark, output_dir, "page-conversion")
    return replaced_task_result(report, f"{out}/{PAGE_SPLIT_CONVERT_RATE}", task_id)


@dataclass(frozen=True)
class SessionResults:
    """The five result tables of a session task."""

    aggr_stat: DataFrame
    random_extract: DataFrame
    detail: DataFrame
    top_categories: DataFrame
    top_category_sessions: DataFrame


def session_results(actions: DataFrame, task_id: int, sample_size: int = 1000) -> SessionResults:
    """All five session results of one cohort's actions, stamped with the task."""
    summary = sessions.session_summary(actions)
    # Both feed two results each; they are small, so they are stored once.
    work_root(actions.sparkSession)
    sampled = sampling.sample_sessions_by_hour(actions, sample_size).checkpoint()
    top = categories.top_categories(categories.category_action_counts(actions)).checkpoint()
    return SessionResults(
        aggr_stat=stamp_task(sessions.session_aggr_stat(summary), task_id),
        random_extract=stamp_task(sampling.session_random_extract(actions, sampled), task_id),
        detail=stamp_task(sampling.session_detail(actions, sampled), task_id),
        top_categories=stamp_task(top.drop("rank"), task_id),
        top_category_sessions=stamp_task(
            categories.top_category_sessions(categories.category_session_clicks(actions, top))
            .drop("rank"),
            task_id,
        ),
    )


def session_analysis_job(
    spark: SparkSession,
    tables_dir: str,
    task_id: int = DEFAULT_SESSION_TASK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the five session result tables of a session task.

    The parameters are validated before any action is read.
    """
    t = Tables(spark, tables_dir)
    params = load_task_params(t.tasks(), task_id)
    actions = cohort.cohort_actions(t.actions(), t.users(), params, use_time_range=False)
    out = _output(spark, output_dir, "session-analysis")
    write_session_results(actions, task_id, out)
    return read_task_result(spark, f"{out}/{SESSION_AGGR_STAT}", task_id)


def write_session_results(actions: DataFrame, task_id: int, out: str) -> None:
    """Write the five result tables of a session task from its cohort's actions.

    The actions feed five outputs, so they are persisted once (memory and disk;
    a lost block is recomputed from its lineage).
    """
    actions = actions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = session_results(actions, task_id)
        for name, df in (
            (SESSION_AGGR_STAT, results.aggr_stat),
            (SESSION_RANDOM_EXTRACT, results.random_extract),
            (SESSION_DETAIL, results.detail),
            (TOP10_CATEGORY, results.top_categories),
            (TOP10_CATEGORY_SESSION, results.top_category_sessions),
        ):
            write_task_result(df, f"{out}/{name}", task_id)
    finally:
        actions.unpersist()


def session_detail(
    spark: SparkSession,
    tables_dir: str,
    task_id: int = DEFAULT_SESSION_TASK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every cohort action of the 1000 sessions sampled for a session task."""
    t = Tables(spark, tables_dir)
    params = load_task_params(t.tasks(), task_id)
    actions = cohort.cohort_actions(t.actions(), t.users(), params, use_time_range=False)
    detail = sampling.session_detail(actions, sampling.sample_sessions_by_hour(actions))
    out = _output(spark, output_dir, "session-detail")
    return replaced_task_result(stamp_task(detail, task_id), f"{out}/{SESSION_DETAIL}", task_id)


def word_count_job(spark: SparkSession, tables_dir: str, view_name: str = "word_count") -> DataFrame:
    """Rank word frequencies over all text lines and publish them as a view."""
    ranking = text_ops.word_frequency_ranking(
        text_ops.word_count(Tables(spark, tables_dir).text_lines())
    )
    ranking.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def ingest_user_visit_action(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw actions into a typed table kept by load day.

    Reloading a load day replaces all that it loaded before, late rows and
    rejected ones included, and leaves other load days alone. Rows that cannot be typed
    go to a quarantine table. See ``ActionTable`` for how to read a time range.
    """
    table = ActionTable(spark, _output(spark, output_dir, "ingest"))
    table.load(Tables(spark, tables_dir).actions())
    return table.read()


_RUNNERS = {
    SESSION_TASK: session_analysis_job,
    PAGE_CONVERT_TASK: page_conversion_job,
    HOT_GOODS_TASK: hot_products_job,
}

# Session tasks that share one pass over the actions; each adds a column to it.
_SHARED_TASKS = 16


def run_saved_tasks(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    parallel_tasks: int = 4,
) -> DataFrame:
    """Run every saved task with the job of its type and report the outcome.

    Validation of all tasks is one Spark pass; only the small report of task
    ids, types and errors reaches the driver, which then submits the job of
    each valid task. Up to ``parallel_tasks`` jobs run at once, so the
    cluster's slots stay busy while one job waits on a small stage. Each job
    replaces only its own task's partition of the result tables (a staged
    dynamic overwrite), so concurrent jobs do not touch each other's rows. A
    rejected task does not stop the others.

    Session tasks need whole action rows, so they share them: the actions are
    read and joined to the users once for all, and kept on disk until the tasks are done.
    """
    t = Tables(spark, tables_dir)
    report = task_params_report(t.tasks()).select("task_id", "task_type", "valid", "error")
    out = _output(spark, output_dir, "saved-tasks")
    rows = report.orderBy("task_id").collect()

    def session_params(row) -> TaskParams | None:
        if row["task_type"] != SESSION_TASK or not row["valid"]:
            return None
        try:
            return load_task_params(t.tasks(), row["task_id"])
        except TaskParameterError:  # reported when the task runs
            return None

    def run(row) -> tuple:
        task_id, task_type = row["task_id"], row["task_type"]
        if task_type not in TASK_TYPES:
            return (task_id, task_type, "rejected", f"unknown task type {task_type!r}")
        if not row["valid"]:
            return (task_id, task_type, "rejected", row["error"])
        try:
            _RUNNERS[task_type](spark, tables_dir, task_id=task_id, output_dir=out)
        except TaskParameterError as exc:
            return (task_id, task_type, "rejected", str(exc))
        return (task_id, task_type, "done", None)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tasks)) as pool:
        params = list(pool.map(session_params, rows))
        outcomes = list(pool.map(run, (row for row, own in zip(rows, params) if own is None)))
        session_tasks = [own for own in params if own is not None]
        for first in range(0, len(session_tasks), _SHARED_TASKS):
            outcomes += _run_session_tasks(t, session_tasks[first : first + _SHARED_TASKS], out, pool)
    return spark.createDataFrame(
        sorted(outcomes, key=lambda outcome: outcome[0]),
        "task_id bigint, task_type string, status string, error string",
    )


def _run_session_tasks(t: Tables, group: list[TaskParams], out: str, pool: ThreadPoolExecutor) -> list[tuple]:
    """Write the results of several session tasks from one pass over the actions."""
    marked = cohort.mark_cohorts(t.actions(), t.users(), group).persist(StorageLevel.DISK_ONLY)

    def run(number: int) -> tuple:
        task_id = group[number].task_id
        write_session_results(cohort.marked_actions(marked, number), task_id, out)
        return (task_id, SESSION_TASK, "done", None)

    try:
        marked.count()  # stored before the tasks start, or several would compute it at once
        return list(pool.map(run, range(len(group))))
    finally:
        marked.unpersist()
