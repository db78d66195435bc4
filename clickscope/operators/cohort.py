"""User cohorts and time ranges: the filters every task-driven job starts with."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.times import parse_action_time, parse_bound
from clickscope.session import work_root
from clickscope.sources.tasks import TaskParams


def cohort_condition(params: TaskParams) -> Column:
    """Predicate on ``user_info`` columns for a task's cohort.

    Age lies in ``ages`` inclusive; sex, profession and city are in their
    lists. A null or empty list sets no constraint, and a null attribute
    fails an active constraint (SQL three-valued logic drops it).
    """
    cond = F.lit(True)
    if params.ages is not None:
        low, high = params.ages
        cond = cond & F.col("age").between(F.lit(low), F.lit(high))
    for column, values in (
        ("sex", params.genders),
        ("professional", params.professionals),
        ("city", params.cities),
    ):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return cond


def filter_user_cohort(users: DataFrame, params: TaskParams) -> DataFrame:
    """The ``user_info`` rows of the task's cohort, unchanged."""
    return users.where(cohort_condition(params))


def time_range_condition(
    params: TaskParams, ts: Column | None = None
) -> Column:
    """Inclusive, optional bounds on the parsed action time.

    Rows whose time does not parse never pass.
    """
    ts = parse_action_time() if ts is None else ts
    cond = ts.isNotNull()
    if params.start_time is not None:
        cond = cond & (ts >= parse_bound(F.lit(params.start_time)))
    if params.end_time is not None:
        cond = cond & (ts <= parse_bound(F.lit(params.end_time)))
    return cond


def load_day_condition(params: TaskParams, load_delay_days: int) -> Column:
    """Partition-pruning predicate on ``date`` for data loaded at most
    ``load_delay_days`` after the day of the action.

    It is only correct when that bound on late loading holds, so callers
    opt in explicitly.
    """
    cond = F.lit(True)
    if params.start_time is not None:
        start_day = F.to_date(parse_bound(F.lit(params.start_time)))
        cond = cond & (F.col("date") >= F.date_format(start_day, "yyyy-MM-dd"))
    if params.end_time is not None:
        end_day = F.date_add(F.to_date(parse_bound(F.lit(params.end_time))), load_delay_days)
        cond = cond & (F.col("date") <= F.date_format(end_day, "yyyy-MM-dd"))
    return cond


def filter_time_range(
    actions: DataFrame, params: TaskParams, load_delay_days: int | None = None
) -> DataFrame:
    """Actions whose time parses and lies within the task's bounds."""
    cond = time_range_condition(params)
    if load_delay_days is not None:
        cond = load_day_condition(params, load_delay_days) & cond
    return actions.where(cond)


def cohort_actions(
    actions: DataFrame,
    users: DataFrame,
    params: TaskParams,
    use_time_range: bool = True,
    load_delay_days: int | None = None,
) -> DataFrame:
    """Action rows of the cohort's users, within the task's time range.

    A left-semi join keeps the action columns only; rows with a null or
    unknown user drop out. Adaptive execution broadcasts the cohort when it is
    small and splits a hot user's partition otherwise.
    """
    if use_time_range and (params.start_time or params.end_time):
        actions = filter_time_range(actions, params, load_delay_days)
    cohort = filter_user_cohort(users, params).select("user_id")
    return actions.join(cohort, "user_id", "left_semi").select(*actions.columns)


# Columns that mark the cohorts of several tasks, numbered as the tasks are.
_MARK = "_in_cohort_"


def mark_cohorts(actions: DataFrame, users: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Action rows of any of the tasks' cohorts, marked with the cohorts they belong to.

    The actions meet the users once, however many tasks there are; ``marked_actions``
    then gives each task its rows. The cohorts are stored before the join, so that both
    of its sides are plain shuffles and a hot user's partition can be split.
    """
    marks = [f"{_MARK}{i}" for i in range(len(tasks))]
    members = users.groupBy("user_id").agg(*(F.bool_or(cohort_condition(p)).alias(m) for m, p in zip(marks, tasks)))
    work_root(users.sparkSession)
    members = members.where(reduce(or_, map(F.col, marks))).checkpoint()
    return actions.join(members, "user_id").select(*actions.columns, *marks)


def marked_actions(marked: DataFrame, number: int) -> DataFrame:
    """The rows that ``cohort_actions`` without a time range gives for task ``number`` of ``mark_cohorts``."""
    return marked.where(F.col(f"{_MARK}{number}")).select(*(c for c in marked.columns if not c.startswith(_MARK)))
