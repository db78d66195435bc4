"""Typed page actions, stored by load day with the time span of each day's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.times import parse_bound
from clickscope.operators import ingest
from clickscope.sinks.parts import part_name
from clickscope.sinks.tables import VersionedTable

LOAD_DAY = "load_date"
DAY_SECONDS = 86_400
#: Bounds of an open time range, in seconds: whole days far beyond any action.
EARLIEST, LATEST = -(10**8) * DAY_SECONDS, 10**8 * DAY_SECONDS - 1


def time_span(spark: SparkSession, start: str | None, end: str | None) -> tuple[int, int]:
    """First and last second of a time range; texts like those of saved tasks."""
    first, last = spark.range(1).select(*(F.unix_seconds(parse_bound(F.lit(t))) for t in (start, end))).first()
    return EARLIEST if first is None else first, LATEST if last is None else last


class ActionTable:
    """Actions typed by ``ingest.typed_actions`` and, apart, the rows that cannot be typed.

    A load day's rows lie in a folder per UTC day. Late rows lie with the day
    that loaded them, so an action's own day does not tell where it is stored.
    The lowest and highest action time of every load day does, and lets a time
    range read only the days that can hold it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.typed = VersionedTable(spark, f"{root.rstrip('/')}/user_visit_action", LOAD_DAY, ("date",))
        self.rejects = VersionedTable(spark, f"{root.rstrip('/')}/user_visit_action_rejects", "date")

    def load(self, raw: DataFrame) -> None:
        """Load raw actions; each of their load days replaces what it loaded before."""
        days = self.rejects.files.parts_of(raw)
        if days is None:
            raise ValueError("load at most a thousand days at once")
        typed = ingest.typed_actions(raw, load_day=LOAD_DAY)
        spans = {
            part_name(r[0]): [r[1], r[2]]
            for r in typed.groupBy(LOAD_DAY)
            .agg(F.unix_seconds(F.min("action_time")), F.unix_seconds(F.max("action_time")))
            .collect()
        }
        known = {day: span for day, span in self.typed.note().get("spans", {}).items() if day not in days}
        self.rejects.write(ingest.rejected_actions(raw), parts=days)
        self.typed.write(typed, parts=days, note={"spans": known | spans})

    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """Actions from ``start`` to ``end``, both included; texts like those of saved tasks."""
        return self.between(*time_span(self.spark, start, end))

    def between(self, low: int, high: int) -> DataFrame:
        """Actions from second ``low`` to second ``high`` since 1970."""
        spans = self.typed.note()["spans"]
        days = [day for day, (first, last) in spans.items() if first <= high and last >= low]
        at = F.unix_seconds("action_time")
        return self.typed.read(parts=days).where(at.between(low, high)).drop(LOAD_DAY)
