"""Writers for result tables, all on plain Parquet folders.

* Task results are kept per task: every run writes a folder of its own and is
  then committed to the task's list of runs. Readers take each task's last
  committed run, so a rerun replaces only that task's rows, also by none, and
  a failed write leaves the earlier rows readable.
* ``VersionedTable`` keeps every state of a table as a version. A reader never
  sees a half-written one, a table is never overwritten while it is read, and an
  update of one part, such as a day, writes that part only.
* ``ChangeLog`` is a log of changed rows tagged with a batch id; the current
  table is the latest row of each key (or group). Each streaming micro-batch
  writes only what changed, older batches are merged as they add up, and a
  replayed batch takes the place of what it wrote before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.session import work_root
from clickscope.sinks.parts import PartFiles, State, part_name

TASK_ID = "task_id"
_COMMITS = "task bigint, run string, committed bigint"


def stamp_task(df: DataFrame, task_id: int) -> DataFrame:
    """Put the task id first in a result."""
    return df.select(F.lit(task_id).cast("long").alias(TASK_ID), *df.columns)


def write_task_result(df: DataFrame, path: str, task_id: int) -> None:
    """Replace the task's rows in a result table; ``df`` may have none."""
    stamped = df if TASK_ID in df.columns else stamp_task(df, task_id)
    run = uuid.uuid4().hex
    stamped.where(F.col(TASK_ID) == F.lit(task_id)).write.parquet(f"{path}/task-{task_id}/{run}")
    commit = [(task_id, run, time.time_ns())]
    df.sparkSession.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(
        f"{path}/_runs/task-{task_id}"
    )


def read_task_result(spark: SparkSession, path: str, task_id: int | None = None) -> DataFrame:
    """A result table, or one task's rows of it, with ``task_id`` as the first column.

    The list of runs has a row per run; only the folders of the last ones are read.
    """
    commits = spark.read.schema(_COMMITS).option("recursiveFileLookup", True).parquet(f"{path}/_runs")
    if task_id is not None:
        commits = commits.where(F.col("task") == task_id)
    last = commits.groupBy("task").agg(F.max_by("run", "committed").alias("run")).collect()
    df = spark.read.parquet(*(f"{path}/task-{r.task}/{r.run}" for r in last))
    return df.select(TASK_ID, *(c for c in df.columns if c != TASK_ID))


def replaced_task_result(df: DataFrame, path: str, task_id: int) -> DataFrame:
    """Write a task's result and return its rows as stored, with ``df``'s columns."""
    write_task_result(df, path, task_id)
    return read_task_result(df.sparkSession, path, task_id).select(*df.columns)


def merge_upsert(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows with the same key; other rows stay."""
    if current is None:
        return updates
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def new_rows_only(
    current: DataFrame | None, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Distinct candidates whose key is not yet in ``current``."""
    fresh = candidates.dropDuplicates(list(keys))
    if current is None:
        return fresh
    present = current.dropna(subset=list(keys)).select(*keys)
    return fresh.join(present, list(keys), "left_anti")


def replace_groups(
    current: DataFrame | None, replacement: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Every group present in ``replacement`` is replaced by its new rows."""
    if current is None:
        return replacement
    kept = current.join(replacement.select(*group_keys).distinct(), list(group_keys), "left_anti")
    return kept.unionByName(replacement.select(*current.columns))


class VersionedTable:
    """A table whose every state is a version of its own.

    With ``partition_by`` the rows are kept in parts by that column, and a write
    that names ``parts`` replaces only their files: the new version shares all
    others with the one before. A version may note a few values beside its rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None, within: tuple[str, ...] = ()
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.files = PartFiles(spark, path, F.col(partition_by) if partition_by else None, within)

    def latest_version(self) -> int | None:
        return max(self.files.versions(), default=None)

    def read(self, version: int | None = None, parts: Sequence[str] | None = None) -> DataFrame | None:
        state = self.files.state(version=version)
        return None if state is None else self.files.read(state, parts)

    def note(self) -> dict:
        state = self.files.state()
        return state.note if state else {}

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        parts: Sequence[str] | None = None,
        note: dict | None = None,
    ) -> int:
        """Write a version (the next one by default) with the rows of ``df``, which
        replace the whole table or the named ``parts`` of the version before.

        Writing the same version twice replaces it with the same rows.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        before = self.files.state(before=version) if parts is not None else None
        kept = {p: runs for p, runs in before.parts.items() if p not in set(parts)} if before else {}
        run, held = self.files.write(df, version)
        self.files.commit(State(df.schema.json(), kept | {p: [run] for p in held}, note or {}), version)
        return version


#: Runs of one size that a part may have before they are merged into one.
MERGE_RUNS = 8


class ChangeLog:
    """Log of changed rows, one batch after the other; the table is the latest row per key.

    With ``group_keys`` the log holds whole groups instead: the table is every
    row of the latest batch of each group, which replaces groups as a unit.
    With ``appended`` every row has a key of its own and none is ever replaced.

    With ``partition_by`` (a key column, such as the day) the log is kept in
    parts by that column, or by its leading ``partition_chars`` characters (the
    day of a yyyyMMddHH hour key), and readers that name the ``parts`` they need
    list only those. A part with ``MERGE_RUNS`` runs of one size has them merged
    into one, so the files and rows that a batch reads hardly grow with the
    number of batches before it. What no later batch can need is removed, if this process wrote it.

    Batches build on the state that the one before left, so a replayed batch
    replaces what it wrote before.
    """

    BATCH = "_batch_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        group_keys: Sequence[str] | None = None,
        partition_by: str | None = None,
        partition_chars: int | None = None,
        appended: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.group_keys = list(group_keys) if group_keys else None
        self.partition_chars = partition_chars if partition_by else None
        self.appended = appended
        part = F.col(partition_by).cast("string") if partition_by else None
        if self.partition_chars:
            part = F.substring(part, 1, self.partition_chars)
        self.files = PartFiles(spark, path, part)

    def _latest(self, log: DataFrame) -> DataFrame:
        if self.appended:
            return log
        if self.group_keys:
            newest = Window.partitionBy(*self.group_keys)
            return log.withColumn("_newest", F.max(self.BATCH).over(newest)).where(
                F.col(self.BATCH) == F.col("_newest")
            ).drop("_newest")
        w = Window.partitionBy(*self.keys).orderBy(F.desc(self.BATCH))
        return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    def append(self, df: DataFrame, batch_id: int, note: dict | None = None, replace: bool = False) -> None:
        """Add a batch of changed rows, or with ``replace`` make them the whole table."""
        before = self.files.state(before=batch_id) or State()
        rows = df.withColumn(self.BATCH, F.lit(batch_id).cast("long"))
        state = State(rows.schema.json(), {} if replace else dict(before.parts), note or {})
        run, held = self.files.write(rows, f"0-{batch_id}")
        for part in held:
            state.parts[part] = [*state.parts.get(part, []), run]
        self._merge_runs(state, batch_id)
        self.files.commit(state, batch_id)
        # Merged parts of runs that other parts still need; now and then, as each run is listed.
        self.files.drop_superseded(inside_runs=batch_id % MERGE_RUNS == 0)

    def _merge_runs(self, state: State, batch_id: int) -> None:
        """Merge runs of one size, and then those that this made, until no part has too many."""
        size = 0
        while True:
            same = {p: [r for r in runs if r.startswith(f"{size}-")] for p, runs in state.parts.items()}
            due = {p: runs for p, runs in same.items() if len(runs) >= MERGE_RUNS}
            if not due:
                return
            size += 1
            self._merge(state, due, f"{size}-{batch_id}")

    def _merge(self, state: State, due: dict[str, list[str]], label: str) -> None:
        run, _ = self.files.write(self._latest(self.files.read(State(state.schema, due))), label)
        for part, merged in due.items():
            state.parts[part] = [run, *(r for r in state.parts[part] if r not in merged)]

    def compact(self) -> None:
        """Fold everything into one run and remove what it replaces.

        Only for a log that is not being written. The current rows stay as they
        are, and so do files of earlier processes.
        """
        last = max(self.files.versions(), default=None)
        if last is None:
            return
        state = self.files.state(version=last)
        due = {p: runs for p, runs in state.parts.items() if len(runs) > 1}
        if due:
            largest = max(int(r.split("-")[0]) for r in state.runs)
            self._merge(state, due, f"{largest}-{last}")
            self.files.commit(state, last)
        self.files.drop_superseded(keep=1, inside_runs=True)

    def keep_from(self, part: str, batch_id: int) -> None:
        """Let go of all parts that sort before ``part``."""
        state = self.files.state(version=batch_id)
        state.parts = {p: runs for p, runs in state.parts.items() if p >= part_name(part)}
        self.files.commit(state, batch_id)

    def last_batch(self) -> int | None:
        return max(self.files.versions(), default=None)

    def note(self, before_batch: int | None = None) -> dict:
        """What the last batch (before ``before_batch``) noted beside its rows."""
        state = self.files.state(before=before_batch)
        return state.note if state else {}

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Parts that a batch touches, such as its days; None (all) if they are very many."""
        return self.files.parts_of(df)

    def current(self, before_batch: int | None = None, parts: Sequence | None = None) -> DataFrame | None:
        """The table as of the last batch before ``before_batch`` (or now); None before the first.

        ``parts`` limits the result to those values of the partition column.
        """
        state = self.files.state(before=before_batch)
        if state is None:
            return None
        if parts is not None:
            cut = slice(None, self.partition_chars)
            parts = [part_name(None if v is None else str(v)[cut]) for v in parts]
        return self._latest(self.files.read(state, parts)).drop(self.BATCH)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _touched(table: VersionedTable, df: DataFrame, keys: Sequence[str]) -> list[str] | None:
    """Parts that ``df`` can change; None (all) where a key may lie in any part."""
    return table.files.parts_of(df) if table.partition_by in keys else None


def _computed(df: DataFrame) -> DataFrame:
    """``df`` as stored rows: an update reads its rows several times but computes them once."""
    work_root(df.sparkSession)
    return df.checkpoint()


def upsert_into(table: VersionedTable, updates: DataFrame, keys: Sequence[str]) -> int:
    """Write a new version where ``updates`` replace or add rows by key.

    Where the table is kept in parts by a key, only parts with updates are
    read and written.
    """
    updates = _computed(updates)
    parts = _touched(table, updates, keys)
    return table.write(merge_upsert(table.read(parts=parts), updates, keys), parts=parts)


def refresh_groups(table: VersionedTable, replacement: DataFrame, group_keys: Sequence[str]) -> int:
    """Write a new version where every group in ``replacement`` is replaced whole,
    touching only the parts of these groups."""
    replacement = _computed(replacement)
    parts = _touched(table, replacement, group_keys)
    return table.write(replace_groups(table.read(parts=parts), replacement, group_keys), parts=parts)


def append_absent(spark: SparkSession, path: str, candidates: DataFrame, keys: Sequence[str]) -> None:
    """Append the candidates whose key the table at ``path`` lacks.

    Existing rows are never changed or removed, and running it again with
    the same candidates appends nothing.
    """
    current = spark.read.parquet(path)
    fresh = new_rows_only(current, candidates.select(*current.columns), keys)
    fresh.write.mode("append").parquet(path)
