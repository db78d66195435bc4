"""Table files in parts, with a list of the live ones after every change.

A table is a folder of runs, each written once, with a subfolder per part (such
as a day). A small state file per version names the runs that hold each part. A
change writes new runs first and its state file last, so a failed write leaves
the table as it was, a reader lists only the folders it needs, and a change to
one part leaves the files of all others alone.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
_UNSAFE, _NO_VALUE = r"[^0-9A-Za-z.-]", "none"

#: Runs and states written by this process. Only these are ever removed.
_written: set[str] = set()


def part_name(value: object) -> str:
    """The folder name of a part; values that share one share the part."""
    return re.sub(_UNSAFE, "_", "" if value is None else str(value)) or _NO_VALUE


def _named(part: Column) -> Column:
    name = F.regexp_replace(part.cast("string"), _UNSAFE, "_")
    return F.when(F.length(name) > 0, name).otherwise(_NO_VALUE)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    files, target = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []


@dataclass
class State:
    """What a table holds after one version."""

    schema: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)  # part: its runs, oldest first
    note: dict = field(default_factory=dict)

    @property
    def runs(self) -> set[str]:
        return {run for runs in self.parts.values() for run in runs}


class PartFiles:
    """The files of one table; ``part`` gives a row's part, one for all rows by default.

    Inside a part, rows may lie in folders of the columns ``within``.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column | None = None, within: tuple[str, ...] = ()):
        self.spark = spark
        self.within = within
        self.path = path.rstrip("/")
        self.part = F.lit("all") if part is None else _named(part)

    def _state_files(self) -> dict[int, str]:
        """State file of each version; a version stated anew counts as last stated."""
        found: dict[int, tuple[int, str]] = {}
        for name in names_in(self.spark, f"{self.path}/states"):
            if name.endswith(".json"):
                version, turn = map(int, name.removesuffix(".json").split("_"))
                found[version] = max(found.get(version, (-1, "")), (turn, name))
        return {version: name for version, (_, name) in found.items()}

    def versions(self) -> list[int]:
        return sorted(self._state_files())

    def state(self, before: int | None = None, version: int | None = None) -> State | None:
        """The state after a version, by default the last one (before ``before``)."""
        stated = self._state_files()
        if version is None:
            version = max((v for v in stated if before is None or v < before), default=None)
        if version not in stated:
            return None
        files, target = _file_system(self.spark, f"{self.path}/states/{stated[version]}")
        stream = files.open(target)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return State(**json.loads(text))

    def commit(self, state: State, version: int) -> None:
        """Make ``state`` the table's state after ``version``, also where that has one."""
        known = self._state_files().get(version)
        turn = int(known.removesuffix(".json").split("_")[1]) + 1 if known else 0
        name = f"{self.path}/states/{version}_{turn}.json"
        files, draft = _file_system(self.spark, f"{name}.draft")
        stream = files.create(draft, True)
        stream.write(json.dumps(vars(state)).encode())
        stream.close()
        files.rename(draft, _file_system(self.spark, name)[1])
        _written.add(name)

    def write(self, df: DataFrame, label: object) -> tuple[str, list[str]]:
        """Write rows as a run of their own; returns it and the parts that it holds.

        Rows are dealt by part, about one file each; a large part is split.
        """
        run = f"{label}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/data/run={run}"
        _written.add(folder)
        rows = df.withColumn(PART, self.part).hint("rebalance", PART, *self.within)
        rows.write.partitionBy(PART, *self.within).parquet(folder)
        held = (n.removeprefix(f"{PART}=") for n in names_in(self.spark, folder) if n.startswith(PART))
        return run, sorted(held)

    def read(self, state: State, parts: Iterable[str] | None = None) -> DataFrame:
        """The stored rows of a state, or of some of its parts: only their folders are listed."""
        wanted = state.parts if parts is None else [p for p in dict.fromkeys(parts) if p in state.parts]
        folders = [f"{self.path}/data/run={run}/{PART}={p}" for p in wanted for run in state.parts[p]]
        schema = T.StructType.fromJson(json.loads(state.schema))
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return stored.select(*schema.names)

    def parts_of(self, df: DataFrame, most: int = 1000) -> list[str] | None:
        """Parts that the rows belong to; None if there are more than ``most``."""
        found = df.select(self.part.alias(PART)).distinct().limit(most + 1).collect()
        return None if len(found) > most else [r[0] for r in found]

    def count_files(self) -> int:
        """Data files stored for the table, superseded ones included."""
        files, target = _file_system(self.spark, f"{self.path}/data")
        if not files.exists(target):
            return 0
        found, count = files.listFiles(target, True), 0
        while found.hasNext():
            count += found.next().getPath().getName().endswith(".parquet")
        return count

    def drop_superseded(self, keep: int = 2, inside_runs: bool = False) -> None:
        """Remove runs that only states before the last ``keep`` versions need, and
        with ``inside_runs`` also such parts of runs that are still in use.

        Runs of earlier processes stay: they may not be this process's to remove.
        """
        stated = self._state_files()
        last = sorted(stated)[-keep:]
        states = [self.state(version=v) for v in last]
        live = set().union(*(s.runs for s in states))
        used = {f"{run}/{PART}={p}" for s in states for p, runs in s.parts.items() for run in runs}
        for folder in [f for f in _written if f.startswith(f"{self.path}/data/run=")]:
            run = folder.rpartition("run=")[2]
            if run not in live:
                unused = [folder]
                _written.discard(folder)
            else:
                held = names_in(self.spark, folder) if inside_runs else []
                unused = [f"{folder}/{p}" for p in held if p.startswith(PART) and f"{run}/{p}" not in used]
            for path in unused:
                files, target = _file_system(self.spark, path)
                files.delete(target, True)
        # States whose runs are gone must not be read again.
        current = {f"{self.path}/states/{stated[v]}" for v in last}
        for name in [s for s in _written if s.startswith(f"{self.path}/states/") and s not in current]:
            files, target = _file_system(self.spark, name)
            files.delete(target, False)
            _written.discard(name)
