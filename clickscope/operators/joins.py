"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.session import work_root

# Rows and bytes up to which a join side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its values as text, and 8 for each."""
    texts = (F.coalesce(F.octet_length(df[c].cast("string")), F.lit(0)) for c in df.columns)
    return reduce(add, texts, F.lit(8 * len(df.columns)))


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    materialize: bool = False,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when it is small in rows and in bytes, else ``df`` itself.

    The check measures at most ``max_rows + 1`` rows. Beyond either bound the
    planner keeps its shuffled join (with adaptive skew handling). Set
    ``materialize`` when ``df`` is derived from a large input: it is then
    written once as a reliable checkpoint in the session's shared work
    folder, so the count and the join read the stored rows instead of
    computing them twice, and no executor memory is held for it.
    """
    if materialize:
        work_root(df.sparkSession)
        df = df.checkpoint()
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(_row_bytes(df))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def broadcast_bounded(
    df: DataFrame, bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a side whose row count is known not to exceed ``bound``.

    The bound follows from the operator's parameters (a sample size, a rank
    limit), so no count is needed; a bound above ``max_rows`` keeps the
    planner's own join.
    """
    return F.broadcast(df) if bound <= max_rows else df
