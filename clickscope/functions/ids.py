"""Comma-separated id lists such as ``order_category_ids``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_list(c: Column | str, sort: bool = False) -> Column:
    """Split a comma-separated id list into distinct bigint ids.

    Tokens are trimmed of spaces; empty or non-numeric tokens are dropped and
    each id appears once. Null input gives null.
    """
    text = F.col(c) if isinstance(c, str) else c
    ids = F.array_compact(
        F.array_distinct(
            F.transform(F.split(text, ","), lambda t: F.trim(t).try_cast("long"))
        )
    )
    return F.array_sort(ids) if sort else ids
