"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer floor division of non-negative longs, exact below 2**53."""
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
