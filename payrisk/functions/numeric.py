"""Small numeric helpers that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (null counts as false)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def any_flag(cond: Column) -> Column:
    """Aggregate: 1 if the condition holds on some row of the group, else 0."""
    return F.max(flag(cond)).cast("int")


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def rounded_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``percent`` rounded half to even."""
    return F.bround(percent(part, whole), digits)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
