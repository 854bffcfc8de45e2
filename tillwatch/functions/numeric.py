"""Arithmetic that stays defined where the plain formula would fail under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, null when ``whole`` is 0 or null."""
    return F.when(whole != 0, (F.lit(100.0) * part.cast("double")) / whole.cast("double"))


def pct_change(value: Column, base: Column) -> Column:
    """Percentage change ``100 * (value - base) / base``; null when base is null or 0."""
    b = base.cast("double")
    return F.when(b != 0, F.lit(100.0) * (value.cast("double") - b) / b)


def softmax_array(values: Column) -> Column:
    """Softmax of a double array, stable for any magnitude (the maximum is subtracted first)."""
    top = F.array_max(values)
    exps = F.transform(values, lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda v: v / total)
