"""The detector's 87 features, built as plain column expressions.

Every feature is a function of one row (the seven counts, the 30 rolling
statistics and the bucket's hour), so building them never shuffles.  The
feature array is assembled by name in the order the model lists its features.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillwatch.constants import APPROVED_EPSILON, HOUR_COLUMNS, OTHER_STATUSES, ROLLING_COLUMNS, STATUSES
from tillwatch.functions.numeric import null_safe_pct
from tillwatch.functions.timeparts import utc_hour

# Statuses summed into the total; backend_reversed is left out, so its share can exceed 100%.
TOTAL_STATUSES = tuple(s for s in STATUSES if s != "backend_reversed")


def total(exclude: tuple[str, ...] = ("backend_reversed",)) -> Column:
    """Sum of the status counts, leaving out ``exclude``."""
    cols = [F.col(s) for s in STATUSES if s not in exclude]
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out.cast("long")


def status_pct(status: str) -> Column:
    """``100 * status / total``; null when the total is 0."""
    return null_safe_pct(F.col(status), total())


def approved_ratio(status: str, epsilon: float = APPROVED_EPSILON) -> Column:
    """``status / (approved + epsilon)``, epsilon applied as a double."""
    return F.col(status).cast("double") / (F.col("approved").cast("double") + F.lit(float(epsilon)))


def square(status: str) -> Column:
    return F.pow(F.col(status).cast("double"), F.lit(2.0))


def square_root(status: str) -> Column:
    return F.sqrt(F.col(status).cast("double"))


def hour_indicator(hour: int, ts_col: str = "bucket") -> Column:
    """1 when the bucket's UTC hour is ``hour``, else 0."""
    return (utc_hour(F.col(ts_col)) == F.lit(hour)).cast("int")


def predicted_denied(slope: float, intercept: float) -> Column:
    return F.lit(float(slope)) * F.col("approved").cast("double") + F.lit(float(intercept))


def denied_sqr_distance(slope: float, intercept: float) -> Column:
    """Squared distance of denials from the denied-on-approved line."""
    return F.pow(F.col("denied").cast("double") - predicted_denied(slope, intercept), F.lit(2.0))


def feature_expressions(slope: float, intercept: float) -> dict[str, Column]:
    """Every feature the detector knows, by name, as a double column that is never null."""
    exprs: dict[str, Column] = {s: F.col(s).cast("double") for s in STATUSES}
    exprs["total"] = total().cast("double")
    for s in OTHER_STATUSES:
        exprs[f"{s}_approved"] = approved_ratio(s)
        exprs[f"{s}_pct"] = F.coalesce(status_pct(s), F.lit(0.0))
        exprs[f"{s}_sqr"] = square(s)
        exprs[f"{s}_sqroot"] = square_root(s)
    for c in ROLLING_COLUMNS:
        exprs[c] = F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    exprs["denied_sqr_distance"] = denied_sqr_distance(slope, intercept)
    for h, name in enumerate(HOUR_COLUMNS):
        exprs[name] = hour_indicator(h).cast("double")
    return exprs


def feature_array(feature_names: list[str], slope: float, intercept: float) -> Column:
    """The features as one array<double>, element i being ``feature_names[i]``."""
    exprs = feature_expressions(slope, intercept)
    missing = [n for n in feature_names if n not in exprs]
    if missing:
        raise ValueError(f"model lists features this library cannot build: {missing}")
    return F.array(*[exprs[n] for n in feature_names])


def evaluated_apart(features: Column) -> Column:
    """The same feature array, for jobs that store or aggregate it rather than score it.

    In the code of a whole stage, so many expressions make a method that is too
    long for the JVM to compile.  As the input of a function over Arrow data they
    are evaluated in methods of moderate length, more than twice as fast.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def unchanged(values: pa.Array) -> pa.Array:
        return values

    return unchanged(features)


def with_totals_pct(df: DataFrame) -> DataFrame:
    """Adds ``total`` and ``{s}_pct`` (null when the total is 0) for the non-approved statuses."""
    return df.select("*", total().alias("total"), *[status_pct(s).alias(f"{s}_pct") for s in OTHER_STATUSES])


def with_approved_ratios(df: DataFrame, epsilon: float = APPROVED_EPSILON) -> DataFrame:
    return df.select("*", *[approved_ratio(s, epsilon).alias(f"{s}_approved") for s in OTHER_STATUSES])


def with_powers(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[square(s).alias(f"{s}_sqr") for s in OTHER_STATUSES],
        *[square_root(s).alias(f"{s}_sqroot") for s in OTHER_STATUSES],
    )


def with_hour_indicators(df: DataFrame, ts_col: str = "bucket") -> DataFrame:
    return df.select("*", *[hour_indicator(h, ts_col).alias(n) for h, n in enumerate(HOUR_COLUMNS)])
