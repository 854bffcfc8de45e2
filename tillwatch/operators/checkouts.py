"""Checkout analysis: hourly sales against yesterday, last week and last month.

Event counts become a dense hour grid per terminal (every day from its first
to its last sale, 24 hours each) so that absent hours count as zero sales.
Baselines are windows over a terminal's days for one hour of day, so each
window partition holds one row per day: bounded by the calendar, not by how
busy the terminal is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.constants import STATUSES
from tillwatch.functions.numeric import pct_change
from tillwatch.functions.timeparts import utc_date, utc_hour

BASELINES = ("yesterday", "same_day_last_week", "avg_last_week", "avg_last_month")
CORR_COLUMNS = ("today", "yesterday", "same_day_last_week", "avg_last_week", "avg_last_month")


def hour_counts(events: DataFrame) -> DataFrame:
    """Sales per terminal, UTC day and hour on a dense grid, zero where no sale happened.

    A sale counts once per distinct checkout_id; rows without a time are ignored.
    """
    timed = events.where(F.col("ts").isNotNull())
    sales = (
        timed.select("series_id", "checkout_id", utc_date(F.col("ts")).alias("day"), utc_hour(F.col("ts")).alias("hour"))
        .dropDuplicates(["series_id", "checkout_id", "day", "hour"])
        .groupBy("series_id", "day", "hour")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    span = sales.groupBy("series_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = span.select(
        "series_id", F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day")
    ).select("series_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(sales, ["series_id", "day", "hour"], "left").select(
        "series_id", "day", "hour", F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales")
    )


def baselines(counts: DataFrame) -> DataFrame:
    """Today's sales with yesterday, the same day last week and 7- and 28-day means per hour.

    The grid is dense in days, so ``lag`` by 1 and 7 rows is 1 and 7 days
    back; a mean is given only when all of its days lie in the grid.
    """
    by_hour = Window.partitionBy("series_id", "hour").orderBy("day")
    week = by_hour.rowsBetween(-7, -1)
    month = by_hour.rowsBetween(-28, -1)
    return counts.select(
        "series_id",
        "day",
        "hour",
        F.col("sales").alias("today"),
        F.lag("sales", 1).over(by_hour).alias("yesterday"),
        F.lag("sales", 7).over(by_hour).alias("same_day_last_week"),
        F.when(F.count(F.lit(1)).over(week) == 7, F.avg("sales").over(week)).alias("avg_last_week"),
        F.when(F.count(F.lit(1)).over(month) == 28, F.avg("sales").over(month)).alias("avg_last_month"),
    )


def pct_changes(reports: DataFrame) -> DataFrame:
    """Percentage change of ``today`` against each baseline; null when the baseline is null or 0."""
    return reports.select(
        "series_id",
        "day",
        "hour",
        "today",
        *[pct_change(F.col("today"), F.col(b)).alias(f"pct_vs_{b}") for b in BASELINES],
    )


def hour_over_hour(reports: DataFrame) -> DataFrame:
    """Change of each hour's sales against the hour before it (23h of the previous day for 0h).

    The previous hour is looked up with an equi-join on its (series, day,
    hour) key, so no window has to hold a terminal's reports.
    """
    prev = reports.select(
        "series_id",
        F.when(F.col("hour") == 23, F.date_add("day", 1)).otherwise(F.col("day")).alias("day"),
        ((F.col("hour") + 1) % 24).alias("hour"),
        F.col("today").alias("prev_today"),
    )
    joined = reports.select("series_id", "day", "hour", "today").join(prev, ["series_id", "day", "hour"], "left")
    return joined.select(
        "series_id", "day", "hour", "today", "prev_today", pct_change(F.col("today"), F.col("prev_today")).alias("pct_vs_prev_hour")
    )


def _pair_corr(a: str, b: str) -> list:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    p = f"{a}__{b}"
    return [
        F.count(x).alias(f"n_{p}"),
        F.sum(x).alias(f"sx_{p}"),
        F.sum(y).alias(f"sy_{p}"),
        F.sum(x * x).alias(f"sxx_{p}"),
        F.sum(y * y).alias(f"syy_{p}"),
        F.sum(x * y).alias(f"sxy_{p}"),
        F.min(x).alias(f"minx_{p}"),
        F.max(x).alias(f"maxx_{p}"),
        F.min(y).alias(f"miny_{p}"),
        F.max(y).alias(f"maxy_{p}"),
    ]


def baseline_correlations(reports: DataFrame) -> DataFrame:
    """Per terminal and day, Pearson correlations of the ten pairs of today and the four baselines.

    Null when fewer than two hours have both values or a side is constant
    (detected exactly from its minimum and maximum, not from rounded moments).
    """
    pairs = [(CORR_COLUMNS[i], CORR_COLUMNS[j]) for i in range(len(CORR_COLUMNS)) for j in range(i + 1, len(CORR_COLUMNS))]
    aggs = [e for a, b in pairs for e in _pair_corr(a, b)]
    sums = reports.groupBy("series_id", "day").agg(*aggs)
    structs = []
    for a, b in pairs:
        p = f"{a}__{b}"
        n = F.col(f"n_{p}").cast("double")
        cov = F.col(f"sxy_{p}") - F.col(f"sx_{p}") * F.col(f"sy_{p}") / n
        vx = F.col(f"sxx_{p}") - F.col(f"sx_{p}") * F.col(f"sx_{p}") / n
        vy = F.col(f"syy_{p}") - F.col(f"sy_{p}") * F.col(f"sy_{p}") / n
        constant = (F.col(f"minx_{p}") == F.col(f"maxx_{p}")) | (F.col(f"miny_{p}") == F.col(f"maxy_{p}"))
        ok = (F.col(f"n_{p}") >= 2) & ~constant & (vx > 0) & (vy > 0)
        corr = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
        structs.append(
            F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n_{p}").cast("int").alias("hours"), corr.alias("corr")
            )
        )
    return sums.select("series_id", "day", F.inline(F.array(*structs)))


def hourly_profile(reports: DataFrame) -> DataFrame:
    """Per terminal and hour of day: report days, mean and sample std of today, mean monthly baseline."""
    return reports.groupBy("series_id", "hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("today").cast("double")).alias("mean_today"),
        F.stddev_samp(F.col("today").cast("double")).alias("std_today"),
        F.avg("avg_last_month").alias("mean_avg_last_month"),
    )


def anomaly_flag(min_baseline: float = 5.0, drop_pct: float = -80.0):
    """Whether an hour's sales collapse against a monthly baseline of at least ``min_baseline``."""
    return F.coalesce(
        (F.col("avg_last_month") >= F.lit(min_baseline)) & (F.col("pct_vs_avg_last_month") <= F.lit(drop_pct)),
        F.lit(False),
    )


def anomalies(reports: DataFrame, min_baseline: float = 5.0, drop_pct: float = -80.0) -> DataFrame:
    """Anomalous hours with the run of consecutive anomalous hours (same terminal and day) holding each."""
    scored = reports.withColumn("pct_vs_avg_last_month", pct_change(F.col("today"), F.col("avg_last_month")))
    flagged = scored.where(anomaly_flag(min_baseline, drop_pct))
    in_day = Window.partitionBy("series_id", "day").orderBy("hour")
    islands = flagged.withColumn("_grp", F.col("hour") - F.row_number().over(in_day))
    run = Window.partitionBy("series_id", "day", "_grp")
    return islands.select(
        "series_id",
        "day",
        "hour",
        "today",
        "avg_last_month",
        "pct_vs_avg_last_month",
        F.min("hour").over(run).cast("int").alias("run_start"),
        F.count(F.lit(1)).over(run).cast("int").alias("run_length"),
    )


def outage_causes(collapsed: DataFrame, hourly: DataFrame) -> DataFrame:
    """Runs of collapsed sales hours beside the terminal's payment transactions in the same hours.

    ``collapsed`` comes from ``anomalies``; ``hourly`` has the status counts of
    each terminal, day and hour with any.  ``usual_total`` is the mean of the
    same hours over the 7 days before, null without so long a history.  Hours
    are looked up by equal keys, for the run's own day and the days before.
    """
    runs = collapsed.groupBy("series_id", "day", "run_start").agg(
        F.count("*").cast("int").alias("run_length"), F.sum("today").alias("sales"), F.sum("avg_last_month").alias("expected_sales")
    )
    total = sum((F.col(s) for s in STATUSES[1:] if s != "backend_reversed"), F.col(STATUSES[0]))
    hours = F.sequence("run_start", F.col("run_start") + F.col("run_length") - 1)
    wanted = runs.select("series_id", "day", "run_start", F.explode(hours).alias("hour"))
    wanted = wanted.withColumn("days_back", F.explode(F.sequence(F.lit(0), F.lit(7))))
    wanted = wanted.withColumn("looked_up", F.date_sub("day", F.col("days_back")))
    known = hourly.select("series_id", F.col("day").alias("looked_up"), "hour", *STATUSES)
    today = F.col("days_back") == 0
    counts = wanted.join(known, ["series_id", "looked_up", "hour"]).groupBy("series_id", "day", "run_start").agg(
        *[F.sum(F.when(today, F.col(s))).alias(s) for s in STATUSES], F.sum(F.when(~today, total)).alias("_before")
    )
    begins = hourly.groupBy("series_id").agg(F.min("day").alias("_first"))
    beside = runs.join(counts, ["series_id", "day", "run_start"], "left").join(begins, "series_id", "left")
    zeroed = beside.select(*runs.columns, *[F.coalesce(s, F.lit(0)).alias(s) for s in STATUSES], "_before", "_first")
    usual = F.when(F.col("_first") <= F.date_sub("day", 7), F.coalesce("_before", F.lit(0)) / 7)
    return zeroed.select(*runs.columns, *STATUSES, total.alias("total"), usual.alias("usual_total"))
