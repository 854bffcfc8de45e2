"""Live alerts for terminals that stop selling.

Two streams follow each other.  The first counts sales per terminal and hour
and emits each hour once it has closed.  The second keeps, per terminal, the
sales of its last 28 days and a timer for its next hour: hours pass for a silent
terminal as for a busy one, so its missing sales are noticed without a sale.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tillwatch.sources.schemas import CHECKOUT_EVENTS_SCHEMA
from tillwatch.streaming.jobs import _finish, _paths, file_stream, source_path

HOUR_MS, HOURS_A_DAY, MONTH_DAYS = 3_600_000, 24, 28

HOUR_SALES = "series_id long, closes timestamp, sales long"
ALERTS = "series_id long, day date, hour int, sales long, avg_last_month double, pct_vs_avg_last_month double"


def run_hour_sales(spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness: str = "10 minutes", max_files: int | None = None) -> DataFrame:
    """Sales per terminal and hour with any, emitted once the hour has closed; repeated sales count once."""
    sales = file_stream(spark, source, CHECKOUT_EVENTS_SCHEMA, max_files).where(F.col("ts").isNotNull())
    once = sales.withWatermark("ts", lateness).dropDuplicates(["checkout_id", "series_id", "ts"])
    hours = once.groupBy("series_id", F.window("ts", "1 hour")).agg(F.count("*").alias("sales"))
    query = (
        hours.select("series_id", F.col("window.end").alias("closes"), "sales")
        .writeStream.outputMode("append").format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _finish(query)
    return spark.read.schema(HOUR_SALES).parquet(out_dir)


def outage_step(min_baseline: float, drop_pct: float):
    """The per-terminal state step: judges every hour that has closed since the last call.

    State holds the day of the first sale, the next hour to judge and the sales
    per hour of the 28 days before it and of later hours.  Hours and days are
    counted from 1970.  Without a sale in 28 days the timer rests, since nothing
    can be missed then; the next sale wakes it.
    """
    span = MONTH_DAYS * HOURS_A_DAY

    def step(key, batches, state):
        new = pd.concat(list(batches), ignore_index=True)  # without rows when the timer has called
        hours, sold = new["closes"].to_numpy("datetime64[ms]").astype(np.int64) // HOUR_MS - 1, new["sales"].to_numpy(np.int64)
        if state.exists:
            first_day, following, counts = state.get
            counts = np.array(json.loads(counts), np.int64)
        else:
            first_day, following, counts = int(hours.min()) // HOURS_A_DAY, int(hours.min()), np.zeros(span, np.int64)
        closed = state.getCurrentWatermarkMs() // HOUR_MS  # hours before this one have closed
        begin = following - span
        end = max(closed, int(hours.max(initial=0)) + 1, begin + len(counts))
        counts = np.append(counts, np.zeros(end - begin - len(counts), np.int64))
        np.add.at(counts, hours - begin, sold)
        judged = np.arange(following, max(closed, following))
        before = counts[(judged - begin)[:, None] - HOURS_A_DAY * np.arange(1, MONTH_DAYS + 1)]
        usual, sales = before.sum(axis=1) / MONTH_DAYS, counts[judged - begin]
        change = 100.0 * (sales - usual) / np.where(usual > 0, usual, 1.0)
        alert = (judged // HOURS_A_DAY >= first_day + MONTH_DAYS) & (usual >= min_baseline) & (change <= drop_pct)
        following = int(judged[-1]) + 1 if len(judged) else following
        counts = counts[following - span - begin :]
        state.update((first_day, following, json.dumps(counts.tolist())))
        if counts.any():
            state.setTimeoutTimestamp((following + 1) * HOUR_MS - 1)
        yield pd.DataFrame(
            {
                "series_id": key[0],
                "day": (judged[alert] // HOURS_A_DAY).astype("datetime64[D]").astype(object),
                "hour": (judged[alert] % HOURS_A_DAY).astype(np.int32),
                "sales": sales[alert],
                "avg_last_month": usual[alert],
                "pct_vs_avg_last_month": change[alert],
            }
        )

    return step


def run_checkout_outages(spark: SparkSession, hours_dir: str, out_dir: str, checkpoint: str, min_baseline: float = 5.0, drop_pct: float = -80.0) -> DataFrame:
    """Appends an alert for each closed hour with hardly any of the sales that the terminal usually has in it.

    Each micro-batch takes all hours emitted so far, so that an hour is judged
    only after every terminal's sales in it are known.
    """
    hours = file_stream(spark, hours_dir, HOUR_SALES).withWatermark("closes", "0 seconds")
    alerts = hours.groupBy("series_id").applyInPandasWithState(
        outage_step(min_baseline, drop_pct), ALERTS, "first_day long, following long, counts string", "append", GroupStateTimeout.EventTimeTimeout
    )
    query = (
        alerts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _finish(query)
    return spark.read.schema(ALERTS).parquet(out_dir)


def stream_checkout_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for hours that closed with almost none of the usual sales, appended once each to an outbox."""
    hours_out, hours_checkpoint = _paths(spark, data_dir, "checkout_hours")
    run_hour_sales(spark, source_path(data_dir, "checkout_events"), hours_out, hours_checkpoint)
    out, checkpoint = _paths(spark, data_dir, "checkout_outages")
    return run_checkout_outages(spark, hours_out, out, checkpoint)
