"""Incidents and warnings against plain counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tillwatch.plans import daily
from tillwatch.workspace import table_dir

MIDNIGHT = dt.datetime(2025, 3, 4)


def plain_warnings(verdicts):
    """Per minute, the anomalous families and the number of terminals with any, from family verdicts."""
    found = {}
    for r in verdicts.where("anomaly").collect():
        families, terminals = found.setdefault(r["bucket"], (set(), set()))
        families.add(r["family"])
        terminals.add(r["series_id"])
    return {minute: (families, len(terminals)) for minute, (families, terminals) in found.items()}


def as_sets(digests):
    rows = digests.collect()
    assert digests.columns == ["digest_minute", "message", "anomaly_types", "terminals"]
    assert len({r["digest_minute"] for r in rows}) == len(rows)
    return {r["digest_minute"]: (set(r["anomaly_types"].split(",")), r["terminals"]) for r in rows}


def test_daily_outbox_counts_terminals(spark, odd_dir):
    verdicts = daily.daily_monitoring_run(spark, odd_dir, "2025-03-21")
    outbox = spark.read.parquet(table_dir(spark, odd_dir, "series_outbox_daily")).where("date(digest_minute) = '2025-03-21'")
    assert as_sets(outbox) == plain_warnings(verdicts)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
