"""Silences, shared failures, explained incidents and missed warnings on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from tillwatch.operators.silences import silences
from tillwatch.plans import daily, requests
from tillwatch.plans.outages import hourly_failures

NOON = dt.datetime(2025, 3, 4, 12)


def test_a_silence_counts_what_is_usual_at_its_time(spark):
    first = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
    # Made up: busy from 12 to 13 on two days; on the second, 16 minutes without payments.
    busy = [first + m for m in range(60)] + [first + 1440 + m for m in range(60) if not 20 <= m < 36]
    table = spark.createDataFrame([(7, m) for m in busy], "series_id long, minute long")
    found = silences(table, NOON + dt.timedelta(days=1, minutes=59), 8).orderBy("silent_from").collect()
    usual = (60 + 44) / 120
    assert [r["silent_minutes"] for r in found] == [16]
    assert abs(found[0]["expected_minutes"] - 16 * usual) < 1e-12
    assert found[0]["resumed_at"] == NOON + dt.timedelta(days=1, minutes=36)
    later = silences(table, NOON + dt.timedelta(days=2, minutes=59), 8).where("resumed_at IS NULL").collect()
    assert [(r["silent_minutes"], round(r["expected_minutes"], 9)) for r in later] == [(1440, round(60 * usual, 9))]
    assert silences(table.limit(0), None).count() == 0


def test_one_failing_terminal_never_makes_an_hour_shared(spark):
    def hours(bad):  # made up: three terminals over 40 hours
        rows = [(s, NOON + dt.timedelta(hours=h), 100, 90 if (s, h) in bad else 2 + h % 2) for s in range(3) for h in range(40)]
        return spark.createDataFrame(rows, "series_id long, hour_start timestamp, total long, failing long")

    alone = hourly_failures(hours({(0, 5)}))
    assert [r[0] for r in alone.select("hit_terminals").where("hit_terminals > 0").collect()] == [1]
    assert alone.where("shared").count() == 0
    together = hourly_failures(hours({(0, 5), (1, 5), (2, 9)}))
    assert [r[0] for r in together.where("shared").select("hour_start").collect()] == [NOON + dt.timedelta(hours=5)]


def test_history_takes_each_request_once(spark, odd_dir):
    once = daily.append_scored_history(spark, odd_dir).toPandas()
    again = daily.append_scored_history(spark, odd_dir)
    assert again.count() == len(once) == 9 * requests.records(spark, odd_dir).count()
    want = requests.family_verdicts(spark, odd_dir).toPandas().sort_values(["request_id", "family"], ignore_index=True)
    assert once.sort_values(["request_id", "family"], ignore_index=True)[["request_id", "family", "anomaly"]].equals(
        want[["request_id", "family", "anomaly"]]
    )
