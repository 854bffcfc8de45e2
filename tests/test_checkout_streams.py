"""Live outage alerts on small made-up sales, with restarts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillwatch.streaming import checkouts

START = pd.Timestamp("2025-01-01")


def made_up_sales():
    """Eight sales every hour from 8h to 19h for 40 days: terminal 1 stops for three hours, 2 for good, 3 starts late."""
    rows = []
    for day in range(40):
        for hour in range(8, 20):
            at = START + pd.Timedelta(days=day, hours=hour)
            for series_id, sells in ((1, not (day == 33 and 12 <= hour < 15)), (2, day < 35), (3, day >= 25)):
                rows += [(series_id, at + pd.Timedelta(minutes=7 * k)) for k in range(8) if sells]
    rows = [(number, series_id, ts) for number, (series_id, ts) in enumerate(rows)]
    return rows + rows[-3:] + [(len(rows), 1, None)]


def expected(sales):
    """The outages up to the last hour that closed, from a table with a column for every hour."""
    known = pd.DataFrame(sales, columns=["checkout_id", "series_id", "ts"]).dropna().drop_duplicates()
    closed = int((known.ts.max() - pd.Timedelta(minutes=10) - START) // pd.Timedelta(hours=1))
    found = set()
    for series_id, rows in known.groupby("series_id"):
        hour = ((rows.ts - START) // pd.Timedelta(hours=1)).to_numpy()
        counts = np.bincount(hour, minlength=closed + 1)
        for h in range((hour.min() // 24 + 28) * 24, closed):
            usual = np.mean([counts[h - 24 * k] for k in range(1, 29)])
            if usual >= 5 and 100 * (counts[h] - usual) / usual <= -80:
                found.add((series_id, (START + pd.Timedelta(hours=h)).date(), h % 24, int(counts[h]), round(usual, 9)))
    return found


def test_silent_terminals_are_reported_once_also_after_restarts(spark, tmp_path):
    sales = made_up_sales()
    table = sorted(sales, key=lambda r: (r[2] is None, r[2], r[0]))
    landing, folder = tmp_path / "sales", lambda name: str(tmp_path / name)
    landing.mkdir()
    step = -(-len(table) // 5)
    for part in range(5):
        frame = pd.DataFrame(table[part * step : (part + 1) * step], columns=["checkout_id", "series_id", "ts"])
        frame.astype({"ts": "datetime64[us]"}).to_parquet(landing / f"part-{part}.parquet")
        checkouts.run_hour_sales(spark, str(landing), folder("hours"), folder("hours-checkpoint"))
        alerts = checkouts.run_checkout_outages(spark, folder("hours"), folder("alerts"), folder("alerts-checkpoint"))
    got = [(r["series_id"], r["day"], r["hour"], r["sales"], round(r["avg_last_month"], 9)) for r in alerts.collect()]
    want = expected(sales)
    assert len(got) == len(set(got)) and set(got) <= want
    last = max(day_hour[1:3] for day_hour in want)
    assert {r for r in want if r[1:3] < last} <= set(got)
    assert {(1, START.date() + pd.Timedelta(days=33), h) for h in (12, 13, 14)} <= {r[:3] for r in got}
    assert any(r[0] == 2 for r in got)


def test_no_sales_give_no_alerts(spark, tmp_path):
    spark.createDataFrame([], checkouts.CHECKOUT_EVENTS_SCHEMA).write.parquet(str(tmp_path / "checkout_events.parquet"))
    assert checkouts.stream_checkout_outages(spark, str(tmp_path)).count() == 0
