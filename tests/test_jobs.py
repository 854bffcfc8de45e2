"""Properties of the series, model and streaming jobs on small tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillwatch.constants import ROLLING_COLUMNS, STATUSES
from tillwatch.operators import fit
from tillwatch.operators.rolling import rolling_statistics
from tillwatch.plans import daily, merge, series
from tillwatch.sources.requests import decode_requests, valid_records
from tillwatch.workspace import checkpoint_dir


def _sorted(df):
    return df.toPandas().sort_values(["series_id", "bucket"]).reset_index(drop=True)


def test_rolling_does_not_depend_on_chunk_size(spark, odd_dir):
    wide = series.pivot_status_counts(spark, odd_dir).cache()
    small = _sorted(rolling_statistics(wide, chunk_rows=16))
    large = _sorted(rolling_statistics(wide, chunk_rows=1 << 20))
    pd.testing.assert_frame_equal(small, large)


def test_rolling_matches_pandas_on_a_built_series(spark):
    # A made-up series for the test: 40 minutes with gaps, a constant status and a repeated value.
    rng = np.random.default_rng(3)
    minutes = np.sort(rng.choice(np.arange(300), size=40, replace=False))
    rows = []
    for i, m in enumerate(minutes):
        counts = {s: int(rng.integers(0, 9)) for s in STATUSES}
        counts["refunded"] = 2
        rows.append((1, pd.Timestamp("2025-03-03") + pd.Timedelta(minutes=int(m)), int(m), *[counts[s] for s in STATUSES]))
    pdf = pd.DataFrame(rows, columns=["series_id", "bucket", "minute_of_day", *STATUSES])
    got = _sorted(rolling_statistics(spark.createDataFrame(pdf), chunk_rows=16))
    r = pdf.sort_values("bucket").reset_index(drop=True)
    for s in STATUSES[1:]:
        want_sum = r[s].rolling(15).sum().fillna(0.0)
        want_min = r[s].rolling(15).min().fillna(0.0)
        np.testing.assert_allclose(got[f"{s}_roll30_cumsum"], want_sum)
        np.testing.assert_allclose(got[f"{s}_roll30_min"], want_min)
        corr = r[s].rolling(15).corr(r["approved"])
        corr = corr.where(np.isfinite(corr), 0.0).fillna(0.0)
        np.testing.assert_allclose(got[f"{s}_approved_roll30_corr"], corr, atol=1e-12)
    assert (got["refunded_approved_roll30_corr"] == 0.0).all()
    assert (got.loc[:13, list(ROLLING_COLUMNS)] == 0.0).all().all()


def test_frames_reach_back_over_chunks_with_few_rows(spark):
    times = pd.date_range("2025-03-03", periods=60, freq="7min")  # two or three rows in each chunk of 16 minutes
    rows = pd.DataFrame({"series_id": 1, "bucket": times, "minute_of_day": 0, **{s: np.arange(60) % (i + 3) for i, s in enumerate(STATUSES)}})
    wide = spark.createDataFrame(pd.concat([rows, rows.head(9).assign(series_id=2)]))
    got = _sorted(rolling_statistics(wide, chunk_rows=16))
    pd.testing.assert_frame_equal(got, _sorted(rolling_statistics(wide, chunk_rows=1 << 20)))
    want = rows["denied"].rolling(15).sum().fillna(0)
    assert got["denied_roll30_cumsum"].tolist() == want.tolist() + [0.0] * 9


def test_records_are_written_once_and_compressed(spark, tiny_dir):
    got = series.encode_enriched_records(spark, tiny_dir)
    want = series.encode_records(series.enriched_series(series.pivot_status_counts(spark, tiny_dir)))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    files = [f for f in got.inputFiles()]
    assert files and all("enriched_records_jsonl" in f and f.endswith(".gz") for f in files)


def test_statistics_store_no_copy_of_the_minutes(spark, tiny_dir):
    def stored():
        return sum(len(files) for _, _, files in os.walk(checkpoint_dir(spark).removeprefix("file:")))

    before = stored()
    series.enriched_series(series.pivot_status_counts(spark, tiny_dir)).count()
    assert stored() == before


def test_great_counts_do_not_overflow_the_frames(spark):
    # Made-up counts whose squares' sums exceed 64 bits.
    rows = [(1, i, 3_000_000_000 + i % 2, 3_000_000_000 + i % 2) for i in range(40)]
    wide = spark.createDataFrame(rows, "series_id long, i long, approved long, denied long").select(
        "series_id", F.timestamp_seconds(F.col("i") * 60).alias("bucket"), "approved", "denied"
    )
    got = _sorted(rolling_statistics(wide, statuses=("denied",)))
    np.testing.assert_allclose(got["denied_approved_roll30_corr"][14:], 1.0)


def test_late_merge_equals_full_build(spark, odd_dir):
    got = merge.late_count_merge(spark, odd_dir, cutoff="2025-03-20 00:00:00")
    again = merge.late_count_merge(spark, odd_dir, cutoff="2025-03-20 00:00:00")
    want = series.enriched_series(series.pivot_status_counts(spark, odd_dir))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.count() == want.count()


def test_late_merge_with_an_earlier_cutoff_changes_nothing(spark, tiny_dir):
    want = _sorted(series.enriched_series(series.pivot_status_counts(spark, tiny_dir)))
    for cutoff in ("2025-04-01 00:00:00", "2025-03-20 00:00:00"):
        got = _sorted(merge.late_count_merge(spark, tiny_dir, cutoff))
        pd.testing.assert_frame_equal(got[want.columns], want, atol=1e-9)


def test_late_merge_takes_in_new_rows_received_before_a_later_cutoff(spark, tiny_dir, tmp_path):
    raw = pq.read_table(os.path.join(tiny_dir, "status_counts.parquet")).sort_by("received_at")
    table = tmp_path / "status_counts.parquet"
    table.mkdir()
    half = raw.num_rows // 2
    pq.write_table(raw.slice(0, half), table / "part-0.parquet")
    merge.late_count_merge(spark, str(tmp_path), "2025-03-20 00:00:00")
    pq.write_table(raw.slice(half), table / "part-1.parquet")
    pq.write_table(raw.slice(half, 5), table / "part-2.parquet")  # repeated rows count again
    for _ in range(2):
        got = _sorted(merge.late_count_merge(spark, str(tmp_path), "2030-01-01 00:00:00"))
        want = _sorted(series.enriched_series(series.pivot_status_counts(spark, str(tmp_path))))
        pd.testing.assert_frame_equal(got[want.columns], want, atol=1e-9)


def test_running_an_older_day_keeps_newer_monitoring_rows(spark, odd_dir):
    from tillwatch.workspace import table_dir

    tables = []
    for day in ("2025-04-06", "2025-03-20"):
        daily.daily_monitoring_run(spark, odd_dir, day)
        rows = spark.read.parquet(table_dir(spark, odd_dir, "monitor_latest")).toPandas()
        tables.append(rows.sort_values(["series_id", "recency"], ignore_index=True))
    newest = [t.groupby("series_id").bucket.max() for t in tables]
    assert (newest[1][newest[0].index] == newest[0]).all()
    assert tables[0].groupby("series_id").size().max() == 120


def test_encoded_records_decode_to_the_same_values(spark, tiny_dir):
    enriched = series.enriched_series(series.pivot_status_counts(spark, tiny_dir))
    encoded = series.encode_records(enriched)
    as_requests = encoded.select(
        F.monotonically_increasing_id().alias("request_id"), F.current_timestamp().alias("received_at"), F.col("record").alias("body")
    )
    decoded = valid_records(decode_requests(as_requests))
    assert decoded.count() == enriched.count()
    cols = ["series_id", "bucket", *STATUSES, *ROLLING_COLUMNS]
    assert decoded.select(*cols).exceptAll(enriched.select(*cols)).count() == 0


def test_components_match_numpy():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))
    cov = np.cov(x, rowvar=False, bias=True)
    vectors, values = fit.principal_components(cov, 3)
    w, v = np.linalg.eigh(cov)
    top = v[:, np.argsort(w)[::-1][:3]]
    np.testing.assert_allclose(vectors @ vectors.T, top @ top.T, atol=1e-10)
    np.testing.assert_allclose(values, np.sort(w)[::-1][:3])
    for c in range(3):
        assert vectors[np.argmax(np.abs(vectors[:, c])), c] > 0
