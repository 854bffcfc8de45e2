"""Request streams lose nothing, trained models can be used, and the latest views equal a full scoring."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillwatch.operators.series import latest_per_series
from tillwatch.plans import monitoring, training
from tillwatch.sources.models import load_detector_model
from tillwatch.sources.requests import decode_requests


def test_text_after_a_json_value_is_bad_json(spark):
    tails = ["", " ", " junk", '{"a":1}', ',{"a":1}', '] {"b":2}', '} {"b":2}', ',"x":1']
    rows = [(k, None, '{"a":1}' + t) for k, t in enumerate(tails)]
    rows += [(100 + k, None, '"{\\"a\\":1}' + t.replace('"', '\\"') + '"') for k, t in enumerate(tails)]
    got = decode_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string"))
    assert {r["request_id"] for r in got.where("reason = 'bad_field'").collect()} == {0, 1, 100, 101}
    assert got.where("reason = 'bad_json'").count() == len(rows) - 4


def test_each_training_stores_the_next_version_for_use(spark, odd_dir):
    current = load_detector_model(spark, odd_dir)
    versions = []
    for _ in range(2):
        rows = training.detector_training(spark, odd_dir)
        assert rows.count() == 87
        versions.append(rows.first()["model_version"])
    assert versions == [current.version + 1, current.version + 2]
    assert [training.load_trained_model(spark, odd_dir, v).version for v in (*versions, None)] == [*versions, versions[-1]]


def test_latest_rows_equal_those_of_a_full_scoring(spark, tiny_dir):
    order = ["series_id", "recency"]
    full = latest_per_series(monitoring.annotated_counts(spark, tiny_dir), 30).select(*monitoring.LATEST_COLUMNS)
    latest = monitoring.latest_rows(spark, tiny_dir, 30)
    tables = [df.withColumn("bucket", F.col("bucket").cast("string")).toPandas().sort_values(order, ignore_index=True) for df in (full, latest)]
    pd.testing.assert_frame_equal(*tables)
