"""Explicit schemas of the input tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUS_COUNTS_SCHEMA = StructType(
    [
        StructField("series_id", LongType()),
        StructField("day", DateType()),
        StructField("time", StringType()),
        StructField("status", StringType()),
        StructField("count", LongType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

CHECKOUT_EVENTS_SCHEMA = StructType(
    [
        StructField("checkout_id", LongType()),
        StructField("series_id", LongType()),
        StructField("ts", TimestampType()),
    ]
)

CHECKOUTS_SCHEMA = StructType(
    [
        StructField("series_id", LongType()),
        StructField("day", DateType()),
        StructField("time", StringType()),
        StructField("today", LongType()),
        StructField("yesterday", LongType()),
        StructField("same_day_last_week", LongType()),
        StructField("avg_last_week", DoubleType()),
        StructField("avg_last_month", DoubleType()),
    ]
)

DETECTOR_FEATURES_SCHEMA = StructType(
    [
        StructField("model_version", LongType()),
        StructField("position", IntegerType()),
        StructField("feature", StringType()),
        StructField("center", DoubleType()),
        StructField("scale", DoubleType()),
        StructField("mu", DoubleType()),
        StructField("loadings", ArrayType(DoubleType())),
        StructField("err_mean", DoubleType()),
        StructField("err_std", DoubleType()),
    ]
)

DETECTOR_MODELS_SCHEMA = StructType(
    [
        StructField("model_version", LongType()),
        StructField("trained_at", TimestampType()),
        StructField("n_components", IntegerType()),
        StructField("reg_slope", DoubleType()),
        StructField("reg_intercept", DoubleType()),
        StructField("training_rows", LongType()),
    ]
)
