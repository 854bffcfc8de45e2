"""Scoring requests: decode logged JSON bodies into typed minute records.

A body is parsed with Spark's JSON-to-variant parser; when the result is a JSON
string (the client encoded the record twice) its content is parsed once more.
Because a variant keeps each value's JSON type, a count given as a string or a
number with a fraction is told apart from a JSON integer without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import ROLLING_COLUMNS, STATUSES
from tillwatch.functions.labels import is_valid_minute_label, minute_bucket, minute_of_label
from tillwatch.sources.schemas import SCORE_REQUESTS_SCHEMA
from tillwatch.workspace import read_table

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")

RECORD_COLUMNS = [
    "request_id",
    "received_at",
    "series_id",
    "bucket",
    *STATUSES,
    *ROLLING_COLUMNS,
]


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw request log, read with its explicit schema."""
    return read_table(spark, data_dir, "score_requests", SCORE_REQUESTS_SCHEMA)


def parse_whole(text: Column) -> Column:
    """The JSON value that is all of ``text``, as a variant; null when anything follows it.

    The parser stops after the first value, so the text is parsed once inside an
    array and once inside an object: whatever could end one of them early, or
    add to it, breaks the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def decode_body(body: Column) -> Column:
    """The record as a variant: the body parsed, and parsed again if it held a JSON string."""
    first = parse_whole(body)
    return F.when(
        F.schema_of_variant(first) == "STRING",
        parse_whole(F.variant_get(first, "$", "string")),
    ).otherwise(first)


REQUIRED_KEYS = ("series_id", "day", "time", *STATUSES, *ROLLING_COLUMNS)

# The record's required keys as a struct of variants: extracted from the record once.
FIELDS_TYPE = "struct<" + ",".join(f"{k}:variant" for k in REQUIRED_KEYS) + ">"


_INT = "(" + "|".join(INTEGER_TYPES) + ")"
_NUM = "(" + "|".join(NUMBER_TYPES) + r"|DECIMAL\([0-9]+,[0-9]+\))"

# JSON types of the required keys in order: an integer series_id, string day
# and time, seven integer counts and 30 numbers.  A missing key drops out of
# the signature, so it cannot match.
SIGNATURE_PATTERN = (
    "^" + _INT + r"\|STRING\|STRING" + r"(\|" + _INT + "){%d}" % len(STATUSES)
    + r"(\|" + _NUM + "){%d}$" % len(ROLLING_COLUMNS)
)


def _json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _value(field: Column, type_name: str) -> Column:
    return F.try_variant_get(field, "$", type_name)


def decode_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct request_id with its typed record and ``reason``.

    ``reason`` is null for a valid record, 'bad_json' when the body is null,
    undecodable or not an object, and 'bad_field' when a required key is
    missing or of the wrong JSON type, a count is negative, the day is not a
    'YYYY-MM-DD' date or the time is not a valid minute label.  Copies of a
    request are dropped before decoding, so each request is decoded once;
    streams pass ``dedupe=False`` and drop copies with watermarked state instead.
    """
    once = requests.dropDuplicates(["request_id"]) if dedupe else requests
    rec = decode_body(F.col("body"))
    step1 = once.select("request_id", "received_at", "body", rec.alias("_rec"))
    step2 = step1.select(
        "request_id",
        "received_at",
        "body",
        F.coalesce(F.schema_of_variant("_rec").startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        F.try_variant_get("_rec", "$", FIELDS_TYPE).alias("_f"),
    )
    f = {k: F.col(f"_f.{k}") for k in REQUIRED_KEYS}
    day_text = _value(f["day"], "string")
    time_text = _value(f["time"], "string")
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    signature = F.concat_ws("|", *[_json_type(f[k]) for k in REQUIRED_KEYS])
    all_ok = F.coalesce(
        signature.rlike(SIGNATURE_PATTERN)
        & day_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & day.isNotNull()
        & is_valid_minute_label(time_text)
        & (F.least(*[_value(f[s], "bigint") for s in STATUSES]) >= 0),
        F.lit(False),
    )
    reason = F.when(~F.col("_is_object"), F.lit("bad_json")).when(~all_ok, F.lit("bad_field"))
    minute = minute_of_label(time_text)
    typed = [
        _value(f["series_id"], "bigint").alias("series_id"),
        minute_bucket(day, minute).alias("bucket"),
        *[_value(f[s], "bigint").alias(s) for s in STATUSES],
        *[_value(f[c], "double").alias(c) for c in ROLLING_COLUMNS],
    ]
    return step2.select("request_id", "received_at", "body", reason.alias("reason"), *typed)


def valid_records(decoded: DataFrame) -> DataFrame:
    """The valid requests of ``decode_requests`` in the record layout."""
    return decoded.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_requests(decoded: DataFrame) -> DataFrame:
    """The requests that cannot be read, with request_id, received_at, body and reason."""
    return decoded.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")
