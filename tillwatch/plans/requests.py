"""Jobs over the scoring-request log: decode, build features, score, explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import ALERT_MESSAGE, APPROVED_EPSILON, CHART_FAMILIES, OTHER_STATUSES, SHARE_THRESHOLD, SIGMA_K
from tillwatch.functions.timeparts import utc_date, utc_minute_start
from tillwatch.operators import detect
from tillwatch.operators import features as feat
from tillwatch.operators.incidents import warnings
from tillwatch.sources.models import DetectorModel, load_detector_model
from tillwatch.sources.requests import decode_requests, read_score_requests, rejected_requests, valid_records
from tillwatch.sources.sinks import append_outbox, record_run, replace_table
from tillwatch.workspace import cut_lineage, table_dir

INFO_DICT_TYPE = "map<string,struct<anomaly:boolean,value:double,pct:double>>"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its typed record and rejection reason (null when valid)."""
    return decode_requests(read_score_requests(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid request records, one per distinct request_id."""
    return valid_records(decoded(spark, data_dir))


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodes the request log into typed records; unreadable requests go to the quarantine.

    Bodies are decoded once into a table partitioned by outcome ('ok',
    'bad_json', 'bad_field'); the valid records and the quarantine are its
    partitions, and their counts go to the run log.
    """
    path = table_dir(spark, data_dir, "requests_decoded")
    out = decoded(spark, data_dir).withColumn("outcome", F.coalesce(F.col("reason"), F.lit("ok")))
    table = replace_table(out, path, ["outcome"])
    valid = valid_records(table.where(F.col("outcome") == "ok"))
    quarantine = rejected_requests(table.where(F.col("outcome") != "ok"))
    replace_table(quarantine, table_dir(spark, data_dir, "requests_quarantine"))
    record_run(spark, data_dir, "parse_score_requests", {"valid": valid.count(), "rejected": quarantine.count()})
    return valid


def status_totals_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the total and each non-approved status as a percentage of it."""
    rec = records(spark, data_dir)
    return rec.select(
        "request_id", feat.total().alias("total"), *[feat.status_pct(s).alias(f"{s}_pct") for s in OTHER_STATUSES]
    )


def approved_ratios(spark: SparkSession, data_dir: str, epsilon: float = APPROVED_EPSILON) -> DataFrame:
    """Per request, each non-approved count over approvals plus a small epsilon."""
    rec = records(spark, data_dir)
    return rec.select("request_id", *[feat.approved_ratio(s, epsilon).alias(f"{s}_approved") for s in OTHER_STATUSES])


def status_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the square and square root of each non-approved count."""
    rec = records(spark, data_dir)
    return rec.select(
        "request_id",
        *[feat.square(s).alias(f"{s}_sqr") for s in OTHER_STATUSES],
        *[feat.square_root(s).alias(f"{s}_sqroot") for s in OTHER_STATUSES],
    )


def hour_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, 24 hour-of-day indicator columns."""
    rec = records(spark, data_dir)
    from tillwatch.constants import HOUR_COLUMNS

    return rec.select("request_id", *[feat.hour_indicator(h).alias(n) for h, n in enumerate(HOUR_COLUMNS)])


def model(spark: SparkSession, data_dir: str) -> DetectorModel:
    return load_detector_model(spark, data_dir)


def with_features(df: DataFrame, m: DetectorModel) -> DataFrame:
    """Adds the model-ordered ``features`` array and ``model_version``."""
    return df.withColumn("model_version", F.lit(m.version).cast("long")).withColumn(
        "features", feat.feature_array(list(m.features), m.reg_slope, m.reg_intercept)
    )


def request_features(spark: SparkSession, data_dir: str, m: DetectorModel | None = None) -> DataFrame:
    m = m or model(spark, data_dir)
    return with_features(records(spark, data_dir), m)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 87 features in model order for every valid request."""
    return request_features(spark, data_dir).select("request_id", "series_id", "bucket", "model_version", "features")


def scored_requests(spark: SparkSession, data_dir: str, outputs=("error", "share", "sigma_flag", "share_flag"), m: DetectorModel | None = None) -> tuple[DataFrame, DetectorModel]:
    """Valid requests with their features and the requested score arrays."""
    m = m or model(spark, data_dir)
    return detect.with_scores(request_features(spark, data_dir, m), m, outputs=outputs), m


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's features standardised with the current scaler."""
    df, _ = scored_requests(spark, data_dir, outputs=("z",))
    return df.select("request_id", "z")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's component scores."""
    df, _ = scored_requests(spark, data_dir, outputs=("t",))
    return df.select("request_id", "t")


def pca_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's standardised features rebuilt from its component scores."""
    df, _ = scored_requests(spark, data_dir, outputs=("z_hat",))
    return df.select("request_id", "z_hat")


def reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and feature position, the squared reconstruction error."""
    df, m = scored_requests(spark, data_dir, outputs=("error",))
    return detect.explode_features(df, m, ["request_id"], columns=("error",))


def error_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the softmax of its 87 errors."""
    df, _ = scored_requests(spark, data_dir, outputs=("share",))
    return df.select("request_id", "share")


def sigma_rule_flags(spark: SparkSession, data_dir: str, k: float = SIGMA_K) -> DataFrame:
    """Per request and feature, whether the error lies on or beyond k training deviations."""
    m = model(spark, data_dir)
    df, _ = scored_requests(spark, data_dir, outputs=("error", "sigma_flag"), m=m)
    long = detect.explode_features(df, m, ["request_id"], columns=("error", "sigma_flag"))
    return _with_thresholds(long, m).select(
        "request_id", "position", "feature", "error", "err_mean", "err_std", "sigma_flag"
    )


def _with_thresholds(long: DataFrame, m: DetectorModel) -> DataFrame:
    """Adds each position's err_mean and err_std from the model's fixed-size arrays."""
    means = F.array(*[F.lit(float(v)) for v in m.err_mean])
    stds = F.array(*[F.lit(float(v)) for v in m.err_std])
    return long.withColumn("err_mean", means[F.col("position") - 1]).withColumn("err_std", stds[F.col("position") - 1])


def share_rule_flags(spark: SparkSession, data_dir: str, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Per request and feature, whether the error share exceeds the threshold."""
    m = model(spark, data_dir)
    df, _ = scored_requests(spark, data_dir, outputs=("share", "share_flag"), m=m)
    return detect.explode_features(df, m, ["request_id"], columns=("share", "share_flag"))


def feature_anomalies(df: DataFrame, m: DetectorModel, keys: list[str]) -> DataFrame:
    """Per key and position: feature, family, error, share, anomaly and the rule that fired."""
    long = detect.explode_features(df, m, keys)
    return long.select(
        *keys,
        "position",
        "feature",
        F.substring_index(F.col("feature"), "_", 1).alias("family"),
        "error",
        "share",
        (F.col("sigma_flag") | F.col("share_flag")).alias("anomaly"),
        F.when(F.col("sigma_flag"), F.lit("sigma")).when(F.col("share_flag"), F.lit("share")).alias("rule"),
    )


def detect_feature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request scored: per feature error, share, flag and rule."""
    df, m = scored_requests(spark, data_dir)
    return feature_anomalies(df, m, ["request_id", "series_id", "bucket"])


def verdict_rows(df: DataFrame, m: DetectorModel, keys: list[str], mode: str = "any") -> DataFrame:
    """Nine family verdict rows per scored row (a narrow explode)."""
    return df.select(*keys, F.inline(detect.family_verdicts(m, mode)))


def family_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and family: anomalous if any feature is, with the last feature's error and share."""
    df, m = scored_requests(spark, data_dir)
    return verdict_rows(df, m, ["request_id"])


def family_verdicts_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and family, decided by the family's last feature alone."""
    df, m = scored_requests(spark, data_dir)
    return verdict_rows(df, m, ["request_id"], mode="last").drop("flagged")


def anomaly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the anomalous families in order of their first flagged feature."""
    df, m = scored_requests(spark, data_dir)
    return df.select("request_id", detect.anomaly_types(m).alias("types")).withColumn(
        "types_text", F.array_join("types", ",")
    )


def documents(df: DataFrame, m: DetectorModel) -> DataFrame:
    """Adds info_dict, anomalies_dataframe and the JSON document to scored rows."""
    return (
        df.withColumn("info_dict", detect.info_dict(m))
        .withColumn("anomalies_dataframe", detect.share_map(m))
        .withColumn("document", F.to_json(F.struct("info_dict", "anomalies_dataframe")))
    )


def verdict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the nested result document: family verdicts and every feature's share."""
    df, m = scored_requests(spark, data_dir)
    return documents(df, m).select("request_id", "info_dict", "anomalies_dataframe", "document")


def flags_from_documents(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Reads the chart's five family flags back out of JSON documents; a bad document gives nulls."""
    parsed = F.from_json(F.col("document"), f"struct<info_dict:{INFO_DICT_TYPE}>")
    info = parsed["info_dict"]
    return docs.select(
        *keys,
        *[F.try_element_at(info, F.lit(f))["anomaly"].cast("int").alias(f"anomaly_{f}") for f in CHART_FAMILIES],
    )


def family_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five family flags as 0/1 columns, read back from the verdict documents."""
    return flags_from_documents(verdict_documents(spark, data_dir), ["request_id"])


def request_scoring(spark: SparkSession, data_dir: str, m: DetectorModel | None = None) -> DataFrame:
    """Scores every logged request end to end and writes the verdict documents as JSON lines.

    Decodes bodies (once or twice encoded), quarantines unreadable requests,
    validates the current model unless given another (such as a newly trained
    one), and returns one document per valid request.
    """
    m = m or model(spark, data_dir)
    valid = parse_score_requests(spark, data_dir)
    scored = detect.with_scores(with_features(valid, m), m)
    out = documents(scored, m).withColumn("anomaly_types", detect.anomaly_types(m)).select(
        "request_id", "series_id", "bucket", "info_dict", "anomalies_dataframe", "anomaly_types", "document"
    )
    path = table_dir(spark, data_dir, "request_verdicts")
    table = replace_table(out, path)
    table.select("request_id", "document").write.mode("overwrite").json(table_dir(spark, data_dir, "request_documents"))
    return table


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per UTC minute of arrival with anomalous requests; appended to the alert outbox.

    The outbox logs what was sent, one row per minute: minutes already in it are
    not added again, so a rerun adds no duplicates.  The returned digests count
    all requests, also those that came after their minute was sent.
    """
    df, m = scored_requests(spark, data_dir, outputs=("fam_first",))
    digests = warnings(df, utc_minute_start(F.col("received_at")), list(detect.model_families(m)), ALERT_MESSAGE, "requests")
    return append_outbox(spark, table_dir(spark, data_dir, "alert_outbox"), digests)


def rule_fire_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, family and rule: flagged (request, feature) pairs and distinct requests."""
    long = detect_feature_anomalies(spark, data_dir).where(F.col("anomaly"))
    return long.groupBy(utc_date(F.col("bucket")).alias("day"), "family", "rule").agg(
        F.count(F.lit(1)).alias("flags"), F.countDistinct("request_id").alias("requests")
    )
