"""Fitted detectors against plain numpy on the same minutes."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwatch.constants import FAMILIES
from tillwatch.operators import detect, fit
from tillwatch.operators.forest import average_path, fit_forest, forest_scorer
from tillwatch.plans import backtest, monitoring, series, training
from tillwatch.sources.models import load_detector_model, read_model_tables


@pytest.fixture(scope="module")
def minutes(spark, odd_dir):
    """The enriched minutes and, under the current model, their features as a matrix."""
    enriched = series.enriched_series(series.pivot_status_counts(spark, odd_dir)).cache()
    m = load_detector_model(spark, odd_dir)
    return enriched, features_of(enriched, m)


def features_of(enriched, m):
    return np.array([r["features"] for r in monitoring.series_features(enriched, m).select("features").collect()])


def test_moments_in_one_pass(spark):
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.normal(size=(300, 4)) + 1000, np.full(300, 0.1)])
    found = fit.moments(spark.createDataFrame([(r,) for r in x.tolist()], "z array<double>").repartition(5), "z", np.full(5, 998.0))
    assert found.rows == 300 and found.constant.tolist() == [False] * 4 + [True]
    np.testing.assert_allclose(found.mean, x.mean(axis=0))
    np.testing.assert_allclose(found.covariance[:4, :4], np.cov(x[:, :4], rowvar=False, bias=True), atol=1e-9)
    assert found.mean[4] == 0.1 and found.scale()[4] == 1


@pytest.mark.parametrize("spread, ddof", [("stddev_pop", 0), ("stddev_samp", 1)])
def test_element_moments_take_few_rows_per_task(spark, spread, ddof):
    x = np.column_stack([np.random.default_rng(3).normal(size=(300, 4)) + 1e6, np.full(300, 0.1)])
    rows = spark.createDataFrame([(r,) for r in x.tolist()], "z array<double>").repartition(5)
    found = fit.element_moments(rows, "z", 5, spread)
    aggregates = found._jdf.queryExecution().optimizedPlan().toString().count("stddev")
    found = found.orderBy("position").toPandas()
    np.testing.assert_allclose(found["mean"], x.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(found["spread"][:4], x[:, :4].std(axis=0, ddof=ddof), rtol=1e-9)
    assert found["spread"][4] == 0 and found["mean"][4] == 0.1 and set(found["rows"]) == {300}
    assert aggregates == 0  # one aggregate per element makes code too large to be compiled
    none = fit.element_moments(rows.limit(0), "z", 5, spread).toPandas()
    assert len(none) == 5 and set(none["rows"]) == {0} and none["mean"].isna().all()


def test_scores_do_not_depend_on_the_rows_scored_together(spark, odd_dir):
    m = load_detector_model(spark, odd_dir)
    x = m.center + m.scale * np.random.default_rng(5).normal(size=(2 * detect.ROWS_AT_ONCE + 7, len(m.features)))
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "i int, features array<double>").coalesce(1)
    found = detect.with_scores(rows, m, outputs=("error", "fam_flagged", "fam_first")).orderBy("i").toPandas()
    plain = detect.score_matrix(x, m)
    flags = plain["sigma_flag"] | plain["share_flag"]
    np.testing.assert_allclose(np.stack(found["error"]), plain["error"], rtol=1e-9, atol=1e-12)
    groups = [np.array(g) - 1 for g in detect.model_families(m).values()]
    assert np.stack(found["fam_flagged"]).tolist() == np.stack([flags[:, g].sum(axis=1) for g in groups], axis=1).tolist()
    first = [[next((int(p) + 1 for p in g if row[p]), 0) for g in groups] for row in flags]
    assert np.stack(found["fam_first"]).tolist() == first


def test_standardising_needs_no_components(spark, odd_dir):
    m = load_detector_model(spark, odd_dir)
    rows = spark.createDataFrame([((m.center + 2 * m.scale).tolist(),)], "features array<double>")
    found = detect.with_scores(rows, dataclasses.replace(m, loadings=m.loadings[:0]), outputs=("z",)).first()["z"]
    np.testing.assert_allclose(found, 2, atol=1e-6)


def test_scaler_components_and_thresholds(spark, odd_dir, minutes):
    m, x = load_detector_model(spark, odd_dir), minutes[1]
    scaler = training.fit_feature_scaler(spark, odd_dir).orderBy("position").toPandas()
    np.testing.assert_allclose(scaler["center"], x.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(scaler["scale"], np.where(x.std(axis=0) == 0, 1, x.std(axis=0)), rtol=1e-6)

    z = (x - m.center) / m.scale
    loadings = training.fit_pca(spark, odd_dir).orderBy("component", "position").toPandas()["loading"].to_numpy().reshape(12, -1)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    top = vectors[:, np.argsort(values)[::-1][:12]]
    np.testing.assert_allclose(loadings.T @ loadings, top @ top.T, atol=1e-6)

    error = (z - ((z - m.mu) @ m.loadings @ m.loadings.T + m.mu)) ** 2
    thresholds = training.fit_error_thresholds(spark, odd_dir).orderBy("position").toPandas()
    np.testing.assert_allclose(thresholds["err_mean"], error.mean(axis=0), rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(thresholds["err_std"], error.std(axis=0, ddof=1), rtol=1e-6, atol=1e-9)


def plain_flags(x, center, scale, loadings, mean, spread):
    """Which features of each row either rule flags; a spread of 0 leaves the sigma rule out."""
    z = (x - center) / scale
    error = (z - z @ loadings @ loadings.T) ** 2
    share = np.exp(error - error.max(axis=1, keepdims=True))
    sigma = (spread > 0) & ((error >= mean + 3 * spread) | (error <= mean - 3 * spread))
    return sigma | (share / share.sum(axis=1, keepdims=True) > 0.015)


def test_backtest_equals_plain_numpy(spark, odd_dir):
    enriched = series.enriched_series(series.pivot_status_counts(spark, odd_dir)).cache()
    earlier, later = enriched.where("bucket < '2025-03-31'"), enriched.where("bucket >= '2025-03-31'").orderBy("series_id", "bucket")
    current = load_detector_model(spark, odd_dir)
    pairs = np.array(earlier.select("approved", "denied").collect(), float)
    slope = np.cov(pairs.T)[0, 1] / pairs[:, 0].var(ddof=1)
    line = training.replace(current, reg_slope=slope, reg_intercept=pairs[:, 1].mean() - slope * pairs[:, 0].mean())
    x, judged = features_of(earlier, line), features_of(later, line)
    constant = x.min(axis=0) == x.max(axis=0)
    center, scale = np.where(constant, x[0], x.mean(axis=0)), np.where(constant, 1, x.std(axis=0))
    z = (x - center) / scale
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    loadings = np.where(constant[:, None], 0, vectors[:, np.argsort(values)[::-1][:12]])
    error = (z - z @ loadings @ loadings.T) ** 2
    flags = plain_flags(judged, center, scale, loadings, error.mean(axis=0), error.std(axis=0, ddof=1))
    days = [r["day"] for r in later.select(F.to_date("bucket").alias("day")).collect()]
    anomalous = {f: flags[:, np.array(p) - 1].any(axis=1) for f, p in current.family_positions().items()}

    verdicts = monitoring.series_verdicts(spark, odd_dir).where("bucket >= '2025-03-31'").orderBy("series_id", "bucket").toPandas()
    got = backtest.detector_backtest(spark, odd_dir).collect()
    assert {(r["day"], r["family"]) for r in got} == {(d, f) for d in set(days) for f in FAMILIES} and len(got) == 9 * len(set(days))
    for r in got:
        of_day = np.array([d == r["day"] for d in days])
        old = verdicts[verdicts.family == r["family"]].anomaly.to_numpy(bool)
        new = anomalous[r["family"]]
        assert (r["minutes"], r["current_flagged"], r["candidate_flagged"], r["both_flagged"]) == (
            of_day.sum(), (of_day & old).sum(), (of_day & new).sum(), (of_day & old & new).sum()
        )
    assert load_detector_model(spark, odd_dir).version == current.version == read_model_tables(spark, odd_dir)[1].agg(F.max("model_version")).first()[0]


def test_the_forest_isolates_a_planted_outlier(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=3).tolist()) for k in range(150)] + [(999, [30.0, -30.0, 30.0])]
    table = spark.createDataFrame(rows, "id long, features array<double>")
    nodes = fit_forest(table, ["id"]).toPandas()
    scores = table.select("id", forest_scorer(nodes)(F.col("features")).alias("s")).select("id", "s.*").toPandas()
    assert scores.sort_values("score").id.iloc[-1] == 999
    np.testing.assert_allclose(scores.score, 2 ** (-scores.path_length / average_path(151)))
    assert abs(scores.score.median() - 0.5) < 0.1


def test_agreement_of_the_detectors(spark, odd_dir):
    first, again = (sorted(map(tuple, backtest.forest_vs_pca_agreement(spark, odd_dir).collect())) for _ in range(2))
    assert first == again
    marked = monitoring.annotated_counts(spark, odd_dir).where("anomaly_failed + anomaly_denied + anomaly_reversed + anomaly_approved + anomaly_refunded > 0")
    per_day = {r["day"]: r["count"] for r in marked.groupBy(F.to_date("bucket").alias("day")).count().collect()}
    for day, minutes, pca, forest, both in first:
        assert pca == per_day.get(day, 0) and both <= min(pca, forest) and pca + forest - both <= minutes
    assert sum(r[3] for r in first)


def test_stored_features_are_evaluated_apart_from_their_stage(spark, tiny_dir):
    plan = monitoring.series_feature_vectors(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython [unchanged(array(" in plan


def test_candidates_of_a_tree_are_drawn_within_compiled_code(spark):
    rows = spark.range(9).select("id", F.array(F.col("id").cast("double")).alias("features"))
    plan = fit_forest(rows, ["id"], trees=2, sample=2)._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan
