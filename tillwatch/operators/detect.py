"""PCA reconstruction-error detector: errors, shares, rules and family verdicts.

The matrix work (scale, project onto k components, reconstruct, square the
error, softmax) runs as one Arrow UDF over the feature array, whose values numpy
reads and writes as whole matrices, without an object per row:
numpy does an (rows x 87) by (87 x k) product per batch, which Spark's
interpreted array functions would do element by element.  The model's arrays
(87 x k doubles) travel inside the UDF's closure; their size is fixed by the
validated model.  Rules and family verdicts are then plain column expressions
over the per-row arrays, so scoring never shuffles.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from tillwatch.constants import FAMILIES, SHARE_THRESHOLD, SIGMA_K
from tillwatch.sources.models import DetectorModel

SCORE_FIELDS = {
    "fam_anomaly": BooleanType(),
    "fam_value": DoubleType(),
    "fam_pct": DoubleType(),
    "fam_flagged": IntegerType(),
    "fam_first": IntegerType(),
    "z": DoubleType(),
    "t": DoubleType(),
    "z_hat": DoubleType(),
    "error": DoubleType(),
    "share": DoubleType(),
    "sigma_flag": BooleanType(),
    "share_flag": BooleanType(),
}


#: Rows scored together: few enough for their matrices to stay in a processor's cache.
ROWS_AT_ONCE = 500


def softmax_rows(err: np.ndarray) -> np.ndarray:
    """Row-wise softmax, finite for any magnitude (the row maximum is subtracted first)."""
    if err.shape[0] == 0:
        return err.copy()
    shifted = np.exp(err - err.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def score_matrix(
    x: np.ndarray,
    model: DetectorModel,
    k_sigma: float = SIGMA_K,
    share_threshold: float = SHARE_THRESHOLD,
) -> dict[str, np.ndarray]:
    """Scores a (rows x 87) feature matrix; every output is a (rows x width) array."""
    z = (x - model.center) / model.scale
    t = (z - model.mu) @ model.loadings
    z_hat = t @ model.loadings.T + model.mu
    err = (z - z_hat) ** 2
    share = softmax_rows(err)
    hi = model.err_mean + k_sigma * model.err_std
    lo = model.err_mean - k_sigma * model.err_std
    return {
        "z": z,
        "t": t,
        "z_hat": z_hat,
        "error": err,
        "share": share,
        "sigma_flag": (err >= hi) | (err <= lo),
        "share_flag": share > share_threshold,
    }


def scorer(model: DetectorModel, outputs=("error", "share", "sigma_flag", "share_flag"), k_sigma: float = SIGMA_K, share_threshold: float = SHARE_THRESHOLD):
    """An Arrow UDF mapping a features array to a struct of the requested score arrays.

    The UDF's closure holds only numpy arrays and numbers, so executors need
    nothing but numpy and Arrow to run it.
    """
    schema = StructType([StructField(name, ArrayType(SCORE_FIELDS[name])) for name in outputs])
    center, scale, mu, loadings = model.center, model.scale, model.mu, model.loadings
    hi = model.err_mean + k_sigma * model.err_std
    lo = model.err_mean - k_sigma * model.err_std
    width = len(model.features)
    wanted = tuple(outputs)
    threshold = float(share_threshold)
    groups = [np.array(idx, dtype=int) - 1 for idx in model_families(model).values()]
    last = np.array([g[-1] for g in groups], dtype=int)
    member = np.zeros((width, len(groups)))  # 1 where the feature belongs to the family
    for i, g in enumerate(groups):
        member[g, i] = 1

    def matrix_rows(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(values).ravel()))

    def scores(x: np.ndarray) -> list[np.ndarray]:
        z = (x - center) / scale
        if wanted == ("z",):
            return [z]
        t = (z - mu) @ loadings
        z_hat = t @ loadings.T + mu
        err = (z - z_hat) ** 2
        result = {"z": z, "t": t, "z_hat": z_hat, "error": err}
        if result.keys() >= set(wanted):
            return [result[name] for name in wanted]
        if len(err):
            e = np.exp(err - err.max(axis=1, keepdims=True))
            share = e / e.sum(axis=1, keepdims=True)
        else:
            share = err.copy()
        result |= {"share": share, "sigma_flag": (err >= hi) | (err <= lo), "share_flag": share > threshold}
        if any(name.startswith("fam_") for name in wanted):
            flags = result["sigma_flag"] | result["share_flag"]
            result["fam_flagged"] = (flags.astype(float) @ member).astype(np.int32)
            result["fam_anomaly"] = result["fam_flagged"] > 0
            result["fam_value"] = err[:, last]
            result["fam_pct"] = share[:, last]
            if "fam_first" in wanted:
                first = np.stack([g[np.argmax(flags[:, g], axis=1)] + 1 for g in groups], axis=1)
                result["fam_first"] = np.where(result["fam_anomaly"], first, 0).astype(np.int32)
        return [result[name] for name in wanted]

    @F.arrow_udf(schema)
    def score(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(features), width)
        blocks = [scores(x[i : i + ROWS_AT_ONCE]) for i in range(0, max(len(x), 1), ROWS_AT_ONCE)]
        return pa.StructArray.from_arrays([matrix_rows(np.concatenate(values)) for values in zip(*blocks)], names=list(wanted))

    return score


def with_scores(
    df: DataFrame,
    model: DetectorModel,
    features_col: str = "features",
    outputs=("error", "share", "sigma_flag", "share_flag"),
    **rule_args,
) -> DataFrame:
    """Adds one array column per requested output of ``score_matrix``."""
    s = scorer(model, outputs, **rule_args)(F.col(features_col))
    return df.withColumn("_score", s).select("*", *[F.col(f"_score.{o}").alias(o) for o in outputs]).drop("_score")


def model_families(model: DetectorModel) -> dict[str, list[int]]:
    """The model's families in the fixed family order, each with its 1-based feature positions."""
    positions = model.family_positions()
    return {fam: positions[fam] for fam in FAMILIES if fam in positions}


def family_rows(keys: list[str], model: DetectorModel) -> list[Column]:
    """Select list giving one row per family from the scorer's ``fam_*`` arrays."""
    names = F.array(*[F.lit(f) for f in model_families(model)])
    zipped = F.arrays_zip(
        names.alias("family"),
        F.col("fam_anomaly").alias("anomaly"),
        F.col("fam_value").alias("value"),
        F.col("fam_pct").alias("pct"),
        F.col("fam_flagged").alias("flagged"),
    )
    return [*keys, F.inline(zipped)]


def types_from_first(model: DetectorModel) -> Column:
    """Anomalous families ordered by first flagged position, from the scorer's ``fam_first``."""
    names = F.array(*[F.lit(f) for f in model_families(model)])
    pairs = F.arrays_zip(F.col("fam_first").alias("p"), names.alias("f"))
    return F.transform(F.array_sort(F.filter(pairs, lambda e: e["p"] > 0)), lambda e: e["f"])


def _flag(i: int) -> Column:
    """Whether the feature at 0-based index ``i`` is flagged by either rule."""
    return F.col("sigma_flag")[i] | F.col("share_flag")[i]


def family_verdicts(model: DetectorModel, mode: str = "any") -> Column:
    """An array of nine structs (family, anomaly, value, pct, flagged), in family order.

    ``value`` and ``pct`` are the error and share of the family's last feature.
    With ``mode="any"`` a family is anomalous when any of its features is
    flagged; with ``mode="last"`` only its last feature decides, as the
    original service reported it.
    """
    positions = model.family_positions()
    out = []
    for fam in FAMILIES:
        idx = [p - 1 for p in positions.get(fam, [])]
        if not idx:
            continue
        flags = [_flag(i) for i in idx]
        last = idx[-1]
        anomaly = reduce(lambda a, b: a | b, flags) if mode == "any" else _flag(last)
        flagged = reduce(lambda a, b: a + b, [f.cast("int") for f in flags])
        out.append(
            F.struct(
                F.lit(fam).alias("family"),
                anomaly.alias("anomaly"),
                F.col("error")[last].alias("value"),
                F.col("share")[last].alias("pct"),
                flagged.cast("int").alias("flagged"),
            )
        )
    return F.array(*out)


def family_flag(model: DetectorModel, family: str) -> Column:
    """Whether any feature of ``family`` is flagged."""
    idx = [p - 1 for p in model.family_positions().get(family, [])]
    if not idx:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [_flag(i) for i in idx])


def anomaly_types(model: DetectorModel) -> Column:
    """Families with a flagged feature, ordered by their first flagged position."""
    positions = model.family_positions()
    entries = []
    for fam in FAMILIES:
        idx = positions.get(fam, [])
        if not idx:
            continue
        firsts = [F.when(_flag(p - 1), F.lit(p)) for p in idx]
        first = firsts[0] if len(firsts) == 1 else F.least(*firsts)
        entries.append(F.struct(first.alias("p"), F.lit(fam).alias("f")))
    present = F.filter(F.array(*entries), lambda e: e["p"].isNotNull())
    return F.transform(F.array_sort(present), lambda e: e["f"])


def info_dict(model: DetectorModel) -> Column:
    """Map from family to {anomaly, value, pct}, families anomalous when any feature is flagged."""
    verdicts = family_verdicts(model, "any")
    return F.map_from_entries(
        F.transform(
            verdicts,
            lambda v: F.struct(
                v["family"].alias("key"),
                F.struct(v["anomaly"].alias("anomaly"), v["value"].alias("value"), v["pct"].alias("pct")).alias("value"),
            ),
        )
    )


def share_map(model: DetectorModel) -> Column:
    """Map from each feature name to its error share."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in model.features]), F.col("share"))


def explode_features(df: DataFrame, model: DetectorModel, keys: list[str], columns=("error", "share", "sigma_flag", "share_flag")) -> DataFrame:
    """One row per (key, position) from the per-row arrays; a narrow explode, no shuffle."""
    names = F.array(*[F.lit(n) for n in model.features])
    zipped = F.arrays_zip(names.alias("feature"), *[F.col(c).alias(c) for c in columns])
    return df.select(*keys, F.posexplode(zipped).alias("_pos", "_f")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), "_f.*"
    )
