"""Request decoding and scoring against straightforward Python and numpy versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd
import pytest

from tillwatch.constants import FAMILIES, ROLLING_COLUMNS, STATUSES, feature_family
from tillwatch.plans import requests as R
from tillwatch.sources.models import load_detector_model

LABEL = re.compile(r"([01][0-9]|2[0-3])h [0-5][0-9]")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def brute_decode(body):
    """Reason ('bad_json', 'bad_field') or the record, following the decoding rules."""
    if body is None:
        return "bad_json", None
    try:
        rec = json.loads(body)
        if isinstance(rec, str):
            rec = json.loads(rec)
    except ValueError:
        return "bad_json", None
    if not isinstance(rec, dict):
        return "bad_json", None
    ok = _is_int(rec.get("series_id"))
    day = rec.get("day")
    ok &= isinstance(day, str) and bool(DAY.fullmatch(day))
    if ok:
        try:
            pd.Timestamp(day)
        except ValueError:
            ok = False
    t = rec.get("time")
    ok &= isinstance(t, str) and bool(LABEL.fullmatch(t))
    for s in STATUSES:
        ok &= _is_int(rec.get(s)) and rec.get(s) >= 0
    for c in ROLLING_COLUMNS:
        ok &= _is_num(rec.get(c))
    return (None, rec) if ok else ("bad_field", None)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_decoding_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{data_dir}/score_requests.parquet").drop_duplicates("request_id")
    want = {r.request_id: brute_decode(r.body) for r in raw.itertuples()}
    got = R.decoded(spark, data_dir).select("request_id", "reason", "series_id", "approved", "denied_roll30_max").toPandas()
    assert len(got) == len(want)
    for row in got.itertuples():
        reason, rec = want[row.request_id]
        assert (row.reason if isinstance(row.reason, str) else None) == reason, row.request_id
        if rec is not None:
            assert row.series_id == rec["series_id"]
            assert row.approved == rec["approved"]
            assert math.isclose(row.denied_roll30_max, float(rec["denied_roll30_max"]))


def brute_scores(records: pd.DataFrame, model):
    """Features, errors, shares and flags computed row by row with numpy."""
    out = {}
    for r in records.itertuples():
        d = r._asdict()
        total = sum(d[s] for s in STATUSES if s != "backend_reversed")
        feats = {s: float(d[s]) for s in STATUSES}
        feats["total"] = float(total)
        for s in STATUSES[1:]:
            feats[f"{s}_approved"] = d[s] / (d["approved"] + 0.001)
            feats[f"{s}_pct"] = 100.0 * d[s] / total if total else 0.0
            feats[f"{s}_sqr"] = float(d[s]) ** 2
            feats[f"{s}_sqroot"] = math.sqrt(d[s])
        for c in ROLLING_COLUMNS:
            feats[c] = float(d[c])
        feats["denied_sqr_distance"] = (d["denied"] - (model.reg_slope * d["approved"] + model.reg_intercept)) ** 2
        hour = pd.Timestamp(d["bucket"]).hour
        for h in range(24):
            feats[f"hour_{h:02d}"] = 1.0 if h == hour else 0.0
        x = np.array([feats[n] for n in model.features])
        z = (x - model.center) / model.scale
        t = (z - model.mu) @ model.loadings
        err = (z - (t @ model.loadings.T + model.mu)) ** 2
        e = np.exp(err - err.max())
        share = e / e.sum()
        flag = (err >= model.err_mean + 3 * model.err_std) | (err <= model.err_mean - 3 * model.err_std) | (share > 0.015)
        out[r.request_id] = (x, err, share, flag)
    return out


def test_family_verdicts_match_numpy(spark, tiny_dir):
    model = load_detector_model(spark, tiny_dir)
    records = R.records(spark, tiny_dir).toPandas()
    want = brute_scores(records, model)
    got = R.family_verdicts(spark, tiny_dir).toPandas()
    assert len(got) == 9 * len(records)
    fams = {}
    for i, name in enumerate(model.features):
        fams.setdefault(feature_family(name), []).append(i)
    for row in got.itertuples():
        x, err, share, flag = want[row.request_id]
        idx = fams[row.family]
        assert row.anomaly == bool(flag[idx].any())
        assert row.flagged == int(flag[idx].sum())
        assert math.isclose(row.value, err[idx[-1]], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.pct, share[idx[-1]], rel_tol=1e-9, abs_tol=1e-15)
    types = R.anomaly_types(spark, tiny_dir).toPandas()
    for row in types.itertuples():
        _, _, _, flag = want[row.request_id]
        firsts = {}
        for fam in FAMILIES:
            hits = [i for i in fams.get(fam, []) if flag[i]]
            if hits:
                firsts[fam] = hits[0]
        expected = sorted(firsts, key=firsts.get)
        assert list(row.types) == expected
        assert row.types_text == ",".join(expected)


def test_shares_sum_to_one_and_survive_huge_errors(spark):
    from tillwatch.operators.detect import softmax_rows

    err = np.array([[800.0] + [0.0] * 86, [1.0] * 87])
    share = softmax_rows(err)
    assert np.all(np.isfinite(share))
    np.testing.assert_allclose(share.sum(axis=1), 1.0, atol=1e-12)
    assert share[0, 0] > 0.999


def test_documents_round_trip_flags(spark, tiny_dir):
    docs = R.verdict_documents(spark, tiny_dir)
    verdicts = R.family_verdicts(spark, tiny_dir).toPandas()
    flags = R.flags_from_documents(docs, ["request_id"]).toPandas().set_index("request_id")
    for row in verdicts[verdicts.family.isin(["failed", "denied", "reversed", "approved", "refunded"])].itertuples():
        assert flags.loc[row.request_id, f"anomaly_{row.family}"] == int(row.anomaly)
    first = docs.select("document").first()["document"]
    parsed = json.loads(first)
    assert set(parsed) == {"info_dict", "anomalies_dataframe"}
    assert len(parsed["info_dict"]) == 9 and len(parsed["anomalies_dataframe"]) == 87


def test_digests_count_requests_that_come_after_their_minute_was_sent(spark, tmp_path):
    schema = "digest_minute timestamp, message string, anomaly_types string, requests long"
    minute, path = dt.datetime(2025, 3, 6, 19, 53), str(tmp_path / "outbox")
    for row in [(minute, "m", "denied", 1), (minute, "m", "denied,failed", 2)]:
        got = R.append_outbox(spark, path, spark.createDataFrame([row], schema))
        assert [tuple(r) for r in got.collect()] == [row]
    assert [r["requests"] for r in spark.read.parquet(path).collect()] == [1]
