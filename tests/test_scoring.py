"""Scoring, reasons and explanation kinds against a plain-Python computation over a whole table."""

import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

import reference_requests as ref
from cardioframe.plans import requests as jobs


def _terms(spark, folder, model_id):
    rows = spark.read.parquet(f"{folder}/model_terms.parquet").where(f"model_id = {model_id}").collect()
    rows = sorted(rows, key=lambda r: r["position"])
    return rows[0]["weight"], [(r["feature"], r["weight"], r["mean"], r["std"]) for r in rows[1:]]


def _inputs(v):
    bmi = v["weight"] / ((v["height"] / 100) * (v["height"] / 100))
    hi, lo, age = v["ap_hi"], v["ap_lo"], v["age_years"]
    bp = 0 if hi < 120 and lo < 80 else 1 if hi < 130 and lo < 80 else 2 if hi < 140 or lo < 90 else 3 if hi < 180 or lo < 120 else 4
    ag = 0 if age < 40 else 1 if age < 50 else 2 if age < 60 else 3
    bc = 0 if bmi < 18.5 else 1 if bmi < 25 else 2 if bmi < 30 else 3
    life = 2 * (v["cholesterol"] - 1) + 2 * (v["gluc"] - 1) + 3 * v["smoke"] + v["alco"] + 2 * (1 - v["active"])
    return {**v, "bmi": bmi, "pulse_pressure": hi - lo, "bp_category_idx": bp, "age_group_idx": ag,
            "bmi_category_idx": bc, "risk_score": life}


def _reasons(x):
    out = []
    hi, lo = x["ap_hi"], x["ap_lo"]
    if hi >= 180 or lo >= 120:
        out.append("bp_crisis")
    elif hi >= 140 or lo >= 90:
        out.append("bp_stage2")
    elif hi >= 130 or lo >= 80:
        out.append("bp_stage1")
    out += ["cholesterol_very_high"] if x["cholesterol"] >= 3 else ["cholesterol_raised"] if x["cholesterol"] == 2 else []
    out += ["glucose_very_high"] if x["gluc"] >= 3 else ["glucose_raised"] if x["gluc"] == 2 else []
    out += ["obese"] if x["bmi"] >= 30 else ["overweight"] if x["bmi"] >= 25 else []
    out += ["smoker"] if x["smoke"] == 1 else []
    out += ["alcohol"] if x["alco"] == 1 else []
    out += ["inactive"] if x["active"] == 0 else []
    out += ["age_older"] if x["age_years"] >= 60 else ["age_middle"] if x["age_years"] >= 50 else []
    return out


def _kind(p, n):
    if p >= 0.7:
        return "high_many" if n >= 3 else "high_some" if n >= 1 else "high_none"
    if p >= 0.5:
        return "some_factors" if n >= 1 else "moderate"
    return "low_despite" if n >= 1 else "all_normal"


def _half_even(x, digits=2):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_and_explanations_match_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    intercept, terms = _terms(spark, folder, 1)
    texts = {r["request_id"]: r for r in jobs.read_requests(spark, folder).collect()}
    responses = {r["request_id"]: r for r in jobs.score_requests(spark, folder).collect()}
    explained = {r["request_id"]: r for r in jobs.explain_risk(spark, folder).collect()}
    assert len(responses) == len(texts)
    for rid, row in texts.items():
        t = {f: row[f] for f in ref.FIELDS}
        err = ref.api_error(t)
        got = responses[rid]
        assert (got["error_field"], got["error_code"]) == err
        if err[1] is not None:
            assert got["probability"] is None and rid not in explained
            continue
        x = _inputs({f: ref.number(t[f]) for f in ref.FIELDS})
        z = intercept + sum(w * (x[f] - m) / s for f, w, m, s in terms)
        p = 1 / (1 + math.exp(-z))
        assert math.isclose(got["probability"]["has_disease"], p, rel_tol=1e-12, abs_tol=1e-12)
        assert got["prediction"] == (1 if p > 0.5 else 0)
        assert got["risk_level"] == ("low" if p < 0.3 else "medium" if p < 0.6 else "high" if p < 0.8 else "very_high")
        assert math.isclose(got["confidence"], 100 * max(p, 1 - p), rel_tol=1e-12)
        assert got["bmi"] == _half_even(x["bmi"]) and got["pulse_pressure"] == _half_even(x["pulse_pressure"])
        assert got["risk_score"] == x["risk_score"]
        reasons = _reasons(x)
        e = explained[rid]
        assert e["kind"] == _kind(p, len(reasons))
        shown = reasons[:3] if e["kind"] == "high_many" else reasons if e["kind"] == "high_some" else \
            reasons[:2] if e["kind"] in ("some_factors", "low_despite") else []
        assert e["shown"] == shown and e["more"] == (len(reasons) - 3 if e["kind"] == "high_many" else 0)
        assert e["explanation"]
