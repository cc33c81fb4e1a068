"""Field checks of requests, approximate profiles and the trained model's own reports."""

import math
import os
from bisect import bisect_left, bisect_right

import pytest

import reference_requests as ref
from cardioframe.operators import modelling as md
from cardioframe.operators import validation as va
from cardioframe.operators.cleaning import clean_records
from cardioframe.plans import modelling, screening
from cardioframe.plans import requests as jobs
from cardioframe.schema import RAW_COLUMNS
from cardioframe.sources.requests import read_requests
from cardioframe.sources.tables import read_screenings


def test_required_numeric_and_default_values(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.request_id: r.asDict() for r in jobs.read_requests(spark, folder).collect()}
    read = read_requests(spark, folder).checkpoint()
    required = {r.request_id: r for r in va.check_required(read).collect()}
    numbers = {r.request_id: r for r in va.coerce_numeric(read).collect()}
    filled = {r.request_id: r for r in va.fill_defaults(read).collect()}
    assert set(texts) == set(required) == set(numbers) == set(filled)
    for i, t in texts.items():
        missing = next((f for f in ref.FIELDS if t[f] in (None, "")), None)
        assert (required[i].error_field, required[i].error_code) == (missing, missing and "missing")
        values = [ref.number(t[f]) for f in ref.FIELDS]
        assert list(numbers[i])[1:-1] == values
        assert numbers[i].first_bad_field == next((f for f, v in zip(ref.FIELDS, values, strict=True) if t[f] is not None and v is None), None)
        assert list(filled[i])[1:] == [*ref.model_values(t).values(), sum(t[f] is None for f in ref.FIELDS)]


def near_rank(values, got, p):
    """Whether a value stands within a hundredth of all ranks from the exact one."""
    exact, n = math.ceil(p * len(values)), len(values)
    return bisect_left(values, got) + 1 - 0.01 * n <= exact <= bisect_right(values, got) + 0.01 * n and got in values


def test_profiles_of_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = read_screenings(spark, folder).collect()
    profile = {r.column: r for r in screening.profile_columns(spark, folder).collect()}
    assert list(profile) and set(profile) == set(RAW_COLUMNS) - {"id"}
    for name, r in profile.items():
        values = sorted(x[name] for x in rows if x[name] is not None and x[name] == x[name])
        mean = sum(values) / len(values)
        variance = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
        assert (r.non_null, r["min"], r["max"]) == (len(values), values[0], values[-1])
        assert r["mode"] == max(sorted(set(values)), key=values.count)
        assert (r["mean"], r["variance"], r["std"]) == pytest.approx((mean, variance, variance**0.5))
        assert all(near_rank(values, r[q], p) for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))) and r.iqr == r.q3 - r.q1
    clean = clean_records(read_screenings(spark, folder)).collect()
    for r in screening.approx_quartiles(spark, folder).collect():
        values = sorted(x.age / 365 if r.column == "age_years" else x[r.column] for x in clean)
        assert all(near_rank(values, r[q], p) for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))) and r.iqr == r.q3 - r.q1


def test_summary_and_reload_of_the_trained_model(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    tune = md.tune_model
    found = []
    monkeypatch.setattr(md, "tune_model", lambda rows: found.append(tune(rows, folds=2, reg_params=[0.01, 0.1], elastic_nets=[0.5])) or found[-1])
    summary = modelling.model_summary(spark, folder).first()
    best = found[-1].grid[found[-1].best]
    assert list(summary) == [["standard_scaler", "logistic_regression"], 17, *best, 100]
    again = modelling.model_roundtrip(spark, folder).first()
    rows = {r.split: r.rows for r in modelling.split_summary(spark, folder).collect()}
    assert list(again) == [rows["test"], 0, 17]
