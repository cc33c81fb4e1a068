"""Drift between requests and training records, and the effect of exchanging the scoring model."""

import os
from collections import Counter

import pytest

from cardioframe.operators.drift import input_drift
from cardioframe.operators.cleaning import clean_records
from cardioframe.plans import requests as jobs
from cardioframe.schema import BASIC_FEATURES
from cardioframe.sources.tables import read_screenings


def drift(training, requests):
    """Distance and percent outside, by counting every value against both lists."""
    if not training or not requests:
        return None, None
    values = sorted({*training, *requests})
    t, r, most, below = Counter(training), Counter(requests), 0, [0, 0]
    for v in values:
        below = [below[0] + t[v], below[1] + r[v]]
        most = max(most, abs(below[0] / len(training) - below[1] / len(requests)))
    outside = sum(not min(training) <= v <= max(training) for v in requests)
    return most, 100 * outside / len(requests)


def test_drift_on_made_up_values(spark):
    nan = float("nan")
    training = [(1.0, None, 5.0), (2.0, None, 5.0), (2.0, None, nan), (4.0, None, 5.0)]
    requests = [(0.0, 1.0, 5.0), (2.0, 2.0, None), (9.0, 2.0, 5.0)]
    schema = "a double, b double, c double"
    rows = {r.input: r for r in input_drift(spark.createDataFrame(training, schema), spark.createDataFrame(requests, schema), ["a", "b", "c"]).collect()}
    assert (rows["a"].distance, rows["a"].outside_percent, rows["a"].training_mean) == (pytest.approx(1 / 3), pytest.approx(200 / 3), 2.25)
    assert list(rows["b"])[1:] == [0, 3, None, pytest.approx(5 / 3), None, None]
    assert list(rows["c"])[1:] == [3, 2, 5.0, 5.0, 0.0, 0.0]
    none = input_drift(spark.createDataFrame([], schema), spark.createDataFrame([], schema), ["a"]).first()
    assert list(none) == ["a", 0, 0, None, None, None, None]


def test_request_drift_equals_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    records = [r.asDict() for r in clean_records(read_screenings(spark, folder)).collect()]
    for r in records:
        r["age_years"], r["pulse_pressure"] = r["age"] / 365, r["ap_hi"] - r["ap_lo"]
        r["bmi"] = r["weight"] / ((r["height"] / 100) * (r["height"] / 100))
    asked = [r.asDict() for r in jobs.serving_features(spark, folder).collect()]
    rows = {r.input: r for r in jobs.request_drift(spark, folder).collect()}
    assert list(rows) and set(rows) == set(BASIC_FEATURES)
    for name, row in rows.items():
        training, requests = ([r[name] for r in side if r[name] is not None] for side in (records, asked))
        assert (row.training_rows, row.request_rows) == (len(training), len(requests))
        assert row.training_mean == pytest.approx(sum(training) / len(training)) and row.request_mean == pytest.approx(sum(requests) / len(requests))
        assert (row.distance, row.outside_percent) == pytest.approx(drift(training, requests))


def test_upgrade_impact_counts_each_request_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    new = {r.request_id: r for r in jobs.score_requests(spark, folder, 1).collect() if r.error_code is None}
    old = {r.request_id: r for r in jobs.score_requests(spark, folder, 2).collect() if r.error_code is None}
    pairs = Counter((old[i].risk_level, new[i].risk_level) for i in new)
    rows = {(r.old_level, r.new_level): r for r in jobs.model_upgrade_impact(spark, folder).collect()}
    assert {k: r.requests for k, r in rows.items()} == pairs
    for levels, r in rows.items():
        own = [i for i in new if (old[i].risk_level, new[i].risk_level) == levels]
        assert r.class_changes == sum(old[i].prediction != new[i].prediction for i in own)
        assert r.mean_change == pytest.approx(sum(new[i].probability.has_disease - old[i].probability.has_disease for i in own) / len(own))
    same = jobs.model_upgrade_impact(spark, folder, 1, 1).collect()
    assert all(r.old_level == r.new_level and r.class_changes == 0 and r.mean_change == 0 for r in same)


def test_peers_are_records_of_the_same_sex_and_age(spark, data_root):
    from cardioframe.plans.modelling import scored_records

    folder = os.path.join(data_root, "sf0.001")
    records = scored_records(spark, folder, jobs.fixed_model(spark, folder)).collect()
    asked = {r.request_id: r for r in jobs.serving_features(spark, folder).collect()}
    rows = jobs.rank_among_peers(spark, folder).collect()
    assert sorted(r.request_id for r in rows) == sorted(asked)
    lonely = 0
    for r in rows:
        own = asked[r.request_id]
        peers = [x for x in records if (x.gender, int(x.age_years)) == (own.gender, int(own.age_years))]
        assert r.peers == len(peers)
        if peers:
            below = sum(x.score < r.has_disease for x in peers) + sum(x.score == r.has_disease for x in peers) / 2
            assert (r.percentile, r.diseased_percent) == pytest.approx((100 * below / len(peers), 100 * sum(x.cardio for x in peers) / len(peers)))
        else:
            lonely += 1
            assert r.percentile is None and r.diseased_percent is None
    assert lonely
