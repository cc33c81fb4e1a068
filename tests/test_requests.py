import math
import re

import pytest
from pyspark.sql import functions as F

import reference_requests as ref
from cardioframe.functions.numbers import parse_leading_number, parse_number
from cardioframe.operators import validation as va
from cardioframe.plans import requests as jobs
from cardioframe.sources.requests import distinct_requests


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isinf(a) or math.isinf(b):
        return a == b
    return a == b


# Made-up field texts covering the readable and unreadable forms clients send.
ODD_TEXTS = [
    "70", "70.0", "70.50", "-3", "+5", "1e0", "1E2", "1.", ".5", "-.5", " 98.5 ", "\t42\n", "１７０", "٤٢", "1_000",
    "1__0", "_1", "1_", "abc", "n/a", "70kg", "1,5", "nan", "NaN", "-nan", "inf", "-Infinity", "INF", "infinity",
    "true", "false", "True", "", "   ", "1.9", "2.5", "0", "4", "-1", "1e400", "0x10", "1e", "e5", "--5", "5-", "1.2.3",
    " 70　", "12abc", "Infinityx", ".", "-", None,
]


def test_parse_number_matches_python_reading(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    got = df.select("t", parse_number(F.col("t")).alias("v"), parse_leading_number(F.col("t")).alias("w")).collect()
    for row in got:
        assert _same(row["v"], ref.number(row["t"])), (row["t"], row["v"], ref.number(row["t"]))
        assert _same(row["w"], ref.leading_number(row["t"])), (row["t"], row["w"], ref.leading_number(row["t"]))


# Made-up request bodies: valid, quoted, extra keys, nested values, repeated and miscased keys, broken JSON.
ODD_BODIES = [
    '{"age_years":50,"gender":1,"height":165,"weight":70.50,"ap_hi":120,"ap_lo":80,"cholesterol":1,"gluc":1,"smoke":0,"alco":0,"active":1}',
    '{"active":true,"alco":false,"smoke":"0","gluc":"1","cholesterol":1e0,"ap_lo":"80","ap_hi":"120","weight":" 70 ","height":"１６５","gender":"1","age_years":"50"}',
    '{"age_years":50,"age_years":60,"Weight":70,"weight":null,"note":"say \\"weight\\": 5 please","client_version":"1.2"}',
    '{"age_years":{"x":1},"gender":[1,2],"height":""}',
    '{"age_years":50,"gender":1,"height":',
    '[{"age_years":50}]',
    '"just text"',
    '',
    '{"age_years":50.0,"gender":2.0,"height":170,"weight":200,"ap_hi":130,"ap_lo":130,"cholesterol":3,"gluc":3,"smoke":1,"alco":1,"active":0}',
    '{"age_years":10,"gender":1,"height":100,"weight":200,"ap_hi":120,"ap_lo":80,"cholesterol":1,"gluc":1,"smoke":0,"alco":0}',
]


def test_field_texts_and_rules_on_made_up_bodies(spark):
    rows = [(i, 7, "api", None, f"2026-03-01 00:00:{i:02d}", b) for i, b in enumerate(ODD_BODIES)]
    log = spark.createDataFrame(rows, "request_id long, site_id long, channel string, sent_at timestamp, received_at string, payload string")
    log = log.withColumn("received_at", F.to_timestamp("received_at"))
    req = distinct_requests(log)
    api = {r["request_id"]: (r["error_field"], r["error_code"]) for r in va.validate_api(req).collect()}
    form = {r["request_id"]: (r["error_field"], r["error_code"]) for r in va.validate_form(req).collect()}
    model = {r["request_id"]: (r["error_field"], r["error_code"]) for r in va.validate_model_input(req).collect()}
    for r in req.collect():
        malformed, texts = ref.field_texts(ODD_BODIES[r["request_id"]])
        assert r["malformed"] == malformed, r["request_id"]
        for f in ref.FIELDS:
            if isinstance(texts[f], str) and texts[f].startswith(("{", "[")):
                continue
            assert r[f] == texts[f], (r["request_id"], f, r[f], texts[f])
        assert api[r["request_id"]] == ref.api_error(texts), r["request_id"]
        assert form[r["request_id"]] == ref.form_error(texts), r["request_id"]
        assert model[r["request_id"]] == ref.model_error(texts), r["request_id"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_jobs_match_python_over_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{tables}/requests.parquet").collect()
    earliest = {}
    for r in log:
        cur = earliest.get(r["request_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            earliest[r["request_id"]] = r
    req = jobs.read_requests(spark, tables).collect()
    assert len(req) == len(earliest)
    api = {r["request_id"]: (r["error_field"], r["error_code"]) for r in jobs.validate_api(spark, tables).collect()}
    form = {r["request_id"]: (r["error_field"], r["error_code"]) for r in jobs.validate_form(spark, tables).collect()}
    model = {r["request_id"]: (r["error_field"], r["error_code"]) for r in jobs.validate_model_input(spark, tables).collect()}
    for r in req:
        src = earliest[r["request_id"]]
        malformed, texts = ref.field_texts(src["payload"])
        assert r["malformed"] == malformed
        assert r["received_at"] == src["received_at"]
        assert [r[f] for f in ref.FIELDS] == [texts[f] for f in ref.FIELDS], r["request_id"]
        assert api[r["request_id"]] == ref.api_error(texts), (r["request_id"], texts)
        assert form[r["request_id"]] == ref.form_error(texts), (r["request_id"], texts)
        assert model[r["request_id"]] == ref.model_error(texts), (r["request_id"], texts)


def test_request_summaries_add_up(spark, odd):
    log = spark.read.parquet(f"{odd}/requests.parquet")
    per_channel = {r["channel"]: r["n"] for r in log.groupBy("channel").agg(F.countDistinct("request_id").alias("n")).collect()}
    summary = jobs.validation_error_summary(spark, odd).collect()
    for ch, n in per_channel.items():
        assert sum(r["requests"] for r in summary if r["channel"] == ch) == n
    sites = jobs.site_risk_summary(spark, odd).collect()
    assert sum(r["requests"] for r in sites) == log.select("request_id").distinct().count()
    for r in sites:
        assert r["invalid"] + r["low"] + r["medium"] + r["high"] + r["very_high"] == r["requests"]
    matrix = jobs.validation_profile_matrix(spark, odd).collect()
    assert sum(r["requests"] for r in matrix) == log.select("request_id").distinct().count()


@pytest.mark.parametrize("job", ["read_requests", "serving_features"])
def test_requests_are_read_in_methods_that_the_jvm_compiles(spark, data_root, capsys, job):
    # An adaptive plan shows its generated code only after it has run.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    getattr(jobs, job)(session, f"{data_root}/sf0.001").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # HotSpot only ever interprets longer ones, which takes several times as long.
    assert sizes and max(sizes) <= 8000
