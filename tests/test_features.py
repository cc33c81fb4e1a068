"""Band, score and explanation rules on hand-made boundary rows."""

from pyspark.sql import functions as F
from cardioframe.operators.validation import validate_api, validate_form, validate_model_input
from cardioframe.sources.requests import distinct_requests

# Boundary cases: age_years, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active,
# then expected bp_category, age_group, bmi_category, risk_score, serving bp, age and BMI codes,
# lifestyle score and number of reasons.
BOUNDARY_ROWS = [
    ((35, 170, 60, 110, 70, 1, 1, 0, 0, 1), ("normal", "young", "normal", 0, 0, 0, 1, 0, 0)),
    ((50, 165, 70, 120, 80, 1, 1, 0, 0, 1), ("stage1", "middle", "overweight", 3, 2, 2, 2, 0, 3)),
    ((55, 200, 100, 170, 85, 2, 1, 1, 0, 1), ("stage1", "senior", "overweight", 7, 2, 2, 2, 5, 5)),
    ((65, 200, 120, 180, 120, 3, 3, 1, 1, 0), ("stage2", "elderly", "obese", 10, 4, 3, 3, 14, 8)),
    ((40, 200, 72, 125, 79, 1, 2, 0, 1, 1), ("elevated", "middle", "underweight", 3, 1, 1, 0, 3, 2)),
    ((60, 200, 74, 185, 95, 1, 1, 0, 0, 0), ("stage2", "senior", "normal", 5, 3, 3, 1, 2, 3)),
]
COLS = ["age_years", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"]


DEFAULT = {"age_years": "50", "gender": "1", "height": "165", "weight": "70", "ap_hi": "120", "ap_lo": "80",
           "cholesterol": "1", "gluc": "1", "smoke": "0", "alco": "0", "active": "1"}
# Changes to the default request and the expected api, form and model outcomes.
VALIDATION_ROWS = [
    ({}, (None, None, None)),
    ({"age_years": "10"}, ("out_of_range", None, None)),
    ({"age_years": "110"}, ("out_of_range", "out_of_range", None)),
    ({"height": "100", "weight": "200"}, (None, "bmi_range", None)),
    ({"ap_lo": "120"}, ("pressure_order", "pressure_order", "pressure_order")),
    ({"weight": None}, ("missing", "missing", None)),
    ({"weight": '"abc"'}, ("not_numeric", "not_numeric", "not_numeric")),
    ({"weight": '"nan"'}, ("not_numeric", "not_numeric", "not_numeric")),
    ({"gender": "3"}, ("out_of_domain", None, "out_of_domain")),
    ({"gender": "1.9"}, ("out_of_domain", None, "out_of_domain")),
    ({"age_years": "10", "active": None}, ("missing", "missing", None)),
]


def test_validation_rows(spark):
    bodies = []
    for i, (change, _) in enumerate(VALIDATION_ROWS):
        fields = {**DEFAULT, **change}
        body = "{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v is not None) + "}"
        bodies.append((i, 1, "api", None, body))
    log = spark.createDataFrame(bodies, "request_id long, site_id long, channel string, sent_at timestamp, payload string")
    log = log.withColumn("received_at", F.current_timestamp())
    req = distinct_requests(log)
    got = {}
    for name, fn in (("api", validate_api), ("form", validate_form), ("model", validate_model_input)):
        for r in fn(req).collect():
            got.setdefault(r["request_id"], {})[name] = r["error_code"]
    for i, (_, expected) in enumerate(VALIDATION_ROWS):
        assert (got[i]["api"], got[i]["form"], got[i]["model"]) == expected, (i, got[i])
