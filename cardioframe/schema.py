"""Declared schemas and the fixed names the operators agree on."""

from __future__ import annotations

from pyspark.sql import types as T

SCREENING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("ap_hi", T.IntegerType()),
        T.StructField("ap_lo", T.IntegerType()),
        T.StructField("cholesterol", T.IntegerType()),
        T.StructField("gluc", T.IntegerType()),
        T.StructField("smoke", T.IntegerType()),
        T.StructField("alco", T.IntegerType()),
        T.StructField("active", T.IntegerType()),
        T.StructField("cardio", T.IntegerType()),
    ]
)

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]
)

HOLDOUT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("cardio", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "screenings": SCREENING_SCHEMA,
    "requests": REQUEST_LOG_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
}

RAW_COLUMNS = [f.name for f in SCREENING_SCHEMA.fields]

# Short English meaning of each raw screening column.
COLUMN_DESCRIPTIONS = {
    "id": "record number",
    "age": "age in days",
    "gender": "1 female, 2 male",
    "height": "height in cm",
    "weight": "weight in kg",
    "ap_hi": "systolic blood pressure in mmHg",
    "ap_lo": "diastolic blood pressure in mmHg",
    "cholesterol": "cholesterol: 1 normal, 2 raised, 3 very high",
    "gluc": "glucose: 1 normal, 2 raised, 3 very high",
    "smoke": "smokes: 0 no, 1 yes",
    "alco": "drinks alcohol: 0 no, 1 yes",
    "active": "physically active: 0 no, 1 yes",
    "cardio": "label: 1 cardiovascular disease, 0 healthy",
}

# The five body measures that are profiled, filtered and capped.
MEASURES = ["age_years", "height", "weight", "ap_hi", "ap_lo"]

# Categorical inputs, coded as small integers.
CATEGORICALS = ["gender", "cholesterol", "gluc", "smoke", "alco", "active"]

# The eleven inputs a request carries, in request order.
REQUEST_FIELDS = [
    "age_years", "gender", "height", "weight", "ap_hi", "ap_lo",
    "cholesterol", "gluc", "smoke", "alco", "active",
]

# Model inputs in order: the first 13 form the basic set.
FEATURES = REQUEST_FIELDS + [
    "bmi", "pulse_pressure", "bp_category_idx", "age_group_idx",
    "bmi_category_idx", "risk_score",
]
BASIC_FEATURES = FEATURES[:13]

BAND_COLUMNS = ["bp_category", "age_group", "bmi_category"]

LABEL = "cardio"
