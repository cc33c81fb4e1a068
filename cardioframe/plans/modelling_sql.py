"""Reference SQL for the processed table and the fixed-model reports, for DuckDB."""

from cardioframe.plans.holdout_sql import metrics_sql
from cardioframe.plans.screening_sql import (
    CAPPED_MEASURES_SQL, CLEAN_RECORDS_SQL, PLAUSIBLE_RECORDS_SQL, _MEASURE_VALUES_SQL, band_columns_sql,
)

FEATURE_NAMES = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco",
                 "active", "bmi", "pulse_pressure", "bp_category_idx", "age_group_idx", "bmi_category_idx", "risk_score"]

# Clean rows capped to their fences, with features derived from the capped measures.
CAPPED_DERIVED_SQL = f"""
WITH m AS ({CAPPED_MEASURES_SQL}),
d AS (
  SELECT id, age, gender, c_height AS height, c_weight AS weight, c_ap_hi AS ap_hi, c_ap_lo AS ap_lo,
    cholesterol, gluc, smoke, alco, active, cardio, c_age_years AS age_years,
    c_weight / ((c_height / 100) * (c_height / 100)) AS bmi, c_ap_hi - c_ap_lo AS pulse_pressure
  FROM m
)
SELECT *, {band_columns_sql()} FROM d
"""

# The processed table: band codes over the capped rows, complete rows only, raw and scaled inputs.
PROCESSED_TABLE_SQL = f"""
WITH b AS ({CAPPED_DERIVED_SQL}),
c AS (
  SELECT 'bp_category' AS col, bp_category AS label, count(*) AS n FROM b GROUP BY 2
  UNION ALL SELECT 'age_group', age_group, count(*) FROM b GROUP BY 2
  UNION ALL SELECT 'bmi_category', bmi_category, count(*) FROM b GROUP BY 2
),
r AS (SELECT col, label, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, lower(label)) - 1 AS DOUBLE) AS code FROM c),
x AS (
  SELECT b.* EXCLUDE (bp_code),
    (SELECT code FROM r WHERE col = 'bp_category' AND label = b.bp_category) AS bp_category_idx,
    (SELECT code FROM r WHERE col = 'age_group' AND label = b.age_group) AS age_group_idx,
    (SELECT code FROM r WHERE col = 'bmi_category' AND label = b.bmi_category) AS bmi_category_idx
  FROM b
),
p AS (SELECT * FROM x WHERE {' AND '.join(f'{f} IS NOT NULL' for f in FEATURE_NAMES)}),
s AS (SELECT {', '.join(f'avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}' for f in FEATURE_NAMES)} FROM p)
SELECT p.*, [{', '.join(f'CAST({f} AS DOUBLE)' for f in FEATURE_NAMES)}] AS features,
  [{', '.join(f'CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END' for f in FEATURE_NAMES)}] AS scaled_features
FROM p, s
"""

_PROCESSED_COLUMNS = ("id, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio, "
                      "age_years, bmi, pulse_pressure, bp_category, age_group, bmi_category, risk_score, "
                      "bp_category_idx, age_group_idx, bmi_category_idx, features, scaled_features")

PREPARE_SCREENINGS_SQL = f"SELECT {_PROCESSED_COLUMNS} FROM ({PROCESSED_TABLE_SQL})"

LOAD_OR_PREPARE_SQL = PREPARE_SCREENINGS_SQL

STANDARDIZE_FEATURES_SQL = "SELECT id, " + ", ".join(
    f"scaled_features[{i + 1}] AS scaled_{f}" for i, f in enumerate(FEATURE_NAMES)) + f" FROM ({PROCESSED_TABLE_SQL})"

DESCRIBE_FEATURES_SQL = f"""
WITH p AS ({PROCESSED_TABLE_SQL}),
v AS (
  SELECT 'bmi' AS "column", bmi AS value FROM p
  UNION ALL SELECT 'pulse_pressure', pulse_pressure FROM p
  UNION ALL SELECT 'bp_code', CAST(bp_code AS DOUBLE) FROM (
    SELECT CASE bp_category WHEN 'normal' THEN 0 WHEN 'elevated' THEN 1 WHEN 'stage1' THEN 2 WHEN 'stage2' THEN 3 END AS bp_code FROM p)
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
"""

DISTINCT_COUNTS_SQL = f"""
WITH p AS ({PROCESSED_TABLE_SQL})
SELECT 'bp_category' AS "column", count(DISTINCT bp_category) AS distinct FROM p
UNION ALL SELECT 'age_group', count(DISTINCT age_group) FROM p
UNION ALL SELECT 'bmi_category', count(DISTINCT bmi_category) FROM p
"""

STAGE_FUNNEL_SQL = f"""
WITH n AS (
  SELECT 'raw' AS stage, 1 AS position, (SELECT count(*) FROM screenings) AS rows
  UNION ALL SELECT 'plausible', 2, (SELECT count(*) FROM screenings WHERE age / 365 BETWEEN 30 AND 70
    AND height BETWEEN 140 AND 200 AND weight BETWEEN 40 AND 150 AND NOT isnan(weight)
    AND ap_hi BETWEEN 80 AND 200 AND ap_lo BETWEEN 60 AND 140 AND ap_hi > ap_lo)
  UNION ALL SELECT 'deduplicated', 3, (SELECT count(*) FROM ({CLEAN_RECORDS_SQL}))
  UNION ALL SELECT 'capped', 4, (SELECT count(*) FROM ({CLEAN_RECORDS_SQL}))
  UNION ALL SELECT 'processed', 5, (SELECT count(*) FROM ({PROCESSED_TABLE_SQL}))
)
SELECT stage, CAST(position AS INTEGER) AS position, CAST(rows AS BIGINT) AS rows,
  100.0 * rows / (SELECT rows FROM n WHERE position = 1) AS percent_kept
FROM n
"""

FEATURE_MANIFEST_SQL = "SELECT model_id, position, feature FROM model_terms WHERE position > 0"

FEATURE_IMPORTANCE_SQL = """
SELECT model_id, feature, weight AS coefficient, abs(weight) AS abs_coefficient,
  CASE WHEN weight > 0 THEN 'positive' WHEN weight < 0 THEN 'negative' ELSE 'zero' END AS sign,
  CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs(weight), position) AS INTEGER) AS rank
FROM model_terms WHERE position > 0
"""


def _input_sql(feature: str) -> str:
    """One scoring input of a clean record, as the fixed scorer derives it."""
    bmi = "(weight / ((height / 100) * (height / 100)))"
    return {
        "age_years": "(age / 365)",
        "bmi": bmi,
        "pulse_pressure": "CAST(ap_hi - ap_lo AS DOUBLE)",
        "bp_category_idx": ("(CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 0.0 WHEN ap_hi < 130 AND ap_lo < 80 THEN 1.0 "
                            "WHEN ap_hi < 140 OR ap_lo < 90 THEN 2.0 WHEN ap_hi < 180 OR ap_lo < 120 THEN 3.0 ELSE 4.0 END)"),
        "age_group_idx": "(CASE WHEN age / 365 < 40 THEN 0.0 WHEN age / 365 < 50 THEN 1.0 WHEN age / 365 < 60 THEN 2.0 ELSE 3.0 END)",
        "bmi_category_idx": f"(CASE WHEN {bmi} < 18.5 THEN 0.0 WHEN {bmi} < 25 THEN 1.0 WHEN {bmi} < 30 THEN 2.0 ELSE 3.0 END)",
        "risk_score": "(2.0 * (cholesterol - 1) + 2.0 * (gluc - 1) + 3.0 * smoke + alco + 2.0 * (1 - active))",
    }.get(feature, f"CAST({feature} AS DOUBLE)")


def fixed_model_scores_sql(model_id: int) -> str:
    """Scores of clean records under one stored model; rows with a missing input left out."""
    case = "CASE t.feature " + " ".join(f"WHEN '{f}' THEN {_input_sql(f)}" for f in FEATURE_NAMES) + " END"
    return f"""
WITH c AS ({CLEAN_RECORDS_SQL}),
t AS (SELECT position, feature, weight AS w, mean AS mu, std AS sd FROM model_terms WHERE model_id = {model_id}),
x AS (SELECT c.id, c.cardio, t.position, {case} AS v, t.w, t.mu, t.sd FROM c, t WHERE t.position > 0),
z AS (
  SELECT id, cardio, (SELECT w FROM t WHERE position = 0) + sum(w * (v - mu) / sd) AS z
  FROM x GROUP BY id, cardio HAVING count(v) = count(*) AND NOT bool_or(isnan(v))
)
SELECT id, cardio, 1 / (1 + exp(-z)) AS score, CASE WHEN 1 / (1 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS prediction FROM z
"""


PREDICT_FIXED_MODEL_SQL = fixed_model_scores_sql(2)

EVALUATE_FIXED_MODEL_SQL = f"""
SELECT tn + fp + fn + tp AS rows, accuracy, precision, recall, f1_score, roc_auc, pr_auc, tn, fp, fn, tp
FROM ({metrics_sql(f"SELECT 1 AS run_id, cardio, score FROM ({PREDICT_FIXED_MODEL_SQL})")})
"""

_RAW = ["id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]

# Completeness, validity, consistency and accuracy of the raw table, their mean and grade.
QUALITY_SCORECARD_SQL = f"""
WITH r AS (
  SELECT count(*) AS n,
    sum({' + '.join(("CAST(weight IS NOT NULL AND NOT isnan(weight) AS BIGINT)" if c == "weight" else f"CAST({c} IS NOT NULL AS BIGINT)") for c in _RAW)}) AS cells
  FROM screenings
),
p AS ({PLAUSIBLE_RECORDS_SQL}),
k AS (SELECT count(*) AS kept, (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS distinct_rows FROM p),
d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
v AS ({_MEASURE_VALUES_SQL}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
a AS (
  SELECT 100.0 * count(*) FILTER (WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) / count(*) AS accuracy
  FROM v JOIN q USING ("column")
),
s AS (
  SELECT 100.0 * cells / (n * {len(_RAW)}) AS completeness, 100.0 * kept / n AS validity,
    100.0 * distinct_rows / kept AS consistency, accuracy
  FROM r, k, a
)
SELECT *, (completeness + validity + consistency + accuracy) / 4 AS overall,
  CASE WHEN (completeness + validity + consistency + accuracy) / 4 >= 95 THEN 'excellent'
       WHEN (completeness + validity + consistency + accuracy) / 4 >= 80 THEN 'good' ELSE 'needs_work' END AS grade
FROM s
"""
