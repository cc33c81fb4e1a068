"""Reference SQL for the screening reports, written for DuckDB over the raw tables.

Each constant states what one report returns in plain SQL over a view
named ``screenings``; the tests run it in DuckDB and compare it with the
Spark job of the same name.
"""

# Plausible records: inclusive ranges on the five measures, ap_hi above ap_lo.
PLAUSIBLE_RECORDS_SQL = """
SELECT * FROM screenings
WHERE age / 365 BETWEEN 30 AND 70
  AND height BETWEEN 140 AND 200
  AND weight BETWEEN 40 AND 150 AND NOT isnan(weight)
  AND ap_hi BETWEEN 80 AND 200
  AND ap_lo BETWEEN 60 AND 140
  AND ap_hi > ap_lo
"""

CLEAN_RECORDS_SQL = f"SELECT DISTINCT * FROM ({PLAUSIBLE_RECORDS_SQL})"

def band_columns_sql() -> str:
    """Band labels, pressure code and risk score of rows with age_years, bmi and the raw codes."""
    return """
  CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 'normal' WHEN ap_hi < 130 AND ap_lo < 80 THEN 'elevated'
       WHEN ap_hi < 140 OR ap_lo < 90 THEN 'stage1' ELSE 'stage2' END AS bp_category,
  CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 0 WHEN ap_hi < 130 AND ap_lo < 80 THEN 1
       WHEN ap_hi < 140 OR ap_lo < 90 THEN 2 ELSE 3 END AS bp_code,
  CASE WHEN age_years < 40 THEN 'young' WHEN age_years < 55 THEN 'middle'
       WHEN age_years < 65 THEN 'senior' ELSE 'elderly' END AS age_group,
  CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal'
       WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
  CASE WHEN smoke IS NULL OR alco IS NULL OR active IS NULL OR cholesterol IS NULL OR gluc IS NULL THEN NULL
       ELSE CAST(least(10,
         (CASE WHEN age_years >= 65 THEN 3 WHEN age_years >= 55 THEN 2 WHEN age_years >= 40 THEN 1 ELSE 0 END)
       + (CASE WHEN bmi >= 30 THEN 2 WHEN bmi >= 25 THEN 1 ELSE 0 END)
       + (CASE WHEN ap_hi >= 140 OR ap_lo >= 90 THEN 2 WHEN ap_hi >= 130 OR ap_lo >= 80 THEN 1 ELSE 0 END)
       + smoke + alco + (1 - active)
       + (CASE WHEN cholesterol = 3 THEN 2 WHEN cholesterol = 2 THEN 1 ELSE 0 END)
       + (CASE WHEN gluc = 3 THEN 2 WHEN gluc = 2 THEN 1 ELSE 0 END)) AS INTEGER) END AS risk_score
"""


# Derived features of clean records: bands use the training cuts.
DERIVED_FEATURES_SQL = f"""
WITH c AS ({CLEAN_RECORDS_SQL}),
b AS (
  SELECT *, age / 365 AS age_years,
    weight / ((height / 100) * (height / 100)) AS bmi,
    CAST(ap_hi - ap_lo AS DOUBLE) AS pulse_pressure
  FROM c
)
SELECT *, {band_columns_sql()}
FROM b
"""

FILTER_PLAUSIBLE_SQL = PLAUSIBLE_RECORDS_SQL

DROP_DUPLICATE_RECORDS_SQL = CLEAN_RECORDS_SQL

# Interquartile fences of the clean measures and the values clipped to them.
CAPPED_MEASURES_SQL = f"""
WITH c AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
q AS (
  SELECT quantile_cont(age_years, 0.25) a1, quantile_cont(age_years, 0.75) a3,
         quantile_cont(height, 0.25) h1, quantile_cont(height, 0.75) h3,
         quantile_cont(weight, 0.25) w1, quantile_cont(weight, 0.75) w3,
         quantile_cont(ap_hi, 0.25) s1, quantile_cont(ap_hi, 0.75) s3,
         quantile_cont(ap_lo, 0.25) d1, quantile_cont(ap_lo, 0.75) d3
  FROM c
),
f AS (
  SELECT a1 - 1.5 * (a3 - a1) alo, a3 + 1.5 * (a3 - a1) ahi, h1 - 1.5 * (h3 - h1) hlo, h3 + 1.5 * (h3 - h1) hhi,
         w1 - 1.5 * (w3 - w1) wlo, w3 + 1.5 * (w3 - w1) whi, s1 - 1.5 * (s3 - s1) slo, s3 + 1.5 * (s3 - s1) shi,
         d1 - 1.5 * (d3 - d1) dlo, d3 + 1.5 * (d3 - d1) dhi
  FROM q
)
SELECT c.*,
  CASE WHEN age_years < alo THEN alo WHEN age_years > ahi THEN ahi ELSE age_years END AS c_age_years,
  CASE WHEN height < hlo THEN hlo WHEN height > hhi THEN hhi ELSE CAST(height AS DOUBLE) END AS c_height,
  CASE WHEN weight < wlo THEN wlo WHEN weight > whi THEN whi ELSE weight END AS c_weight,
  CASE WHEN ap_hi < slo THEN slo WHEN ap_hi > shi THEN shi ELSE CAST(ap_hi AS DOUBLE) END AS c_ap_hi,
  CASE WHEN ap_lo < dlo THEN dlo WHEN ap_lo > dhi THEN dhi ELSE CAST(ap_lo AS DOUBLE) END AS c_ap_lo
FROM c, f
"""

CAP_OUTLIERS_SQL = f"""
SELECT id, c_age_years AS age_years, c_height AS height, c_weight AS weight, c_ap_hi AS ap_hi, c_ap_lo AS ap_lo
FROM ({CAPPED_MEASURES_SQL})
"""

DERIVE_FEATURES_SQL = f"""
SELECT id, cardio, age_years, bmi, pulse_pressure, bp_category, age_group, bmi_category, risk_score
FROM ({DERIVED_FEATURES_SQL})
"""

BAND_CODES_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
c AS (
  SELECT 'bp_category' AS col, bp_category AS label, count(*) AS n FROM d GROUP BY 2
  UNION ALL SELECT 'age_group', age_group, count(*) FROM d GROUP BY 2
  UNION ALL SELECT 'bmi_category', bmi_category, count(*) FROM d GROUP BY 2
),
r AS (SELECT col, label, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, lower(label)) - 1 AS DOUBLE) AS code FROM c)
SELECT d.id,
  (SELECT code FROM r WHERE col = 'bp_category' AND label = d.bp_category) AS bp_category_idx,
  (SELECT code FROM r WHERE col = 'age_group' AND label = d.age_group) AS age_group_idx,
  (SELECT code FROM r WHERE col = 'bmi_category' AND label = d.bmi_category) AS bmi_category_idx
FROM d
"""

INDEX_CATEGORIES_SQL = BAND_CODES_SQL

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio) AS INTEGER) AS rank, *
FROM (SELECT * FROM screenings ORDER BY id LIMIT 10)
"""

VALUE_COUNTS_SQL = f"""
SELECT CAST(cholesterol AS DOUBLE) AS value, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, cholesterol) AS INTEGER) AS rank
FROM ({CLEAN_RECORDS_SQL}) WHERE cholesterol IS NOT NULL GROUP BY cholesterol
"""

_MEASURE_VALUES_SQL = f"""
SELECT * FROM (
  SELECT 'age_years' AS "column", age_years AS value, cardio FROM d
  UNION ALL SELECT 'height', CAST(height AS DOUBLE), cardio FROM d
  UNION ALL SELECT 'weight', weight, cardio FROM d
  UNION ALL SELECT 'ap_hi', CAST(ap_hi AS DOUBLE), cardio FROM d
  UNION ALL SELECT 'ap_lo', CAST(ap_lo AS DOUBLE), cardio FROM d
) WHERE value IS NOT NULL AND NOT isnan(value)
"""

HISTOGRAM_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
v AS (
  {_MEASURE_VALUES_SQL}
  UNION ALL SELECT 'bmi', bmi, cardio FROM d WHERE bmi IS NOT NULL
  UNION ALL SELECT 'pulse_pressure', pulse_pressure, cardio FROM d WHERE pulse_pressure IS NOT NULL
),
s0 AS (
  SELECT "column", count(*) AS n, min(value) AS lo, max(value) - min(value) AS span,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM v GROUP BY "column"
),
s1 AS (
  SELECT *, span / (log2(n) + 1) AS sturges, 2 * iqr * pow(CAST(n AS DOUBLE), -1.0 / 3) AS fd FROM s0
),
s AS (
  SELECT "column", lo, span,
    CASE WHEN span = 0 THEN 1 ELSE CAST(ceil(span / (CASE WHEN iqr = 0 THEN sturges WHEN fd < sturges THEN fd ELSE sturges END)) AS INTEGER) END AS k
  FROM s1
),
e AS (
  SELECT *, lo + bin * span / k AS lower, lo + (bin + 1) * span / k AS upper
  FROM (SELECT "column", lo, span, k, unnest(range(0, k)) AS bin FROM s)
)
SELECT e."column", CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, count(v.value) AS count
FROM e LEFT JOIN v ON v."column" = e."column" AND v.value >= e.lower AND (v.value < e.upper OR e.bin = e.k - 1)
GROUP BY ALL
"""

HISTOGRAM_BY_CLASS_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
v AS (
  {_MEASURE_VALUES_SQL}
  UNION ALL SELECT 'risk_score', CAST(risk_score AS DOUBLE), cardio FROM d WHERE risk_score IS NOT NULL
),
s AS (
  SELECT "column", cardio, min(value) AS lo, max(value) - min(value) AS span,
         CASE WHEN "column" = 'risk_score' THEN 11 ELSE 30 END AS k
  FROM v WHERE cardio IS NOT NULL GROUP BY "column", cardio
),
e AS (
  SELECT *, lo + bin * span / k AS lower, lo + (bin + 1) * span / k AS upper
  FROM (SELECT "column", cardio, lo, span, k, unnest(range(0, k)) AS bin FROM s)
)
SELECT e."column", e.cardio, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, count(v.value) AS count
FROM e LEFT JOIN v ON v."column" = e."column" AND v.cardio = e.cardio AND v.value >= e.lower AND (v.value < e.upper OR e.bin = e.k - 1)
GROUP BY ALL
"""

DENSITY_CURVE_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
v AS (
  {_MEASURE_VALUES_SQL}
  UNION ALL SELECT 'bmi', bmi, cardio FROM d WHERE bmi IS NOT NULL
  UNION ALL SELECT 'pulse_pressure', pulse_pressure, cardio FROM d WHERE pulse_pressure IS NOT NULL
),
s AS (
  SELECT "column", count(*) AS n, stddev_samp(value) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h,
         min(value) AS lo, (max(value) - min(value)) / 199 AS dx
  FROM v GROUP BY "column" HAVING count(*) >= 2
),
g AS (SELECT "column", n, h, lo, dx, unnest(range(0, 200)) AS point FROM s WHERE h > 0),
w AS (SELECT "column", value, count(*) AS w FROM v GROUP BY "column", value)
SELECT g."column", CAST(g.point AS INTEGER) AS point, g.lo + g.point * g.dx AS x,
  sum(w.w * exp(-0.5 * ((g.lo + g.point * g.dx - w.value) / g.h) * ((g.lo + g.point * g.dx - w.value) / g.h)))
    / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN w USING ("column")
GROUP BY g."column", g.point, g.lo, g.dx, g.n, g.h
"""

DENSITY_BY_CLASS_SQL = f"""
WITH m AS ({CAPPED_MEASURES_SQL}),
v AS (
  SELECT * FROM (
    SELECT 'age_years' AS "column", c_age_years AS value, cardio FROM m
    UNION ALL SELECT 'height', c_height, cardio FROM m
    UNION ALL SELECT 'weight', c_weight, cardio FROM m
    UNION ALL SELECT 'ap_hi', c_ap_hi, cardio FROM m
    UNION ALL SELECT 'ap_lo', c_ap_lo, cardio FROM m
  ) WHERE value IS NOT NULL AND cardio IS NOT NULL
),
s0 AS (
  SELECT "column", cardio, count(*) AS n, stddev_samp(value) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h,
         min(value) AS lo, max(value) AS hi, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY "column", cardio HAVING count(*) >= 2
),
s AS (SELECT *, lo - 2.0 * h AS x0, ((hi + 2.0 * h) - (lo - 2.0 * h)) / 99 AS dx FROM s0 WHERE h > 0),
g AS (SELECT *, unnest(range(0, 100)) AS point FROM s),
w AS (SELECT "column", cardio, value, count(*) AS w FROM v GROUP BY "column", cardio, value)
SELECT g."column", CAST(g.cardio AS INTEGER) AS cardio, CAST(g.point AS INTEGER) AS point, g.x0 + g.point * g.dx AS x,
  sum(w.w * exp(-0.5 * ((g.x0 + g.point * g.dx - w.value) / g.h) * ((g.x0 + g.point * g.dx - w.value) / g.h)))
    / (g.n * g.h * sqrt(2 * pi())) AS density,
  g.q1, g.median, g.q3
FROM g JOIN w USING ("column", cardio)
GROUP BY g."column", g.cardio, g.point, g.x0, g.dx, g.n, g.h, g.q1, g.median, g.q3
"""

DISTRIBUTION_SHAPE_SQL = f"""
WITH d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
v AS ({_MEASURE_VALUES_SQL}),
m AS (
  SELECT "column",
    CASE WHEN var_pop(value) = 0 THEN NULL ELSE skewness(value) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS skewness,
    CASE WHEN var_pop(value) = 0 THEN NULL ELSE kurtosis_pop(value) END AS kurtosis
  FROM v GROUP BY "column"
)
SELECT "column", skewness, kurtosis,
  CASE WHEN skewness IS NULL THEN NULL WHEN abs(skewness) < 0.5 THEN 'symmetric' WHEN skewness > 0 THEN 'right' ELSE 'left' END AS skew_shape,
  CASE WHEN kurtosis IS NULL THEN NULL WHEN abs(kurtosis) < 0.5 THEN 'mesokurtic' WHEN kurtosis > 0 THEN 'leptokurtic' ELSE 'platykurtic' END AS kurtosis_shape,
  CASE WHEN skewness IS NULL THEN NULL WHEN abs(skewness) < 0.5 THEN 'ok' WHEN abs(skewness) < 1 THEN 'moderate' ELSE 'high' END AS severity,
  CASE WHEN skewness IS NULL THEN NULL ELSE abs(skewness) > 1 END AS needs_transform
FROM m
"""

CATEGORY_BY_CLASS_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
v AS (
  SELECT 'gender' AS "column", gender AS value, cardio FROM d
  UNION ALL SELECT 'cholesterol', cholesterol, cardio FROM d
  UNION ALL SELECT 'gluc', gluc, cardio FROM d
  UNION ALL SELECT 'smoke', smoke, cardio FROM d
  UNION ALL SELECT 'alco', alco, cardio FROM d
  UNION ALL SELECT 'active', active, cardio FROM d
  UNION ALL SELECT 'bp_code', bp_code, cardio FROM d
)
SELECT "column", CAST(value AS INTEGER) AS value, CAST(cardio AS INTEGER) AS cardio, count(*) AS count
FROM v WHERE value IS NOT NULL GROUP BY ALL
"""

CROSSTAB_BY_CLASS_SQL = f"""
WITH d AS ({DERIVED_FEATURES_SQL}),
v AS (
  SELECT 'age_group' AS "column", age_group AS band, cardio FROM d
  UNION ALL SELECT 'bmi_category', bmi_category, cardio FROM d
  UNION ALL SELECT 'bp_category', bp_category, cardio FROM d
)
SELECT "column", band, CAST(count(*) FILTER (WHERE cardio = 0) AS BIGINT) AS cardio_0,
  CAST(count(*) FILTER (WHERE cardio = 1) AS BIGINT) AS cardio_1
FROM v WHERE band IS NOT NULL GROUP BY "column", band
"""

DISEASE_RATE_BY_PRESSURE_BAND_SQL = f"""
SELECT bp_category, CAST(count(*) FILTER (WHERE cardio = 0) AS BIGINT) AS cardio_0,
  CAST(count(*) FILTER (WHERE cardio = 1) AS BIGINT) AS cardio_1,
  CAST(count(*) FILTER (WHERE cardio IN (0, 1)) AS BIGINT) AS rows,
  count(*) FILTER (WHERE cardio = 1) / count(*) FILTER (WHERE cardio IN (0, 1)) AS disease_rate
FROM ({DERIVED_FEATURES_SQL}) WHERE bp_category IS NOT NULL GROUP BY bp_category
"""

CORRELATION_INPUTS = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo",
                      "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]


def _pair_corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    xa = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
    xb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
    return (f"CASE WHEN stddev_samp({xa}) * stddev_samp({xb}) = 0 THEN NULL "
            f"ELSE covar_samp({xa}, {xb}) / (stddev_samp({xa}) * stddev_samp({xb})) END")


CORRELATION_MATRIX_SQL = "WITH d AS (SELECT *, age / 365 AS age_years FROM (" + CLEAN_RECORDS_SQL + "))\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pair_corr(a, b)} AS r FROM d"
    for i, a in enumerate(CORRELATION_INPUTS) for b in CORRELATION_INPUTS[i + 1:]
)

TARGET_CORRELATION_SQL = (
    "WITH d AS (SELECT *, age / 365 AS age_years FROM (" + CLEAN_RECORDS_SQL + ")), r AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{a}' AS \"column\", {_pair_corr(a, 'cardio')} AS r FROM d" for a in CORRELATION_INPUTS[:-1])
    + ')\nSELECT "column", r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, "column") AS INTEGER) AS rank FROM r'
)

PAIR_DENSITY_SQL = f"""
WITH d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
p AS (
  SELECT 'height_weight' AS pair, CAST(height AS DOUBLE) AS x, weight AS y, cardio FROM d
  UNION ALL SELECT 'age_ap_hi', age_years, CAST(ap_hi AS DOUBLE), cardio FROM d
  UNION ALL SELECT 'age_ap_lo', age_years, CAST(ap_lo AS DOUBLE), cardio FROM d
  UNION ALL SELECT 'ap_hi_ap_lo', CAST(ap_hi AS DOUBLE), CAST(ap_lo AS DOUBLE), cardio FROM d
),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
s AS (SELECT pair, min(x) AS xlo, max(x) - min(x) AS xspan, min(y) AS ylo, max(y) - min(y) AS yspan FROM q GROUP BY pair),
b AS (
  SELECT q.pair, q.cardio,
    CASE WHEN xspan = 0 THEN 0 ELSE CAST(len([i FOR i IN range(1, 20) IF x >= xlo + i * xspan / 20]) AS INTEGER) END AS x_bin,
    CASE WHEN yspan = 0 THEN 0 ELSE CAST(len([i FOR i IN range(1, 20) IF y >= ylo + i * yspan / 20]) AS INTEGER) END AS y_bin
  FROM q JOIN s USING (pair)
)
SELECT pair, x_bin, y_bin, CAST(cardio AS INTEGER) AS cardio, count(*) AS count FROM b GROUP BY ALL
"""

TABLE_OVERVIEW_SQL = """
WITH n AS (SELECT count(*) AS rows FROM screenings),
c AS (
  SELECT * FROM (VALUES
    ('id', 1, 'bigint', 'record number'), ('age', 2, 'int', 'age in days'),
    ('gender', 3, 'int', '1 female, 2 male'), ('height', 4, 'int', 'height in cm'),
    ('weight', 5, 'double', 'weight in kg'), ('ap_hi', 6, 'int', 'systolic blood pressure in mmHg'),
    ('ap_lo', 7, 'int', 'diastolic blood pressure in mmHg'),
    ('cholesterol', 8, 'int', 'cholesterol: 1 normal, 2 raised, 3 very high'),
    ('gluc', 9, 'int', 'glucose: 1 normal, 2 raised, 3 very high'), ('smoke', 10, 'int', 'smokes: 0 no, 1 yes'),
    ('alco', 11, 'int', 'drinks alcohol: 0 no, 1 yes'), ('active', 12, 'int', 'physically active: 0 no, 1 yes'),
    ('cardio', 13, 'int', 'label: 1 cardiovascular disease, 0 healthy')) AS t("column", position, data_type, description)
)
SELECT "column", CAST(position AS INTEGER) AS position, data_type, description, rows, 13 AS columns FROM c, n
"""

_RAW_VALUE_COLUMNS = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
                      "smoke", "alco", "active", "cardio"]

COLUMN_MODE_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM screenings" for c in _RAW_VALUE_COLUMNS
) + """
),
n AS (SELECT "column", value, count(*) AS cnt FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, value) AS rk FROM n),
names AS (SELECT DISTINCT "column" FROM v)
SELECT names."column", r.value AS mode, CAST(coalesce(r.cnt, 0) AS BIGINT) AS count
FROM names LEFT JOIN r ON r."column" = names."column" AND r.rk = 1
"""

RULE_VIOLATIONS_SQL = """
WITH s AS (SELECT *, age / 365 AS age_years, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w FROM screenings),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE age_years < 30) AS age_below, count(*) FILTER (WHERE age_years > 70) AS age_above,
    count(*) FILTER (WHERE height < 140) AS height_below, count(*) FILTER (WHERE height > 200) AS height_above,
    count(*) FILTER (WHERE w < 40) AS weight_below, count(*) FILTER (WHERE w > 150) AS weight_above,
    count(*) FILTER (WHERE ap_hi < 80) AS ap_hi_below, count(*) FILTER (WHERE ap_hi > 200) AS ap_hi_above,
    count(*) FILTER (WHERE ap_lo < 60) AS ap_lo_below, count(*) FILTER (WHERE ap_lo > 140) AS ap_lo_above,
    count(*) FILTER (WHERE ap_hi <= ap_lo) AS pressure_order
  FROM s
),
u AS (
  UNPIVOT (SELECT *, age_below + age_above + height_below + height_above + weight_below + weight_above
                     + ap_hi_below + ap_hi_above + ap_lo_below + ap_lo_above + pressure_order AS total FROM c)
  ON COLUMNS(* EXCLUDE (n)) INTO NAME rule VALUE violations
)
SELECT rule, CAST(violations AS BIGINT) AS violations, 100.0 * violations / n AS percent FROM u
"""

FILTER_RETENTION_SQL = f"""
WITH a AS (SELECT count(*) AS original FROM screenings), b AS (SELECT count(*) AS retained FROM ({PLAUSIBLE_RECORDS_SQL}))
SELECT CAST(original AS BIGINT) AS original, CAST(retained AS BIGINT) AS retained, CAST(original - retained AS BIGINT) AS removed,
  CASE WHEN original = 0 THEN NULL ELSE 100.0 * retained / original END AS retained_percent,
  CASE WHEN original = 0 THEN NULL ELSE 100.0 * (original - retained) / original END AS removed_percent
FROM a, b
"""

MISSING_COUNTS_SQL = "WITH c AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(weight)' if c == 'weight' else ''}) AS {c}" for c in ["id"] + _RAW_VALUE_COLUMNS
) + " FROM screenings)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS BIGINT) AS missing, 100.0 * {c} / n AS percent FROM c" for c in ["id"] + _RAW_VALUE_COLUMNS
)

DUPLICATE_REPORT_SQL = f"""
WITH p AS ({PLAUSIBLE_RECORDS_SQL})
SELECT 'all_columns' AS subset, CAST(count(*) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS BIGINT) AS unique_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS BIGINT) AS duplicate_rows FROM p
UNION ALL
SELECT 'all_but_id', CAST(count(*) AS BIGINT),
  CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM p)) AS BIGINT),
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM p)) AS BIGINT) FROM p
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT CAST(cardio AS INTEGER) AS cardio, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM ({CLEAN_RECORDS_SQL}) GROUP BY cardio
"""

CLASS_IMBALANCE_SQL = f"""
WITH d AS (SELECT cardio, count(*) AS n FROM ({CLEAN_RECORDS_SQL}) GROUP BY cardio),
m AS (SELECT arg_max(cardio, n * 1000000 - cardio) AS maj, count(*) AS classes, max(n) AS hi, min(n) AS lo FROM d)
SELECT CAST(maj AS INTEGER) AS majority_class,
  CAST(CASE WHEN classes < 2 THEN NULL ELSE (SELECT arg_min(cardio, n * 1000000 + cardio) FROM d WHERE cardio <> maj) END AS INTEGER) AS minority_class,
  CASE WHEN classes < 2 THEN NULL ELSE hi / lo END AS ratio,
  CASE WHEN classes < 2 THEN NULL WHEN hi / lo < 1.5 THEN 'balanced' WHEN hi / lo < 3 THEN 'mild' ELSE 'severe' END AS status,
  CASE WHEN classes < 2 THEN NULL WHEN hi / lo < 1.5 THEN 'none' WHEN hi / lo < 3 THEN 'class_weights' ELSE 'oversample' END AS recommendation
FROM m
"""

GROUPED_CENTER_SQL = f"""
WITH d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
v AS ({_MEASURE_VALUES_SQL})
SELECT "column", CAST(NULL AS INTEGER) AS cardio, avg(value) AS mean, median(value) AS median FROM v GROUP BY "column"
UNION ALL
SELECT "column", CAST(cardio AS INTEGER), avg(value), median(value) FROM v WHERE cardio IS NOT NULL GROUP BY "column", cardio
"""

BOX_STATS_SQL = f"""
WITH d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
v0 AS ({_MEASURE_VALUES_SQL}),
v AS (SELECT "column", value, CAST(NULL AS INTEGER) AS cardio FROM v0
      UNION ALL SELECT "column", value, CAST(cardio AS INTEGER) FROM v0 WHERE cardio IS NOT NULL),
q AS (
  SELECT "column", cardio, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY "column", cardio
)
SELECT q."column", q.cardio, q.q1, q.median, q.q3,
  min(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE NOT v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN v ON v."column" = q."column" AND v.cardio IS NOT DISTINCT FROM q.cardio
GROUP BY q."column", q.cardio, q.q1, q.median, q.q3
"""

OUTLIER_REPORT_SQL = f"""
WITH d AS (SELECT *, age / 365 AS age_years FROM ({CLEAN_RECORDS_SQL})),
v AS ({_MEASURE_VALUES_SQL}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n FROM v GROUP BY "column")
SELECT q."column", q.q1, q.q3, q.q3 - q.q1 AS iqr, q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
  CAST(count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers,
  100.0 * count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) / q.n AS percent
FROM q JOIN v USING ("column") GROUP BY q."column", q.q1, q.q3, q.n
"""

CAPPING_EFFECT_SQL = f"""
WITH m AS ({CAPPED_MEASURES_SQL}),
w AS (
  SELECT 'age_years' AS "column", age_years AS b, c_age_years AS a FROM m
  UNION ALL SELECT 'height', CAST(height AS DOUBLE), c_height FROM m
  UNION ALL SELECT 'weight', weight, c_weight FROM m
  UNION ALL SELECT 'ap_hi', CAST(ap_hi AS DOUBLE), c_ap_hi FROM m
  UNION ALL SELECT 'ap_lo', CAST(ap_lo AS DOUBLE), c_ap_lo FROM m
),
f AS (
  SELECT "column", quantile_cont(b, 0.25) - 1.5 * (quantile_cont(b, 0.75) - quantile_cont(b, 0.25)) AS lo,
         quantile_cont(b, 0.75) + 1.5 * (quantile_cont(b, 0.75) - quantile_cont(b, 0.25)) AS hi
  FROM w GROUP BY "column"
),
x AS (SELECT w.*, f.lo, f.hi FROM w JOIN f USING ("column"))
SELECT "column", 'before' AS stage, min(b) AS min, max(b) AS max, quantile_cont(b, 0.25) AS q1, quantile_cont(b, 0.5) AS median,
  quantile_cont(b, 0.75) AS q3, CAST(count(*) FILTER (WHERE b < lo OR b > hi) AS BIGINT) AS outliers,
  CAST(count(*) FILTER (WHERE b <> a) AS BIGINT) AS capped
FROM x GROUP BY "column"
UNION ALL
SELECT "column", 'after', min(a), max(a), quantile_cont(a, 0.25), quantile_cont(a, 0.5), quantile_cont(a, 0.75),
  CAST(count(*) FILTER (WHERE a < lo OR a > hi) AS BIGINT), CAST(count(*) FILTER (WHERE b <> a) AS BIGINT)
FROM x GROUP BY "column"
"""
