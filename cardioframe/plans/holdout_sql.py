"""Reference SQL for the held-out evaluation reports, for DuckDB over ``holdout_scores``.

The texts read a relation of (run_id, cardio, score) rows; ``metrics_sql``
states the same metrics for any such relation.
"""

from cardioframe.plans.screening_sql import DERIVED_FEATURES_SQL

# Confusion counts per run at the 0.5 threshold, scored rows only.
CONFUSION_COUNTS_SQL = """
SELECT run_id,
  CAST(count(*) FILTER (WHERE cardio = 0 AND NOT score > 0.5) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE cardio = 0 AND score > 0.5) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE cardio = 1 AND NOT score > 0.5) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE cardio = 1 AND score > 0.5) AS BIGINT) AS tp
FROM SCORES WHERE score IS NOT NULL GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, tn, fp, fn, tp,
  100.0 * tn / (tn + fp + fn + tp) AS tn_percent, 100.0 * fp / (tn + fp + fn + tp) AS fp_percent,
  100.0 * fn / (tn + fp + fn + tp) AS fn_percent, 100.0 * tp / (tn + fp + fn + tp) AS tp_percent
FROM ({CONFUSION_COUNTS_SQL})
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT run_id, CAST(tn AS DOUBLE) tn, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tp AS DOUBLE) tp
           FROM ({CONFUSION_COUNTS_SQL})),
p AS (
  SELECT run_id, tn + fp + fn + tp AS n, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    (tn + fp) / (tn + fp + fn + tp) AS w0, (tp + fn) / (tn + fp + fn + tp) AS w1
  FROM c
)
SELECT run_id, accuracy, w0 * p0 + w1 * p1 AS precision, w0 * r0 + w1 * r1 AS recall,
  w0 * (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END)
  + w1 * (CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END) AS f1_score
FROM p
"""

# One row per run and distinct score with cumulative counts from the highest score down.
CURVE_POINTS_SQL = """
WITH c AS (
  SELECT run_id, score AS threshold, count(*) FILTER (WHERE cardio = 1) AS pos, count(*) FILTER (WHERE cardio = 0) AS neg
  FROM SCORES WHERE score IS NOT NULL GROUP BY run_id, score
)
SELECT run_id, CAST(row_number() OVER w AS INTEGER) AS point, threshold, pos, neg,
  sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
  sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
FROM c WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROC_CURVE_SQL = f"""
WITH p AS ({CURVE_POINTS_SQL})
SELECT run_id, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN max(N) > 0 THEN 0.0 END AS fpr,
  CASE WHEN max(P) > 0 THEN 0.0 END AS tpr FROM p GROUP BY run_id
UNION ALL
SELECT run_id, point, threshold, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM p
"""

PR_CURVE_SQL = f"""
WITH p AS ({CURVE_POINTS_SQL})
SELECT run_id, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, CASE WHEN max(P) > 0 THEN 0.0 END AS recall
FROM p GROUP BY run_id
UNION ALL
SELECT run_id, point, threshold, tp / (tp + fp), CASE WHEN P > 0 THEN tp / P END FROM p
"""

CURVE_AREAS_SQL = f"""
WITH p AS ({CURVE_POINTS_SQL}),
q AS (
  SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS prec,
    CASE WHEN point = 1 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE CAST(tp - pos AS DOUBLE) / ((tp - pos) + (fp - neg)) END AS prev_prec,
    CASE WHEN point = 1 THEN 1.0 ELSE CAST(tp - pos AS DOUBLE) / ((tp - pos) + (fp - neg)) END AS prev_prec_anchor
  FROM p
)
SELECT run_id,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((CAST(fp AS DOUBLE) / N - CAST(fp - neg AS DOUBLE) / N) * (CAST(tp AS DOUBLE) / P + CAST(tp - pos AS DOUBLE) / P) / 2) END AS roc_auc,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((CAST(tp AS DOUBLE) / P - CAST(tp - pos AS DOUBLE) / P) * (prec + prev_prec) / 2) END AS pr_auc,
  CASE WHEN max(P) > 0 THEN sum((CAST(tp AS DOUBLE) / P - CAST(tp - pos AS DOUBLE) / P) * (prec + prev_prec_anchor) / 2) END AS pr_area
FROM q GROUP BY run_id
"""

RANKING_METRICS_SQL = f"SELECT run_id, roc_auc, pr_auc FROM ({CURVE_AREAS_SQL})"

CURVE_AUC_SQL = f"SELECT run_id, roc_auc AS roc_area, pr_area FROM ({CURVE_AREAS_SQL})"

WRITE_METRICS_SQL = f"""
SELECT m.run_id, m.accuracy, m.precision, m.recall, m.f1_score, a.roc_auc, a.pr_auc, c.tn, c.fp, c.fn, c.tp
FROM ({CLASSIFICATION_METRICS_SQL}) m JOIN ({CURVE_AREAS_SQL}) a USING (run_id) JOIN ({CONFUSION_COUNTS_SQL}) c USING (run_id)
"""


_METRICS_TEMPLATE = WRITE_METRICS_SQL


def metrics_sql(scores: str) -> str:
    """The six metrics and confusion counts per run_id of a (run_id, cardio, score) relation."""
    return _METRICS_TEMPLATE.replace("SCORES", f"({scores})")


_HOLDOUT = "holdout_scores"
CONFUSION_COUNTS_SQL = CONFUSION_COUNTS_SQL.replace("SCORES", _HOLDOUT)
CONFUSION_MATRIX_SQL = CONFUSION_MATRIX_SQL.replace("SCORES", _HOLDOUT)
CLASSIFICATION_METRICS_SQL = CLASSIFICATION_METRICS_SQL.replace("SCORES", _HOLDOUT)
CURVE_POINTS_SQL = CURVE_POINTS_SQL.replace("SCORES", _HOLDOUT)
ROC_CURVE_SQL = ROC_CURVE_SQL.replace("SCORES", _HOLDOUT)
PR_CURVE_SQL = PR_CURVE_SQL.replace("SCORES", _HOLDOUT)
CURVE_AREAS_SQL = CURVE_AREAS_SQL.replace("SCORES", _HOLDOUT)
RANKING_METRICS_SQL = RANKING_METRICS_SQL.replace("SCORES", _HOLDOUT)
CURVE_AUC_SQL = CURVE_AUC_SQL.replace("SCORES", _HOLDOUT)
WRITE_METRICS_SQL = WRITE_METRICS_SQL.replace("SCORES", _HOLDOUT)

# The rising fit by its definition: for each score, the largest of the least mean shares of
# diseased records over all runs of neighbouring scores that start at or before and end at or after it.
CALIBRATE_SCORES_SQL = """
WITH s AS (
  SELECT run_id, score, count(*) AS n, count(*) FILTER (WHERE cardio = 1) AS d FROM holdout_scores
  WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL
), c AS (
  SELECT *, row_number() OVER w AS i, sum(n) OVER w AS cn, sum(d) OVER w AS cd FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score)
), least AS (
  SELECT a.run_id, a.i AS first, b.i AS last, min((b.cd - a.cd + a.d) / (b.cn - a.cn + a.n)::DOUBLE)
    OVER (PARTITION BY a.run_id, a.i ORDER BY b.i DESC) AS share
  FROM c a JOIN c b ON a.run_id = b.run_id AND a.i <= b.i
)
SELECT run_id, score, CAST(n AS BIGINT) AS rows, d / n::DOUBLE AS observed,
  (SELECT max(share) FROM least WHERE least.run_id = c.run_id AND least.last = c.i) AS calibrated
FROM c
"""

COMPARE_SCORING_RUNS_SQL = """
WITH s AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.cardio, a.score AS sa, b.score AS sb
  FROM holdout_scores a JOIN holdout_scores b ON a.id = b.id AND a.cardio = b.cardio AND a.run_id < b.run_id
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL AND NOT isnan(a.score) AND NOT isnan(b.score)
), p AS (
  SELECT run_a, run_b, cardio,
    (count(*) FILTER (WHERE cardio = 0) OVER la - count(*) FILTER (WHERE cardio = 0) OVER ea / 2.0) / count(*) FILTER (WHERE cardio = 0) OVER w AS a1,
    (count(*) FILTER (WHERE cardio = 0) OVER lb - count(*) FILTER (WHERE cardio = 0) OVER eb / 2.0) / count(*) FILTER (WHERE cardio = 0) OVER w AS b1,
    1 - (count(*) FILTER (WHERE cardio = 1) OVER la - count(*) FILTER (WHERE cardio = 1) OVER ea / 2.0) / count(*) FILTER (WHERE cardio = 1) OVER w AS a0,
    1 - (count(*) FILTER (WHERE cardio = 1) OVER lb - count(*) FILTER (WHERE cardio = 1) OVER eb / 2.0) / count(*) FILTER (WHERE cardio = 1) OVER w AS b0
  FROM s WINDOW w AS (PARTITION BY run_a, run_b), la AS (PARTITION BY run_a, run_b ORDER BY sa), lb AS (PARTITION BY run_a, run_b ORDER BY sb),
    ea AS (PARTITION BY run_a, run_b, sa), eb AS (PARTITION BY run_a, run_b, sb)
), t AS (
  SELECT run_a, run_b, count(*) AS records, avg(a1) FILTER (WHERE cardio = 1) AS auc_a, avg(b1) FILTER (WHERE cardio = 1) AS auc_b,
    sqrt(var_samp(a1 - b1) FILTER (WHERE cardio = 1) / count(*) FILTER (WHERE cardio = 1)
      + var_samp(a0 - b0) FILTER (WHERE cardio = 0) / count(*) FILTER (WHERE cardio = 0)) AS standard_error
  FROM p GROUP BY ALL
)
SELECT *, (auc_a - auc_b) / standard_error AS z,
  CASE WHEN abs((auc_a - auc_b) / standard_error) > 1.96 THEN CASE WHEN auc_a > auc_b THEN run_a ELSE run_b END END AS better
FROM t
"""

SUBGROUP_PERFORMANCE_SQL = f"""
WITH f AS ({DERIVED_FEATURES_SQL}),
s AS (SELECT h.run_id, h.cardio, h.score, f.* EXCLUDE (cardio) FROM holdout_scores h LEFT JOIN f ON h.id = f.id WHERE h.score IS NOT NULL AND NOT isnan(h.score)),
l AS (
  SELECT run_id, cardio, score, unnest(['gender', 'age_group', 'bp_category', 'bmi_category']) AS trait,
    coalesce(unnest([CAST(gender AS VARCHAR), age_group, bp_category, bmi_category]), 'not_clean') AS subgroup
  FROM s
), p AS (
  SELECT *, count(*) FILTER (WHERE cardio = 0) OVER (PARTITION BY run_id, trait, subgroup ORDER BY score)
    - count(*) FILTER (WHERE cardio = 0) OVER (PARTITION BY run_id, trait, subgroup, score) / 2.0 AS below
  FROM l
)
SELECT run_id, trait, subgroup, count(*) AS rows, count(*) FILTER (WHERE cardio = 1) AS diseased, avg(score) AS mean_score,
  avg(CAST(score > 0.5 AS INT)) FILTER (WHERE cardio = 1) AS sensitivity, avg(CAST(score <= 0.5 AS INT)) FILTER (WHERE cardio = 0) AS specificity,
  CASE WHEN min(cardio) < max(cardio) THEN avg(below) FILTER (WHERE cardio = 1) / count(*) FILTER (WHERE cardio = 0) END AS roc_auc
FROM p GROUP BY ALL
"""
