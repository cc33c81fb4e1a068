"""Derived screening features: age in years, BMI, pulse pressure, bands and risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.functions import features as ff
from cardioframe.operators.cleaning import with_age_years


def derive_features(df: DataFrame) -> DataFrame:
    """Adds age_years, bmi, pulse_pressure, the three band labels and risk_score.

    Uses whatever height, weight and pressure columns the frame holds, so it
    serves both raw and capped records.
    """
    df = with_age_years(df)
    df = df.withColumns(
        {
            "bmi": ff.bmi("weight", "height"),
            "pulse_pressure": ff.pulse_pressure("ap_hi", "ap_lo"),
        }
    )
    return df.withColumns(
        {
            "bp_category": ff.bp_category("ap_hi", "ap_lo"),
            "age_group": ff.age_group("age_years"),
            "bmi_category": ff.bmi_category("bmi"),
            "risk_score": ff.risk_score(
                "age_years", "bmi", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"
            ),
        }
    )


def with_bp_code(df: DataFrame) -> DataFrame:
    """Adds the pressure code 0..3 of the training bands."""
    return df.withColumn("bp_code", ff.bp_code("ap_hi", "ap_lo"))


def band_index_frame(df: DataFrame, mapping: dict[str, dict[str, float]]) -> DataFrame:
    """Applies fitted label-to-code maps as literal ``CASE`` expressions.

    A label the fit never saw gets the next free code, so rows from a later
    or held-out batch still receive a code; a NULL label stays NULL.
    """
    cols = {}
    for col, codes in mapping.items():
        expr = F.when(F.col(col).isNull(), F.lit(None).cast("double"))
        for label, code in codes.items():
            expr = expr.when(F.col(col) == label, F.lit(float(code)))
        cols[f"{col}_idx"] = expr.otherwise(F.lit(float(len(codes))))
    return df.withColumns(cols)


def fit_band_codes(df: DataFrame, cols: list[str]) -> dict[str, dict[str, float]]:
    """Codes each band label by descending frequency, ties by lower-case label.

    Labels are counted with map-side partial counts; only the few distinct
    labels and their counts reach the driver.
    """
    from cardioframe.operators.reshape import stacked

    long = stacked(df, cols, value_name="label", cast="string").where(F.col("label").isNotNull())
    counts = long.groupBy("column", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    mapping: dict[str, dict[str, float]] = {c: {} for c in cols}
    for c in cols:
        rows = sorted((r for r in counts if r["column"] == c), key=lambda r: (-r["n"], r["label"].lower().encode()))
        mapping[c] = {r["label"]: float(i) for i, r in enumerate(rows)}
    return mapping


def index_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``<col>_idx`` codes numbered by descending label frequency."""
    return band_index_frame(df, fit_band_codes(df, cols))
