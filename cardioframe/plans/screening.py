"""Jobs over the raw screening table: cleaning, features and exploratory reports.

Every job takes a session and the folder holding the tables and returns a
DataFrame; nothing row-level is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.operators import distribution as dist
from cardioframe.operators import profile as prof
from cardioframe.operators.cleaning import (
    cap_outliers as _cap, clean_records, drop_duplicates, filter_plausible as _plausible, fit_fences,
)
from cardioframe.operators.derive import derive_features as _derive, index_categories as _index, with_bp_code
from cardioframe.schema import BAND_COLUMNS, CATEGORICALS, MEASURES, RAW_COLUMNS, REQUEST_FIELDS
from cardioframe.sources.tables import read_screenings

# Columns whose histograms and densities are reported.
SHAPE_COLUMNS = MEASURES + ["bmi", "pulse_pressure"]
# Bins per column in the per-class histograms.
CLASS_HISTOGRAM_BINS = {"age_years": 30, "height": 30, "weight": 30, "ap_hi": 30, "ap_lo": 30, "risk_score": 11}
# Measure pairs of the scatter-plot counts: (x, y).
MEASURE_PAIRS = {
    "height_weight": ("height", "weight"),
    "age_ap_hi": ("age_years", "ap_hi"),
    "age_ap_lo": ("age_years", "ap_lo"),
    "ap_hi_ap_lo": ("ap_hi", "ap_lo"),
}
# The eleven inputs, in request order, whose correlations are reported.
CORRELATION_COLUMNS = REQUEST_FIELDS


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_records(read_screenings(spark, tables_dir))


def derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derive(clean(spark, tables_dir))


def filter_plausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening records whose measures are all plausible."""
    return _plausible(read_screenings(spark, tables_dir))


def drop_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible records with exact copies removed: the clean rows."""
    return drop_duplicates(_plausible(read_screenings(spark, tables_dir)))


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures of clean records clipped to their interquartile fences."""
    rows = clean(spark, tables_dir)
    out = _cap(rows, fit_fences(rows, MEASURES))
    return out.select("id", *MEASURES)


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived features and bands of clean, uncapped records."""
    return derived(spark, tables_dir).select(
        "id", "cardio", "age_years", "bmi", "pulse_pressure", "bp_category", "age_group", "bmi_category", "risk_score"
    )


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of the three band labels."""
    return _index(derived(spark, tables_dir), BAND_COLUMNS).select(
        "id", "bp_category_idx", "age_group_idx", "bmi_category_idx"
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten raw records with the smallest ids."""
    return prof.preview_rows(read_screenings(spark, tables_dir), 10, "id")


def value_counts(spark: SparkSession, tables_dir: str, column: str = "cholesterol") -> DataFrame:
    """Clean rows per value of a column, ranked by frequency."""
    return prof.value_counts(clean(spark, tables_dir), column)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.histogram(derived(spark, tables_dir), SHAPE_COLUMNS)


def histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.histogram_by_class(derived(spark, tables_dir), CLASS_HISTOGRAM_BINS)


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.density_curve(derived(spark, tables_dir), SHAPE_COLUMNS)


def density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(spark, tables_dir)
    return dist.density_by_class(_cap(rows, fit_fences(rows, MEASURES)), MEASURES)


def distribution_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.distribution_shape(clean(spark, tables_dir), MEASURES)


def category_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.category_by_class(with_bp_code(clean(spark, tables_dir)), CATEGORICALS + ["bp_code"])


def crosstab_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.crosstab_by_class(derived(spark, tables_dir), ["age_group", "bmi_category", "bp_category"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.correlation_matrix(clean(spark, tables_dir), CORRELATION_COLUMNS + ["cardio"])


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.target_correlation(clean(spark, tables_dir), CORRELATION_COLUMNS)


def pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.pair_density(clean(spark, tables_dir), MEASURE_PAIRS, bins=20)


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.table_overview(read_screenings(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_columns(read_screenings(spark, tables_dir))


def approx_quartiles(spark: SparkSession, tables_dir: str, rel_err: float = 0.01) -> DataFrame:
    return prof.approx_quartiles(clean(spark, tables_dir).withColumn("age_years", F.col("age") / 365), MEASURES, rel_err)


def column_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_mode(read_screenings(spark, tables_dir))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.rule_violations(read_screenings(spark, tables_dir))


def filter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.filter_retention(read_screenings(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_counts(read_screenings(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.duplicate_report(_plausible(read_screenings(spark, tables_dir)).select(*RAW_COLUMNS))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_distribution(clean(spark, tables_dir), "cardio")


def class_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_imbalance(prof.class_distribution(clean(spark, tables_dir), "cardio"), "cardio")


def grouped_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.grouped_center(clean(spark, tables_dir), MEASURES)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.box_stats(clean(spark, tables_dir), MEASURES)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.outlier_report(clean(spark, tables_dir), MEASURES)


def capping_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.capping_effect(clean(spark, tables_dir), MEASURES)


def disease_rate_by_pressure_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate of clean records per blood-pressure band."""
    rows = derived(spark, tables_dir).where(F.col("bp_category").isNotNull())
    out = rows.groupBy("bp_category").agg(
        F.count_if(F.col("cardio") == 0).cast("long").alias("cardio_0"),
        F.count_if(F.col("cardio") == 1).cast("long").alias("cardio_1"),
    )
    total = F.col("cardio_0") + F.col("cardio_1")
    return out.select("bp_category", "cardio_0", "cardio_1", total.alias("rows"),
                      F.try_divide(F.col("cardio_1").cast("double"), total).alias("disease_rate"))
