"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from cardioframe.plans import holdout, holdout_sql, modelling, modelling_sql, screening, screening_sql
from oracle import assert_same

CASES = {
    **{n: (getattr(screening, n), getattr(screening_sql, n.upper() + "_SQL")) for n in [
        "filter_plausible", "drop_duplicate_records", "cap_outliers", "derive_features", "index_categories",
        "preview_rows", "value_counts", "histogram", "histogram_by_class", "density_curve", "density_by_class",
        "distribution_shape", "category_by_class", "crosstab_by_class", "correlation_matrix", "target_correlation",
        "pair_density", "table_overview", "column_mode", "rule_violations", "filter_retention", "missing_counts",
        "duplicate_report", "class_distribution", "class_imbalance", "grouped_center", "box_stats", "outlier_report",
        "capping_effect", "disease_rate_by_pressure_band"]},
    **{n: (getattr(holdout, n), getattr(holdout_sql, n.upper() + "_SQL")) for n in [
        "confusion_matrix", "classification_metrics", "ranking_metrics", "roc_curve", "pr_curve", "curve_auc",
        "write_metrics", "calibrate_scores", "compare_scoring_runs", "subgroup_performance"]},
    **{n: (getattr(modelling, n), getattr(modelling_sql, n.upper() + "_SQL")) for n in [
        "prepare_screenings", "load_or_prepare", "standardize_features", "describe_features", "distinct_counts",
        "stage_funnel", "feature_manifest", "feature_importance", "predict_fixed_model", "evaluate_fixed_model",
        "quality_scorecard"]},
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    import os

    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)
