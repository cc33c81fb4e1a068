"""Jobs that evaluate held-out scoring runs: one evaluation per ``run_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.operators import evaluation as ev
from cardioframe.operators.calibration import calibrate
from cardioframe.operators.cleaning import clean_records, with_age_years
from cardioframe.operators.derive import derive_features
from cardioframe.session import job_folder
from cardioframe.sources.tables import read_screenings, read_table

RUN = ["run_id"]


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores").select("run_id", "cardio", "score")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and percents of each run at the 0.5 threshold."""
    return ev.confusion_matrix(ev.confusion_counts(_scores(spark, tables_dir), RUN), RUN)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of each run."""
    return ev.classification_metrics(ev.confusion_counts(_scores(spark, tables_dir), RUN), RUN)


def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC and PR-AUC of each run over every distinct score."""
    areas = ev.curve_areas(ev.curve_points(_scores(spark, tables_dir), RUN), RUN)
    return areas.select("run_id", "roc_auc", "pr_auc")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(ev.curve_points(_scores(spark, tables_dir), RUN), RUN)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_curve(ev.curve_points(_scores(spark, tables_dir), RUN), RUN)


def curve_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid areas under the ROC curve and the precision-1-anchored PR curve."""
    areas = ev.curve_areas(ev.curve_points(_scores(spark, tables_dir), RUN), RUN)
    return areas.select("run_id", F.col("roc_auc").alias("roc_area"), F.col("pr_area_anchored").alias("pr_area"))


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each score of a run should read, given how often records with such scores were diseased."""
    return calibrate(_scores(spark, tables_dir))


def compare_scoring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one run ranks the held-out records better than another, for every pair of runs."""
    return ev.compare_runs(read_table(spark, tables_dir, "holdout_scores"))


def subgroup_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each run by sex and by age, pressure and BMI band; ids without a clean record form a subgroup."""
    traits = ["gender", "age_group", "bp_category", "bmi_category"]
    records = derive_features(with_age_years(clean_records(read_screenings(spark, tables_dir)))).select("id", *[F.col(t).cast("string").alias(t) for t in traits])
    scores = read_table(spark, tables_dir, "holdout_scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
    known = scores.join(records, "id", "left").fillna("not_clean", traits)
    return ev.subgroup_quality(known, traits)


def run_metrics(scores: DataFrame, group: list[str]) -> DataFrame:
    """Six metrics and the confusion counts per group."""
    scores = scores.where(F.col("score").isNotNull())
    counts = ev.confusion_counts(scores, group)
    cls = ev.classification_metrics(counts, group)
    areas = ev.curve_areas(ev.curve_points(scores, group), group).select(*group, "roc_auc", "pr_auc")
    return (cls.join(areas, group, "left").join(counts, group, "left")
            .select(*group, "accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc", "tn", "fp", "fn", "tp"))


def metrics_report_lines(metrics: DataFrame, group: list[str]) -> DataFrame:
    """A readable text report, one line per group, with values to 4 decimals."""
    parts = [F.format_string("%s=%s", F.lit(g), F.col(g).cast("string")) for g in group]
    parts += [F.format_string(f"{c}=%.4f", F.bround(F.col(c), 4)) for c in
              ("accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc")]
    parts += [F.format_string(f"{c}=%d", F.col(c)) for c in ("tn", "fp", "fn", "tp")]
    return metrics.select(F.concat_ws(" ", *parts).alias("value"))


def write_metrics_table(metrics: DataFrame, folder: str, group: list[str]) -> DataFrame:
    """Writes the metrics table and the 4-decimal report under ``folder``, replacing earlier copies."""
    metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    stored = metrics.sparkSession.read.parquet(f"{folder}/metrics")
    metrics_report_lines(stored, group).coalesce(1).write.mode("overwrite").text(f"{folder}/report")
    return stored


def write_metrics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Evaluates every run, saves the metrics table and report, and returns the saved table."""
    folder = folder or job_folder(spark, "holdout-metrics")
    return write_metrics_table(run_metrics(_scores(spark, tables_dir), RUN), folder, RUN)
