"""Jobs over the scoring-request log: parsing, validation, scoring and per-site summaries.

Every job first reduces the log to one row per request (the earliest
delivery), so redelivered and double-logged requests count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.functions.features import age_years, risk_level
from cardioframe.operators import scoring as sc
from cardioframe.operators import validation as va
from cardioframe.operators.cleaning import clean_records
from cardioframe.operators.drift import input_drift
from cardioframe.operators.ranking import running_totals
from cardioframe.plans.modelling import scored_records
from cardioframe.schema import BASIC_FEATURES, REQUEST_FIELDS
from cardioframe.session import checkpoint_root
from cardioframe.sources.requests import REQUEST_COLUMNS, read_requests as _read_requests
from cardioframe.sources.tables import read_screenings, read_table

DEFAULT_MODEL = 1
RISK_LEVELS = ["low", "medium", "high", "very_high"]


def fixed_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> sc.LinearModel:
    return sc.load_linear_model(read_table(spark, tables_dir, "model_terms"), model_id)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with its eleven field texts."""
    return _read_requests(spark, tables_dir).select(*REQUEST_COLUMNS)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.check_required(_read_requests(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.coerce_numeric(_read_requests(spark, tables_dir))


def validate_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.validate_api(_read_requests(spark, tables_dir))


def validate_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.validate_form(_read_requests(spark, tables_dir))


def validate_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.validate_model_input(_read_requests(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.fill_defaults(_read_requests(spark, tables_dir))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.serving_features(_read_requests(spark, tables_dir))


def risk_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.risk_reasons_frame(sc.serving_features(_read_requests(spark, tables_dir))).select("request_id", "reasons")


def explain_risk(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model = fixed_model(spark, tables_dir, model_id)
    out = sc.explained(sc.serving_features(_read_requests(spark, tables_dir)), model)
    return out.select("request_id", "kind", "shown", "more", "explanation")


def score_requests(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Validated, scored and explained response for every request."""
    return sc.score_requests(_read_requests(spark, tables_dir), fixed_model(spark, tables_dir, model_id))


def validation_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per channel and first service validation error."""
    checked = va.with_api_error(_read_requests(spark, tables_dir))
    return checked.groupBy("channel", "error_field", "error_code").agg(F.count(F.lit(1)).alias("requests"))


def validation_profile_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per combination of the service, form and scorer validation outcomes."""
    codes = va.profile_codes(_read_requests(spark, tables_dir))
    return codes.groupBy("api_code", "form_code", "model_code").agg(F.count(F.lit(1)).alias("requests"))


def site_summary(responses: DataFrame) -> DataFrame:
    """Per-site volumes, failures, risk-level mix and mean probability of scored responses.

    Sites are aggregated with map-side partial counts, so a site sending a
    large share of all requests does not overload one task.
    """
    ok = F.col("error_code").isNull()
    return responses.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~ok).cast("long").alias("invalid"),
        *[F.count_if(ok & (F.col("risk_level") == lvl)).cast("long").alias(lvl) for lvl in RISK_LEVELS],
        F.count_if(ok & (F.col("prediction") == 1)).cast("long").alias("predicted_disease"),
        F.avg(F.when(ok, F.col("probability.has_disease"))).alias("mean_probability"),
    )


def site_risk_summary(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    responses = sc.score_requests(_read_requests(spark, tables_dir), fixed_model(spark, tables_dir, model_id), keep=["site_id"])
    return site_summary(responses)


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far requests lie from the clean screening records, input by input.

    Both sides get their inputs as the scorer derives them, without capping.
    """
    records = clean_records(read_screenings(spark, tables_dir)).withColumn("age_years", age_years("age"))
    inputs = sc.serving_inputs({f: F.col(f).cast("double") for f in REQUEST_FIELDS})
    training = records.select(*[inputs[f].alias(f) for f in BASIC_FEATURES])
    return input_drift(training, serving_features(spark, tables_dir), BASIC_FEATURES)


def model_upgrade_impact(spark: SparkSession, tables_dir: str, old_model: int = 2, new_model: int = DEFAULT_MODEL) -> DataFrame:
    """Valid requests per risk level under an old and a new model, with changed classes and the mean change in probability.

    Requests are read and checked once; each model adds one expression to the same row.
    """
    old, new = (fixed_model(spark, tables_dir, m) for m in (old_model, new_model))
    both = old.with_probability(serving_features(spark, tables_dir)).withColumnRenamed("p", "old")
    both = new.with_probability(both).withColumnRenamed("p", "new")
    return both.groupBy(risk_level("old").alias("old_level"), risk_level("new").alias("new_level")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((F.col("old") > 0.5) != (F.col("new") > 0.5)).cast("long").alias("class_changes"),
        F.avg(F.col("new") - F.col("old")).alias("mean_change"),
    )


def rank_among_peers(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """How each valid request's risk compares with screened people of the same sex and age in whole years.

    The scores that requests ask about join the counts of the records' scores; running counts
    over both then tell how many peers lie below each of them.
    """
    model = fixed_model(spark, tables_dir, model_id)
    checkpoint_root(spark)
    peer = [F.col("gender").cast("int").alias("sex"), F.floor("age_years").alias("years")]
    # Stored once: bodies are costly to parse, and their scores are needed twice.
    asked = model.with_probability(serving_features(spark, tables_dir)).select("request_id", *peer, F.col("p").alias("score")).checkpoint()
    records = scored_records(spark, tables_dir, model).select(*peer, "score", F.lit(1).alias("peers"), F.col("cardio").alias("diseased"))
    both = records.unionByName(asked.select("sex", "years", "score", F.lit(0).alias("peers"), F.lit(0).alias("diseased")))
    counts = both.groupBy("sex", "years", "score").agg(F.sum("peers").alias("peers"), F.sum("diseased").alias("diseased"))
    placed = running_totals(counts, ["sex", "years"], F.col("score"), ["peers", "diseased"])
    return asked.join(placed, ["sex", "years", "score"]).select(
        "request_id", F.col("score").alias("has_disease"), F.col("all_peers").alias("peers"),
        F.try_divide(100 * (F.col("before_peers") + F.col("peers") / 2), F.col("all_peers")).alias("percentile"),
        F.try_divide(100.0 * F.col("all_diseased"), F.col("all_peers")).alias("diseased_percent"),
    )
