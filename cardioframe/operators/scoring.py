"""Scoring validated requests with a linear model and explaining each score.

A stored model is a short list of terms: an intercept and, per input, a
weight on the standardised input with its centre and scale. Those terms
(at most one per known input) are read once on the driver and folded into
one Column expression, so scoring any number of rows is a projection with
no join and no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.functions import features as ff
from cardioframe.operators.derive import band_index_frame
from cardioframe.operators.modelling import load_model, predict
from cardioframe.operators.preparation import Preparation, derive_capped
from cardioframe.operators.validation import num, with_api_error
from cardioframe.schema import FEATURES, REQUEST_FIELDS

RESPONSE_COLUMNS = ["request_id", "prediction", "prediction_label", "probability", "confidence", "risk_level",
                    "bmi", "pulse_pressure", "risk_score", "explanation", "error_field", "error_code"]


@dataclass(frozen=True)
class LinearModel:
    """Intercept plus (feature, weight, mean, std) terms in input order."""

    model_id: int
    intercept: float
    terms: tuple[tuple[str, float, float, float], ...]

    #: Columns that the model adds to each response.
    details: ClassVar[list[str]] = []

    @property
    def features(self) -> list[str]:
        return [t[0] for t in self.terms]

    def logit(self, inputs: dict[str, Column]) -> Column:
        z = F.lit(self.intercept)
        for name, weight, mean, std in self.terms:
            z = z + F.lit(weight) * (inputs[name] - F.lit(mean)) / F.lit(std)
        return z

    def probability(self, inputs: dict[str, Column]) -> Column:
        return ff.sigmoid(self.logit(inputs))

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Adds ``p``, the probability of disease."""
        return df.withColumn("p", self.probability({f: F.col(f) for f in FEATURES}))


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline with the fences and band codes of its training rows."""

    pipeline: PipelineModel
    preparation: Preparation

    #: The measures that were clipped to a fence, and the bands that training never saw.
    details: ClassVar[list[str]] = ["capped", "unseen_bands"]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Adds ``p``, the probability of disease, NULL where an input is missing, and the ``details``.

        Values are capped, banded and coded as in training; the columns of ``df`` stay as given.
        """
        assembler, *rest = self.pipeline.stages
        pipeline = PipelineModel([assembler.copy().setHandleInvalid("keep"), *rest])
        given = df.select(F.struct("*").alias("given"), *REQUEST_FIELDS, F.lit(0.0).alias("label"))
        prepared = band_index_frame(derive_capped(given, self.preparation.fences), self.preparation.band_codes)
        capped = [F.when(F.col(f"given.{m}") != F.col(m), m) for m in self.preparation.fences]
        unseen = [F.when(~F.col(b).isin(list(codes)), b) for b, codes in self.preparation.band_codes.items()]
        return predict(pipeline, prepared).select(
            "given.*", F.when(~F.isnan("score"), F.col("score")).alias("p"),
            F.array_compact(F.array(*capped)).alias("capped"), F.array_compact(F.array(*unseen)).alias("unseen_bands"))


def load_trained_model(spark: SparkSession, path: str) -> TrainedModel:
    """The model that a training job saved in ``path``."""
    return TrainedModel(*load_model(path, spark))


def linear_model(pipeline: PipelineModel, model_id: int = 0) -> LinearModel:
    """The terms of a fitted pipeline: its coefficients with the centre and scale of each input."""
    assembler, scaler, lr = pipeline.stages
    stds = [float(s) or 1.0 for s in scaler.std]
    terms = zip(assembler.getInputCols(), map(float, lr.coefficients), map(float, scaler.mean), stds, strict=True)
    return LinearModel(model_id, float(lr.intercept), tuple(terms))


def load_linear_model(terms: DataFrame, model_id: int) -> LinearModel:
    """Reads one model's terms; refuses a model with unknown or too many inputs."""
    rows = (terms.where(F.col("model_id") == model_id).select("position", "feature", "weight", "mean", "std")
            .limit(len(FEATURES) + 2).collect())
    if len(rows) > len(FEATURES) + 1:
        raise ValueError(f"model {model_id} has more terms than known inputs")
    rows = sorted(rows, key=lambda r: r["position"])
    if not rows or rows[0]["position"] != 0:
        raise ValueError(f"model {model_id} has no intercept")
    inputs = tuple((r["feature"], float(r["weight"]), float(r["mean"]), float(r["std"])) for r in rows[1:])
    unknown = [t[0] for t in inputs if t[0] not in FEATURES]
    if unknown:
        raise ValueError(f"model {model_id} uses unknown inputs {unknown}")
    return LinearModel(model_id, float(rows[0]["weight"]), inputs)


def serving_inputs(values: dict[str, Column]) -> dict[str, Column]:
    """The seventeen inputs the scorer derives from request values: fixed band codes, no capping."""
    v = dict(values)
    v["bmi"] = ff.bmi(values["weight"], values["height"])
    v["pulse_pressure"] = values["ap_hi"] - values["ap_lo"]
    v["bp_category_idx"] = ff.serving_bp_index(values["ap_hi"], values["ap_lo"])
    v["age_group_idx"] = ff.serving_age_index(values["age_years"])
    v["bmi_category_idx"] = ff.serving_bmi_index(v["bmi"])
    v["risk_score"] = ff.lifestyle_score(values["cholesterol"], values["gluc"], values["smoke"], values["alco"], values["active"])
    return v


def valid_requests(df: DataFrame) -> DataFrame:
    """Requests that pass the service's rules, with their numeric values."""
    checked = with_api_error(df)
    return checked.where(F.col("error_code").isNull()).select("request_id", *[F.col(num(f)).alias(f) for f in REQUEST_FIELDS])


def serving_features(df: DataFrame) -> DataFrame:
    """The seventeen model inputs of every valid request."""
    valid = valid_requests(df)
    inputs = serving_inputs({f: F.col(f) for f in REQUEST_FIELDS})
    return valid.select("request_id", *[inputs[f].cast("double").alias(f) for f in FEATURES])


def risk_reasons_frame(features: DataFrame) -> DataFrame:
    c = F.col
    return features.withColumn("reasons", ff.risk_reasons(
        c("ap_hi"), c("ap_lo"), c("cholesterol"), c("gluc"), c("bmi"), c("smoke"), c("alco"), c("active"), c("age_years")))


def explained(features: DataFrame, model: LinearModel | TrainedModel) -> DataFrame:
    """Valid requests with probability, reasons, explanation kind and sentence."""
    df = model.with_probability(risk_reasons_frame(features))
    df = df.withColumn("kind", ff.explanation_kind(F.col("p"), F.col("reasons")))
    df = df.withColumns({"shown": ff.shown_reasons(F.col("kind"), F.col("reasons")),
                         "more": ff.more_reasons(F.col("kind"), F.col("reasons")).cast("int")})
    return df.withColumn("explanation", ff.explanation_sentence(
        F.col("kind"), F.col("shown"), F.col("more"), F.col("risk_score"), F.col("bmi"), F.col("age_years")))


def score_requests(df: DataFrame, model: LinearModel | TrainedModel, keep: list[str] | None = None) -> DataFrame:
    """One response per request: scored and explained when valid, else only its error.

    Invalid requests stay in the output with their first failure; the job
    never fails on bad input.
    """
    checked = with_api_error(df)
    inputs = serving_inputs({f: F.col(num(f)) for f in REQUEST_FIELDS})
    valid = F.col("error_code").isNull()
    keep = keep or []
    staged = checked.select("request_id", *keep, "error_field", "error_code",
                            *[F.when(valid, inputs[f].cast("double")).alias(f) for f in FEATURES])
    scored = explained(staged, model)
    p = F.col("p")
    ok = F.col("error_code").isNull()
    pred = F.when(ok, F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)))
    return scored.select(
        "request_id",
        pred.alias("prediction"),
        F.when(ok, F.when(p > 0.5, F.lit("has_disease")).otherwise(F.lit("no_disease"))).alias("prediction_label"),
        F.when(ok, F.struct((F.lit(1.0) - p).alias("no_disease"), p.alias("has_disease"))).alias("probability"),
        F.when(ok, ff.confidence(p)).alias("confidence"),
        F.when(ok, ff.risk_level(p)).alias("risk_level"),
        F.when(ok, F.bround(F.col("bmi"), 2)).alias("bmi"),
        F.when(ok, F.bround(F.col("pulse_pressure"), 2)).alias("pulse_pressure"),
        F.when(ok, F.col("risk_score")).alias("risk_score"),
        F.when(ok, F.col("explanation")).alias("explanation"),
        "error_field", "error_code", *[F.when(ok, F.col(c)).alias(c) for c in model.details], *keep,
    )


def response_json(responses: DataFrame) -> DataFrame:
    """Each response as one JSON object per request, as a service would return it."""
    fields = [c for c in RESPONSE_COLUMNS if c != "request_id"]
    return responses.select("request_id", F.to_json(F.struct(*fields)).alias("response"))
