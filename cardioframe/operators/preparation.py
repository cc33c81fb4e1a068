"""Turning clean screening records into model inputs, with every fitted step saved.

``fit_preparation`` learns, from the rows it is given, the interquartile
fences of the five measures, the frequency codes of the three band labels
and the centre and scale of the seventeen inputs. All three are a handful
of numbers per column; they reach the driver and are applied as literal
expressions, so preparing any number of rows is a projection.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.functions.numbers import nan_to_null
from cardioframe.operators.cleaning import Fence, cap_outliers, fit_fences, with_age_years
from cardioframe.operators.derive import band_index_frame, derive_features, fit_band_codes
from cardioframe.schema import BAND_COLUMNS, FEATURES, MEASURES, RAW_COLUMNS

PROCESSED_COLUMNS = [
    "id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active",
    "cardio", "age_years", "bmi", "pulse_pressure", "bp_category", "age_group", "bmi_category", "risk_score",
    "bp_category_idx", "age_group_idx", "bmi_category_idx", "features", "scaled_features",
]


@dataclass
class Preparation:
    """Fitted fences and band codes, and optionally the input scaling."""

    fences: dict[str, Fence | None]
    band_codes: dict[str, dict[str, float]]
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def to_json(self) -> str:
        return json.dumps({
            "fences": {c: None if f is None else [f.q1, f.q3, f.k] for c, f in self.fences.items()},
            "band_codes": self.band_codes,
            "scaling": {c: list(v) for c, v in self.scaling.items()},
            "features": self.features,
        })

    @staticmethod
    def from_json(text: str) -> "Preparation":
        d = json.loads(text)
        fences = {c: None if v is None else Fence(v[0], v[1], v[2]) for c, v in d["fences"].items()}
        scaling = {c: (v[0], v[1]) for c, v in d.get("scaling", {}).items()}
        return Preparation(fences, d["band_codes"], scaling, d.get("features", list(FEATURES)))


def derive_capped(df: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    """Caps the measures, then derives features and bands from the capped values."""
    return derive_features(cap_outliers(with_age_years(df), fences))


def fit_preparation(clean: DataFrame) -> Preparation:
    """Fits fences on the rows, then band codes on the capped, derived rows."""
    fences = fit_fences(clean, MEASURES)
    codes = fit_band_codes(derive_capped(clean, fences), BAND_COLUMNS)
    return Preparation(fences, codes)


def _complete(features: list[str]) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return cond


# Raw columns every input depends on: when all are present, only a band code can still be missing.
INPUT_SOURCES = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"]


def prepare_inputs(clean: DataFrame, prep: Preparation) -> DataFrame:
    """Capped, derived, band-coded rows with every input present, and the ``features`` array.

    Rows lacking a raw source of an input are dropped before deriving, a
    filter on stored columns. With every source present each derived input
    is present too (a label the codes never saw gets the next free code),
    so no filter on derived values is needed and the stage stays in
    generated code.
    """
    df = clean.where(_complete(INPUT_SOURCES))
    df = band_index_frame(derive_capped(df, prep.fences), prep.band_codes)
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in prep.features]))


def fit_scaling(prepared: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each input over the rows.

    One vector summary over the ``features`` array: a single compact
    aggregate with map-side partial summaries.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    summary = prepared.select(Summarizer.metrics("mean", "std", "count").summary(array_to_vector("features")).alias("s")).first()["s"]
    if summary is None or summary["count"] == 0:
        return {c: (None, None) for c in features}
    means, stds = summary["mean"].toArray(), summary["std"].toArray()
    single = summary["count"] < 2
    return {c: (float(means[i]), None if single else float(stds[i])) for i, c in enumerate(features)}


def scaled(c: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or 0 when the deviation is 0 or undefined."""
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(0.0)
    return (c - F.lit(mean)) / F.lit(std)


def with_scaled(prepared: DataFrame, prep: Preparation) -> DataFrame:
    """Adds ``scaled_features`` from the elements of the ``features`` array."""
    return prepared.withColumn("scaled_features", F.array(*[
        scaled(F.col("features")[i], *prep.scaling[c]) for i, c in enumerate(prep.features)
    ]))


def processed_table(raw_clean: DataFrame, prep: Preparation | None = None) -> tuple[DataFrame, Preparation]:
    """The processed table of clean rows: 25 columns, raw and scaled input arrays."""
    prep = prep or fit_preparation(raw_clean)
    prepared = prepare_inputs(raw_clean.select(*RAW_COLUMNS), prep)
    if not prep.scaling:
        prep.scaling = fit_scaling(prepared, prep.features)
    out = with_scaled(prepared, prep)
    return out.select(*PROCESSED_COLUMNS).withColumn("risk_score", F.col("risk_score").cast("int")), prep
