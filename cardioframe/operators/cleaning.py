"""Plausibility filtering, de-duplication and interquartile capping of screening records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.functions.features import age_years
from cardioframe.functions.numbers import nan_to_null
from cardioframe.schema import MEASURES, RAW_COLUMNS

# Inclusive cleaning ranges of the five body measures; ap_hi must also exceed ap_lo.
CLEAN_RULES = {
    "age_years": (30, 70),
    "height": (140, 200),
    "weight": (40, 150),
    "ap_hi": (80, 200),
    "ap_lo": (60, 140),
}


def with_age_years(df: DataFrame) -> DataFrame:
    """Adds ``age_years`` (age in days / 365) when the frame lacks it."""
    if "age_years" in df.columns:
        return df
    return df.withColumn("age_years", age_years("age"))


def _measure(df: DataFrame, name: str) -> Column:
    if name == "age_years" and "age_years" not in df.columns:
        return age_years("age")
    return F.col(name)


def _range(c: Column, lo: float, hi: float) -> Column:
    # Spark orders NaN above every number, so NaN fails the upper bound; NULL fails both.
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def plausible(df: DataFrame, rules: dict = CLEAN_RULES) -> Column:
    """True when every measure is inside its inclusive range and ap_hi > ap_lo; NULL when a measure is NULL.

    The tests are plain comparisons on the stored columns, so the Parquet
    scan receives them as pushed filters. Age in years is also bounded
    through the stored day count when the bounds are whole days.
    """
    cond = None
    for name, (lo, hi) in rules.items():
        if name == "age_years" and "age_years" not in df.columns:
            test = _range(age_years("age"), lo, hi)
            if float(lo * 365).is_integer() and float(hi * 365).is_integer():
                test = _range(F.col("age"), int(lo * 365), int(hi * 365)) & test
        else:
            test = _range(F.col(name), lo, hi)
        cond = test if cond is None else cond & test
    return cond & (F.col("ap_hi") > F.col("ap_lo"))


def filter_plausible(df: DataFrame, rules: dict = CLEAN_RULES) -> DataFrame:
    """Keeps rows that pass every cleaning rule; NULL or NaN in a measure drops the row."""
    return df.where(plausible(df, rules))


def drop_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Removes rows equal in every column (or in ``subset``), keeping one copy.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    The partial aggregation runs before the shuffle, so repeated rows of a
    hot key are collapsed on the map side.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def clean_records(df: DataFrame) -> DataFrame:
    """Plausible, de-duplicated raw records: the rows the reports call clean."""
    return drop_duplicates(filter_plausible(df.select(*RAW_COLUMNS)))


@dataclass(frozen=True)
class Fence:
    q1: float
    q3: float
    k: float = 1.5

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def lower(self) -> float:
        return self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float:
        return self.q3 + self.k * self.iqr


def quartile_expr(c: Column, probs=(0.25, 0.75)) -> Column:
    """Exact, linearly interpolated quantiles of a column.

    Spark's ``percentile`` keeps one counter per distinct value in its
    partial aggregation buffer, so memory follows the number of distinct
    values, not rows; the body measures have few distinct values.
    """
    return F.percentile(nan_to_null(c.cast("double")), list(probs))


def fit_fences(df: DataFrame, cols: list[str] = MEASURES, k: float = 1.5) -> dict[str, Fence | None]:
    """Interquartile fences of each column, from one aggregation over the data.

    Only the two quartiles per column reach the driver; capping then applies
    them as literals, a pure projection with no join.
    """
    df = with_age_years(df)
    row = df.agg(*[quartile_expr(F.col(c)).alias(c) for c in cols]).first()
    fences = {}
    for c in cols:
        q = row[c]
        fences[c] = None if q is None or q[0] is None else Fence(float(q[0]), float(q[1]), k)
    return fences


def capped(c: Column, fence: Fence | None) -> Column:
    """A value clipped to its fences; NULL stays NULL."""
    v = c.cast("double")
    if fence is None:
        return v
    return (
        F.when(v < F.lit(fence.lower), F.lit(fence.lower))
        .when(v > F.lit(fence.upper), F.lit(fence.upper))
        .otherwise(v)
    )


def cap_outliers(df: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    """Replaces each fenced column by its clipped double; no row is removed."""
    df = with_age_years(df)
    return df.withColumns({c: capped(F.col(c), f) for c, f in fences.items()})
