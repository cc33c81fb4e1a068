"""Turning one wide aggregate row into a long report, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_report(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Explodes a list of same-typed structs into one row each.

    ``agg_row`` is a one-row aggregate; each struct becomes an output row, so a
    report over many columns costs a single pass over the data.
    """
    return agg_row.select(F.inline(F.array(*structs)))


def stacked(df: DataFrame, cols: list[str], value_name: str = "value", key_name: str = "column",
            keep: list[str] | None = None, cast: str = "double") -> DataFrame:
    """Unpivots ``cols`` into (key, value) rows, keeping ``keep`` columns alongside."""
    keep = keep or []
    pairs = [F.struct(F.lit(c).alias(key_name), F.col(c).cast(cast).alias(value_name)) for c in cols]
    return df.select(*keep, F.inline(F.array(*pairs)))
