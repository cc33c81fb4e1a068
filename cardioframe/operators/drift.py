"""How far the values a model is asked about lie from those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.functions.numbers import nan_to_null
from cardioframe.operators.ranking import running_totals
from cardioframe.operators.reshape import stacked


def input_drift(training: DataFrame, requests: DataFrame, inputs: list[str]) -> DataFrame:
    """One row per input with both sides' counts and means, their distance and the share outside.

    ``distance`` is the largest gap between the two cumulative distributions (the two-sample
    Kolmogorov-Smirnov statistic), ``outside_percent`` the percent of request values beyond
    every training value. Both follow from one table of value counts and its running sums.
    NULL and NaN are left out for each input; figures lacking values are NULL.
    """
    spark = training.sparkSession
    sides = [("training", training), ("request", requests)]
    values = None
    for side, df in sides:
        own = stacked(df, inputs, key_name="input").select(
            "input", nan_to_null(F.col("value")).alias("value"), *[F.lit(int(side == name)).cast("long").alias(name) for name, _ in sides])
        values = own if values is None else values.unionByName(own)
    counts = values.where("value is not null").groupBy("input", "value").agg(F.sum("training").alias("training"), F.sum("request").alias("request"))
    c = running_totals(counts, ["input"], F.col("value"), ["training", "request"])
    gap = F.abs(F.try_divide(F.col("before_training") + F.col("training"), F.col("all_training"))
                - F.try_divide(F.col("before_request") + F.col("request"), F.col("all_request")))
    below, above = F.col("before_training") + F.col("training") == 0, F.col("before_training") == F.col("all_training")
    found = c.groupBy("input").agg(
        F.sum("training").alias("training_rows"), F.sum("request").alias("request_rows"),
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side, _ in sides],
        F.max(gap).alias("distance"),
        F.when(F.sum("training") > 0, F.try_divide(100.0 * F.sum(F.when(below | above, F.col("request")).otherwise(0)), F.sum("request"))).alias("outside_percent"),
    )
    names = spark.createDataFrame([(name,) for name in inputs], "input string")
    return names.join(found, "input", "left").fillna(0, ["training_rows", "request_rows"])
