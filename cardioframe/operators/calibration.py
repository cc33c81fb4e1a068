"""Correcting probabilities to the observed share of positives, without changing their order.

The fit is the isotonic regression of the label on the score: the rising values with the
least squared error. They are the slopes of the lower convex hull of the points (records,
positives) summed up to each score. Hulls merge: each range of scores first keeps its own
corners, and only those meet in one task per group. Counts are whole numbers, and a convex
chain through whole points up to n has fewer than 4 * n^(2/3) corners, so a group of 10^9
records brings a few million corners at most, however many different scores it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.operators.ranking import running_totals


def lower_hull(records: list[int], positives: list[int]) -> list[int]:
    """Places of the corners of the lower convex hull of points sorted by ``records``."""
    corners: list[int] = []
    for i, (x, y) in enumerate(zip(records, positives, strict=True)):
        while len(corners) > 1:
            a, b = corners[-2], corners[-1]
            # The middle point stays only if the hull turns upwards there; products of whole numbers are exact.
            if (positives[b] - positives[a]) * (x - records[b]) < (y - positives[b]) * (records[b] - records[a]):
                break
            corners.pop()
        corners.append(i)
    return corners


def calibrate(scores: DataFrame, group: str = "run_id", label: str = "cardio", score: str = "score") -> DataFrame:
    """The calibrated probability of every distinct score of each group.

    Columns: the group, score, rows (records with that score), observed (share of positives
    among them) and calibrated. Records without a score are left out.
    """
    found = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = found.groupBy(group, F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).cast("long").alias("positives"))
    points = running_totals(counts, [group], F.col("score"), ["rows", "positives"]).select(
        group, "_range", "score", "rows", "positives",
        (F.col("before_rows") + F.col("rows")).alias("records"), (F.col("before_positives") + F.col("positives")).alias("found"))
    key = counts.schema[group].dataType.simpleString()

    def corners_of_range(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("records")
        first = part.iloc[0]
        x = [int(first["records"] - first["rows"]), *part["records"].tolist()]
        y = [int(first["found"] - first["positives"]), *part["found"].tolist()]
        kept = lower_hull(x, y)
        return pd.DataFrame({group: part[group].iloc[0], "_range": part["_range"].iloc[0], "records": [x[i] for i in kept], "found": [y[i] for i in kept]})

    def slopes_of_group(corners: pd.DataFrame) -> pd.DataFrame:
        ranges = corners.groupby("_range")["records"].agg(["min", "max"])
        points = corners[["records", "found"]].drop_duplicates().sort_values("records")
        x, y = points["records"].to_numpy(), points["found"].to_numpy()
        kept = lower_hull(x.tolist(), y.tolist())
        x, y = x[kept], y[kept]
        slopes = np.diff(y) / np.diff(x)
        # Each range gets the edges that its own scores lie on.
        first = np.searchsorted(x, ranges["min"].to_numpy(), side="right") - 1
        last = np.searchsorted(x, ranges["max"].to_numpy(), side="left")
        size = last - first
        edge = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return pd.DataFrame({group: corners[group].iloc[0], "_range": np.repeat(ranges.index.to_numpy(), size), "upto": x[edge + 1], "slope": slopes[edge]})

    def values_of_range(part: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        edges = edges.sort_values("upto")
        edge = np.searchsorted(edges["upto"].to_numpy(), part["records"].to_numpy(), side="left")
        return pd.DataFrame({
            group: part[group], "score": part["score"], "rows": part["rows"],
            "observed": part["positives"] / part["rows"], "calibrated": edges["slope"].to_numpy()[edge]})

    corners = points.groupBy(group, "_range").applyInPandas(corners_of_range, f"{group} {key}, _range int, records long, found long")
    edges = corners.groupBy(group).applyInPandas(slopes_of_group, f"{group} {key}, _range int, upto long, slope double")
    return points.groupBy(group, "_range").cogroup(edges.groupBy(group, "_range")).applyInPandas(
        values_of_range, f"{group} {key}, score double, rows long, observed double, calibrated double")
