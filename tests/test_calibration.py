"""Calibrated scores against pooling of adjacent violators, one score after the other."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cardioframe.operators.calibration import calibrate


def pooled(counts):
    """Calibrated value of each (rows, positives), pooling neighbours as long as a share falls."""
    blocks = []
    for rows, positives in counts:
        blocks.append([rows, positives, 1])
        while len(blocks) > 1 and Fraction(blocks[-2][1], blocks[-2][0]) >= Fraction(blocks[-1][1], blocks[-1][0]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return [p / n for n, p, size in blocks for _ in range(size)]


@pytest.mark.parametrize("shape", ["rising", "falling", "noise"])
def test_calibrated_values_equal_pooling(spark, shape):
    draw = random.Random(shape)
    chance = {"rising": lambda s: s, "falling": lambda s: 1 - s, "noise": lambda s: 0.4}[shape]
    # Made-up scores: the first run holds nearly all rows, most of them with scores of their own.
    rows = [(1, s, int(draw.random() < chance(s))) for s in (round(draw.random(), 4) for _ in range(5000))]
    rows += [(2, s / 10, int(draw.random() < chance(s / 10))) for s in range(11)] + [(1, None, 1), (1, float("nan"), 0), (3, None, 1)]
    df = spark.createDataFrame(rows, "run_id long, score double, cardio int")
    got = {(r.run_id, r.score): r for r in calibrate(df).collect()}
    squeezed = calibrate(df.withColumn("score", F.col("score") / 1e6 + 3)).orderBy("run_id", "score").collect()
    for run in (1, 2):
        scores = sorted({s for r, s, _ in rows if r == run and s is not None and s == s})
        labels = {s: [] for s in scores}
        for r, s, y in rows:
            if r == run and s in labels:
                labels[s].append(y)
        want = pooled([(len(y), sum(y)) for y in labels.values()])
        mine = [got.pop((run, s)) for s in scores]
        assert [r.calibrated for r in mine] == pytest.approx(want, abs=1e-15)
        assert [r.observed for r in mine] == [sum(y) / len(y) for y in labels.values()]
        assert [r.calibrated for r in squeezed if r.run_id == run] == [r.calibrated for r in mine]
    assert not got


def test_no_scores_give_no_rows(spark):
    assert calibrate(spark.createDataFrame([], "run_id long, score double, cardio int")).count() == 0
