"""Curves and areas on small made-up score lists, and the ranking helper."""

import pytest
from pyspark.sql import functions as F

from cardioframe.operators import evaluation as ev
from cardioframe.operators.ranking import exact_quantiles, global_rank, running_totals

# Made-up (score, label) lists with areas worked out by hand: ROC, PR from the first precision, PR from 1.
CURVES = [
    ([(0.9, 0), (0.8, 1), (0.8, 0), (0.6, 1), (0.3, 1), (0.1, 0)], 0.388889, 0.377778, 0.377778),
    ([(0.9, 0), (0.9, 1), (0.6, 1), (0.1, 0)], 0.625, 0.541667, 0.666667),
]


@pytest.mark.parametrize("pairs,roc,pr,pr_anchor", CURVES)
def test_curve_areas(spark, pairs, roc, pr, pr_anchor):
    df = spark.createDataFrame([(1, s, y) for s, y in pairs], "run_id long, score double, cardio int")
    a = ev.curve_areas(ev.curve_points(df, ["run_id"]), ["run_id"]).first()
    assert round(a["roc_auc"], 6) == roc
    assert round(a["pr_auc"], 6) == pr
    assert round(a["pr_area_anchored"], 6) == pr_anchor


def test_curve_with_one_class_gives_null_areas(spark):
    df = spark.createDataFrame([(1, 0.4, 1), (1, 0.7, 1), (1, None, 0)], "run_id long, score double, cardio int")
    a = ev.curve_areas(ev.curve_points(df, ["run_id"]), ["run_id"]).first()
    assert a["roc_auc"] is None and a["pr_auc"] is None


def test_curve_points_match_brute_force(spark):
    import random

    rng = random.Random(7)
    # Made-up scores: run 1 is much larger, and all but a few of its scores lie within a millionth.
    rows = [(1, 0.5 + round(rng.random(), 3) / 1e6, rng.randint(0, 1)) for _ in range(6000)] + [(1, 0.1, 1), (1, 0.9, 0)]
    rows += [(2, round(rng.random(), 2), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "run_id long, score double, cardio int")
    got = {(r["run_id"], r["point"]): (r["threshold"], r["tp"], r["fp"], r["P"], r["N"]) for r in ev.curve_points(df, ["run_id"]).collect()}
    for run in (1, 2):
        mine = [(s, y) for r, s, y in rows if r == run]
        positive = sum(y for _, y in mine)
        for i, t in enumerate(sorted({s for s, _ in mine}, reverse=True), start=1):
            tp = sum(1 for s, y in mine if s >= t and y == 1)
            fp = sum(1 for s, y in mine if s >= t and y == 0)
            assert got.pop((run, i)) == (t, tp, fp, positive, len(mine) - positive)
    assert not got


def test_running_totals_spread_scores_close_to_one_value(spark):
    close = spark.range(4000).selectExpr("1L AS run_id", "0.5 + id / 1e9 AS score", "1L AS n")
    out = running_totals(close, ["run_id"], F.col("score"), ["n"])
    sizes = [r["count"] for r in out.groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    assert out.where("before_n <> round((score - 0.5) * 1e9) or all_n <> 4000").count() == 0


def test_global_rank_matches_sorted_order(spark):
    rows = [(i % 37, i) for i in range(500)]
    df = spark.createDataFrame(rows, "count long, value long").repartition(5)
    ranked = global_rank(df, [F.col("count").desc(), F.col("value").asc()], "rank", partitions=4).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["count"], r["value"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))


def test_exact_quantiles_equal_percentile(spark):
    # Made-up values: many close together, some repeated, and a group of one.
    values = spark.range(3000).selectExpr("id % 2 AS side", "CASE WHEN id % 7 = 0 THEN 3.5 ELSE sqrt(id) / 1e6 END AS value").union(spark.sql("SELECT 5L, 1.25D"))
    counts = values.groupBy("side", "value").agg(F.count("*").alias("n"))
    got = exact_quantiles(counts, ["side"], {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0})
    want = values.groupBy("side").agg(F.percentile("value", [0.0, 0.25, 0.5, 0.99, 1.0]).alias("q"))
    assert {r[0]: list(r)[1:] for r in got.collect()} == {r.side: pytest.approx(r.q, rel=1e-15) for r in want.collect()}


def test_confusion_counts_sum_to_scored_rows(spark, sf001):
    df = spark.read.parquet(f"{sf001}/holdout_scores.parquet")
    c = ev.confusion_counts(df, ["run_id"]).collect()
    n = {r["run_id"]: r["n"] for r in df.where("score is not null").groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    for r in c:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == n[r["run_id"]]
