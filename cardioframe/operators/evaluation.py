"""Classification and ranking quality of scored records, per evaluation group.

Curves are built from (group, score) counts and their running sums, which
``running_totals`` takes over ranges of scores, so that neither one evaluation
run with most rows nor scores close to one value end up in one task. Each
curve point also carries the previous point's sums (its own sums minus its
counts), so areas need no ``lag``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.operators.joins import attach_stats
from cardioframe.operators.ranking import running_totals
from cardioframe.session import checkpoint_root


def _prediction(score: Column, threshold: float) -> Column:
    return F.when(score > threshold, F.lit(1)).otherwise(F.lit(0))


def confusion_counts(df: DataFrame, group: list[str], label: str = "cardio", score: str = "score",
                     threshold: float = 0.5) -> DataFrame:
    """TN, FP, FN and TP per group at a threshold; rows without a score are left out."""
    rows = df.where(F.col(score).isNotNull())
    pred = _prediction(F.col(score), threshold)
    y = F.col(label)
    return rows.groupBy(*group).agg(
        F.count_if((y == 0) & (pred == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (pred == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (pred == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (pred == 1)).cast("long").alias("tp"),
    )


def confusion_matrix(counts: DataFrame, group: list[str]) -> DataFrame:
    """Confusion counts with each cell as a percent of the group's rows."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(*group, "tn", "fp", "fn", "tp",
                         *[F.try_divide(F.col(c) * 100.0, n).alias(f"{c}_percent") for c in ("tn", "fp", "fn", "tp")])


def classification_metrics(counts: DataFrame, group: list[str]) -> DataFrame:
    """Accuracy and label-share-weighted precision, recall and F1 from confusion counts."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    def f1(p, r):
        return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    w0, w1 = (tn + fp) / n, (tp + fn) / n
    return counts.select(
        *group,
        ((tn + tp) / n).alias("accuracy"),
        (w0 * p0 + w1 * p1).alias("precision"),
        (w0 * r0 + w1 * r1).alias("recall"),
        (w0 * f1(p0, r0) + w1 * f1(p1, r1)).alias("f1_score"),
    )


def curve_points(df: DataFrame, group: list[str], label: str = "cardio", score: str = "score") -> DataFrame:
    """One row per group and distinct score, numbered from the highest score down.

    Columns: point, threshold, pos and neg (rows at this score), tp and fp
    (rows at or above it), P and N (group totals).
    """
    rows = df.where(F.col(score).isNotNull())
    counts = rows.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    out = running_totals(counts.withColumn("point", F.lit(1)), group, F.col("threshold").desc(), ["point", "pos", "neg"])
    return out.select(
        *group,
        (F.col("before_point") + 1).cast("int").alias("point"),
        "threshold", "pos", "neg",
        (F.col("before_pos") + F.col("pos")).alias("tp"),
        (F.col("before_neg") + F.col("neg")).alias("fp"),
        F.col("all_pos").alias("P"), F.col("all_neg").alias("N"),
    )


def _rate(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b)


def roc_curve(points: DataFrame, group: list[str]) -> DataFrame:
    """False and true positive rates per distinct score, after a (0, 0) point."""
    start = points.where("point = 1").select(
        *group, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    body = points.select(*group, "point", "threshold", _rate(F.col("fp"), F.col("N")).alias("fpr"),
                         _rate(F.col("tp"), F.col("P")).alias("tpr"))
    return start.unionByName(body)


def pr_curve(points: DataFrame, group: list[str]) -> DataFrame:
    """Precision and recall per distinct score, after the anchor (recall 0, precision 1)."""
    start = points.where("point = 1").select(
        *group, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.when(F.col("P") > 0, F.lit(0.0)).alias("recall"))
    body = points.select(*group, "point", "threshold",
                         (F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))).alias("precision"),
                         _rate(F.col("tp"), F.col("P")).alias("recall"))
    return start.unionByName(body)


def curve_areas(points: DataFrame, group: list[str]) -> DataFrame:
    """Trapezoid areas per group: ROC, PR from the first precision, and PR from precision 1.

    The PR area starting at the first point's precision is the one Spark's
    binary evaluator reports; the anchored one starts at precision 1.
    """
    tp, fp, P, N = (F.col(c).cast("double") for c in ("tp", "fp", "P", "N"))
    d = F.try_divide
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    fpr, tpr, pfpr, ptpr = d(fp, N), d(tp, P), d(pfp, N), d(ptp, P)
    prec = d(tp, tp + fp)
    rec, prec_rec = d(tp, P), d(ptp, P)
    first = F.col("point") == 1
    prev_prec = F.when(first, prec).otherwise(d(ptp, ptp + pfp))
    prev_prec_anchor = F.when(first, F.lit(1.0)).otherwise(d(ptp, ptp + pfp))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    agg = points.groupBy(*group).agg(
        F.when(both, F.sum((fpr - pfpr) * (tpr + ptpr) / 2)).alias("roc_auc"),
        F.when(both, F.sum((rec - prec_rec) * (prec + prev_prec) / 2)).alias("pr_auc"),
        F.when(F.first("P") > 0, F.sum((rec - prec_rec) * (prec + prev_prec_anchor) / 2)).alias("pr_area_anchored"),
    )
    return agg


def places(df: DataFrame, group: list[str], label: str = "cardio", score: str = "score") -> DataFrame:
    """Where each distinct score of a group stands among the records of the other class.

    Columns: the group, score, n0 and n1 (records without and with the disease), place_1 (share
    of the healthy scored lower) and place_0 (share of the diseased scored higher); records
    with an equal score count half.
    """
    counts = df.groupBy(*group, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"), F.count_if(F.col(label) == 0).cast("long").alias("neg"))
    c = running_totals(counts, group, F.col("score"), ["pos", "neg"])
    return c.select(
        *group, "score", F.col("all_neg").alias("n0"), F.col("all_pos").alias("n1"),
        F.try_divide(F.col("before_neg") + F.col("neg") / 2, F.col("all_neg")).alias("place_1"),
        F.try_divide(F.col("all_pos") - F.col("before_pos") - F.col("pos") / 2, F.col("all_pos")).alias("place_0"),
    )


def compare_runs(scores: DataFrame) -> DataFrame:
    """For each pair of runs, whether one ranks their common records better than chance explains.

    The area under the ROC curve is the mean place of the diseased records. Both runs score
    the same people, so the error of the difference comes from each record's two places
    (DeLong's test for correlated curves). Figures that lack the records they need are NULL.
    """
    found = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    a, b = (found.select("id", "cardio", F.col("run_id").alias(f"run_{x}"), F.col("score").alias(f"score_{x}")) for x in "ab")
    checkpoint_root(scores.sparkSession)
    runs = ["run_a", "run_b"]
    common = a.join(b, ["id", "cardio"]).where("run_a < run_b").checkpoint()
    for x in "ab":
        own = places(common, runs, score=f"score_{x}").select(*runs, F.col("score").alias(f"score_{x}"), F.struct("place_0", "place_1").alias(x))
        common = attach_stats(common, own, [*runs, f"score_{x}"])
    sick = F.col("cardio") == 1
    place_a, place_b = (F.when(sick, F.col(f"{x}.place_1")).otherwise(F.col(f"{x}.place_0")) for x in "ab")

    def spread(who: Column) -> Column:
        return F.try_divide(F.var_samp(F.when(who, place_a - place_b)), F.count_if(who))

    sums = common.groupBy(*runs).agg(
        F.count(F.lit(1)).alias("records"), F.avg(F.when(sick, place_a)).alias("auc_a"), F.avg(F.when(sick, place_b)).alias("auc_b"),
        F.sqrt(spread(sick) + spread(~sick)).alias("standard_error"))
    z = F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("standard_error"))
    better = F.when(F.abs("z") > 1.96, F.when(F.col("auc_a") > F.col("auc_b"), F.col("run_a")).otherwise(F.col("run_b")))
    return sums.withColumn("z", z).withColumn("better", better)


def subgroup_quality(scores: DataFrame, traits: list[str], label: str = "cardio") -> DataFrame:
    """Quality of each run within every subgroup of the given trait columns (texts)."""
    keys = ["run_id", "trait", "subgroup"]
    long = scores.select("run_id", label, "score", F.inline(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("subgroup")) for t in traits])))
    sick, positive = F.col(label) == 1, F.col("score") > 0.5
    sums = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sick).cast("long").alias("diseased"), F.avg("score").alias("mean_score"),
        F.try_divide(F.count_if(sick & positive), F.count_if(sick)).alias("sensitivity"),
        F.try_divide(F.count_if(~sick & ~positive), F.count_if(~sick)).alias("specificity"))
    areas = curve_areas(curve_points(long, keys, label), keys).select(*keys, "roc_auc")
    return sums.join(areas, keys)
