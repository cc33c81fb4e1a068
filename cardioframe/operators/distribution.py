"""Distribution reports behind the exploratory charts: the numbers, not the pictures.

Per-column statistics are computed in one aggregation and kept as a small
table (one row per column or per column and class). That table is
broadcast onto the rows when a second pass needs it; its size is bounded by
the number of columns and classes, and ``attach_stats`` checks it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.functions.numbers import nan_to_null
from cardioframe.operators.cleaning import Fence, capped, fit_fences, with_age_years
from cardioframe.operators.joins import attach_stats
from cardioframe.operators.ranking import exact_quantiles
from cardioframe.operators.reshape import long_report, stacked
from cardioframe.session import checkpoint_root

SQRT_2PI = math.sqrt(2 * math.pi)


def _values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """(column, value) rows of present values, NaN and NULL left out."""
    df = with_age_years(df)
    long = stacked(df, cols, keep=keep)
    return long.withColumn("value", nan_to_null(F.col("value"))).where(F.col("value").isNotNull())


def _by_class_values(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Present values keyed by column, once for all rows (label NULL) and once for their class."""
    vals = _values(df, cols, keep=[label])
    groups = F.when(F.col(label).isNull(), F.array(F.lit(None).cast("int"))).otherwise(
        F.array(F.lit(None).cast("int"), F.col(label).cast("int"))
    )
    return vals.select("column", "value", F.explode(groups).alias(label))


def _edge(lo: Column, span: Column, k: Column, i: Column) -> Column:
    """Lower edge of bin ``i``."""
    return lo + i * span / k


def _bin(value: Column, lo: Column, span: Column, k: Column) -> Column:
    """Equal-width bin of a value: half-open bins, the last one closed; one bin when span is 0.

    The division may round across an edge, so the edges themselves decide.
    """
    near = F.floor((value - lo) * k / span).cast("int")
    raw = F.when(value < _edge(lo, span, k, near), near - 1).when(value >= _edge(lo, span, k, near + 1), near + 1).otherwise(near)
    return F.when(span == 0, F.lit(0)).when(raw >= k, k - 1).otherwise(raw)


def histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    """Equal-width histograms with the automatic bin count.

    Width is the smaller of the Sturges and Freedman-Diaconis widths (Sturges
    alone when the IQR is 0); empty bins are included.
    """
    vals = _values(df, cols)
    stats = vals.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.percentile("value", [0.25, 0.75]).alias("q"),
    )
    span = F.col("hi") - F.col("lo")
    iqr = F.col("q")[1] - F.col("q")[0]
    sturges = span / (F.log2(F.col("n")) + 1)
    fd = 2 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3))
    width = F.when(iqr == 0, sturges).when(fd < sturges, fd).otherwise(sturges)
    k = F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("int")
    stats = stats.select("column", "lo", span.alias("span"), k.alias("k"))
    return _binned_counts(vals, stats, ["column"])


def _binned_counts(vals: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per bin for every key, empty bins included, with the bin edges."""
    binned = attach_stats(vals, stats, keys).select(
        *keys, _bin(F.col("value"), F.col("lo"), F.col("span"), F.col("k")).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = stats.select(*keys, "lo", "span", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    edges = edges.select(
        *keys, "bin",
        _edge(F.col("lo"), F.col("span"), F.col("k"), F.col("bin")).alias("lower"),
        _edge(F.col("lo"), F.col("span"), F.col("k"), F.col("bin") + 1).alias("upper"),
    )
    out = edges.join(counts, keys + ["bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram_by_class(df: DataFrame, bins: dict[str, int], label: str = "cardio") -> DataFrame:
    """Fixed bin counts per column and class, each class binned over its own range."""
    cols = list(bins)
    vals = _values(df, cols, keep=[label]).where(F.col(label).isNotNull())
    k_of = F.lit(None).cast("int")
    for c, k in bins.items():
        k_of = F.when(F.col("column") == c, F.lit(k)).otherwise(k_of)
    stats = vals.groupBy("column", label).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.select("column", label, "lo", (F.col("hi") - F.col("lo")).alias("span"), k_of.alias("k"))
    out = _binned_counts(vals, stats, ["column", label])
    return out.select("column", F.col(label).cast("int").alias(label), "bin", "lower", "upper", "count")


def _kde(vals: DataFrame, keys: list[str], points: int, pad: float, quartiles: bool) -> DataFrame:
    """Gaussian kernel density on an even grid per key, with Scott's bandwidth.

    Rows are first reduced to (key, value, count), so the work grows with the
    number of distinct values times grid points, not with rows.
    """
    agg = [F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
           F.min("value").alias("lo"), F.max("value").alias("hi")]
    if quartiles:
        agg.append(F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    stats = vals.groupBy(*keys).agg(*agg)
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h).where((F.col("n") >= 2) & (F.col("h") > 0))
    start = F.col("lo") - F.lit(pad) * F.col("h")
    stop = F.col("hi") + F.lit(pad) * F.col("h")
    cols = [*keys, F.col("n"), F.col("h"), start.alias("x0"), ((stop - start) / (points - 1)).alias("dx")]
    if quartiles:
        cols += [F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")]
    stats = stats.select(*cols)
    distinct = vals.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("w"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    contrib = attach_stats(distinct, stats, keys).select(*keys, "value", "w", "n", "h", "x0", "dx", grid)
    x = F.col("x0") + F.col("point") * F.col("dx")
    z = (x - F.col("value")) / F.col("h")
    contrib = contrib.select(*keys, "point", (F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("k"))
    sums = contrib.groupBy(*keys, "point").agg(F.sum("k").alias("k"))
    out = sums.join(stats, keys)
    sel = [*keys, F.col("point").cast("int").alias("point"),
           (F.col("x0") + F.col("point") * F.col("dx")).alias("x"),
           (F.col("k") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density")]
    if quartiles:
        sel += ["q1", "median", "q3"]
    return out.select(*sel)


def density_curve(df: DataFrame, cols: list[str], points: int = 200) -> DataFrame:
    """Density of each column on ``points`` even grid points from its min to its max."""
    return _kde(_values(df, cols), ["column"], points, 0.0, False)


def density_by_class(df: DataFrame, cols: list[str], label: str = "cardio", points: int = 100) -> DataFrame:
    """Density per column and class on a grid padded by two bandwidths, with the class quartiles."""
    vals = _values(df, cols, keep=[label]).where(F.col(label).isNotNull())
    vals = vals.withColumn(label, F.col(label).cast("int"))
    return _kde(vals, ["column", label], points, 2.0, True)


# Shape bands: |skewness| and |kurtosis| below 0.5 are normal; |skewness| above 1 needs a transform.
def distribution_shape(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population skewness and excess kurtosis of each column, with shape labels."""
    df = with_age_years(df)
    structs = [
        F.struct(F.lit(c).alias("column"),
                 F.skewness(nan_to_null(F.col(c).cast("double"))).alias("skewness"),
                 F.kurtosis(nan_to_null(F.col(c).cast("double"))).alias("kurtosis")).alias(c)
        for c in cols
    ]
    out = long_report(df.agg(*structs), [F.col(c) for c in cols])
    sk, ku = F.col("skewness"), F.col("kurtosis")
    return out.select(
        "column", "skewness", "kurtosis",
        F.when(sk.isNull(), None).when(F.abs(sk) < 0.5, "symmetric").when(sk > 0, "right").otherwise("left").alias("skew_shape"),
        F.when(ku.isNull(), None).when(F.abs(ku) < 0.5, "mesokurtic").when(ku > 0, "leptokurtic").otherwise("platykurtic").alias("kurtosis_shape"),
        F.when(sk.isNull(), None).when(F.abs(sk) < 0.5, "ok").when(F.abs(sk) < 1, "moderate").otherwise("high").alias("severity"),
        F.when(sk.isNull(), None).otherwise(F.abs(sk) > 1).alias("needs_transform"),
    )


def category_by_class(df: DataFrame, cols: list[str], label: str = "cardio") -> DataFrame:
    """Rows per column, value and class, for small integer-coded columns."""
    long = stacked(df, cols, keep=[label], cast="int").where(F.col("value").isNotNull())
    return long.groupBy("column", "value", label).agg(F.count(F.lit(1)).alias("count")).select(
        "column", "value", F.col(label).cast("int").alias(label), "count"
    )


def crosstab_by_class(df: DataFrame, cols: list[str], label: str = "cardio") -> DataFrame:
    """Rows per band label and class, wide and zero-filled."""
    long = stacked(df, cols, value_name="band", keep=[label], cast="string").where(F.col("band").isNotNull())
    return long.groupBy("column", "band").agg(
        F.count_if(F.col(label) == 0).cast("long").alias(f"{label}_0"),
        F.count_if(F.col(label) == 1).cast("long").alias(f"{label}_1"),
    )


def _corr(x: Column, y: Column) -> Column:
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))


def pair_sums(values: DataFrame) -> DataFrame:
    """For each pair of columns (a, b), sums over the rows where both have a value: n, x, y, xx, yy, xy.

    Each batch of rows gives all pairs at once as products of matrices, in which a missing
    value counts as zero. One row per pair and partition leaves the scan.
    """
    k = len(values.columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, k, k))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) if batch.num_rows else np.zeros((0, k))
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(np.float64)
            total += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        a, b = np.triu_indices(k, 1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.array(t[a, b]) for t in total)], names=["a", "b", "n", "x", "y", "xx", "yy", "xy"])

    return values.mapInArrow(add_up, "a long, b long, n double, x double, y double, xx double, yy double, xy double")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both values exist.

    NULL when a deviation is 0 or fewer than two rows remain. A first pass finds each
    column's mean, which is taken off all its values so that the sums keep their precision.
    """
    df = with_age_years(df).select([nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = df.select([(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in cols])
    s = pair_sums(centred).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    # Equal values leave only rounding errors of their squares.
    vx, vy = (F.when(F.col(q) - F.col(t) * F.col(t) / F.col("n") > 1e-12 * F.col(q), F.col(q) - F.col(t) * F.col(t) / F.col("n")) for t, q in (("x", "xx"), ("y", "yy")))
    r = F.when(F.col("n") > 1, (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(vx) / F.sqrt(vy))
    pairs = [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    names = df.sparkSession.createDataFrame(pairs, "a long, b long, col_a string, col_b string")
    return names.join(s.select("a", "b", r.alias("r")), ["a", "b"], "left").select("col_a", "col_b", F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0)).alias("r"))


def target_correlation(df: DataFrame, cols: list[str], label: str = "cardio") -> DataFrame:
    """Each column's correlation with the label, ranked ascending (NULLs last, ties by name)."""
    df = with_age_years(df)
    y = nan_to_null(F.col(label).cast("double"))
    wide = df.agg(*[_corr(nan_to_null(F.col(c).cast("double")), y).alias(c) for c in cols])
    out = long_report(wide, [F.struct(F.lit(c).alias("column"), F.col(c).alias("r")) for c in cols])
    from pyspark.sql import Window

    w = Window.orderBy(F.col("r").asc_nulls_last(), F.col("column"))
    return out.select("column", "r", F.row_number().over(w).cast("int").alias("rank"))


def pair_density(df: DataFrame, pairs: dict[str, tuple[str, str]], label: str = "cardio", bins: int = 20) -> DataFrame:
    """2-D counts per class on an equal-width grid over both classes' range of each pair."""
    df = with_age_years(df)
    items = [
        F.struct(F.lit(p).alias("pair"),
                 nan_to_null(F.col(x).cast("double")).alias("x"),
                 nan_to_null(F.col(y).cast("double")).alias("y"))
        for p, (x, y) in pairs.items()
    ]
    long = df.select(F.col(label).cast("int").alias(label), F.inline(F.array(*items)))
    long = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("pair").agg(
        F.min("x").alias("xlo"), (F.max("x") - F.min("x")).alias("xspan"),
        F.min("y").alias("ylo"), (F.max("y") - F.min("y")).alias("yspan"),
    )
    k = F.lit(bins)
    binned = attach_stats(long, stats, ["pair"]).select(
        "pair", label,
        _bin(F.col("x"), F.col("xlo"), F.col("xspan"), k).alias("x_bin"),
        _bin(F.col("y"), F.col("ylo"), F.col("yspan"), k).alias("y_bin"),
    )
    return binned.groupBy("pair", "x_bin", "y_bin", label).agg(F.count(F.lit(1)).alias("count"))


def grouped_center(df: DataFrame, cols: list[str], label: str = "cardio") -> DataFrame:
    """Mean and exact median per column, over all rows (label NULL) and per class."""
    vals = _by_class_values(df, cols, label)
    return vals.groupBy("column", label).agg(F.avg("value").alias("mean"), F.median("value").alias("median"))


def box_stats(df: DataFrame, cols: list[str], label: str = "cardio", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, overall (label NULL) and per class.

    The rows are read once and counted by value. Quartiles, whiskers inside the fences and
    outliers all follow from these counts.
    """
    # The NULL class key stands for all rows, so it must match NULL.
    vals = _by_class_values(df, cols, label).withColumn("_class", F.coalesce(F.col(label), F.lit(-2**31)))
    keys = ["column", "_class"]
    checkpoint_root(df.sparkSession)
    counts = vals.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    q = exact_quantiles(counts, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})
    inside = (F.col("value") >= F.col("lower")) & (F.col("value") <= F.col("upper"))
    boxes = attach_stats(counts, q, keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("outliers"),
    )
    return boxes.select("column", F.nullif("_class", F.lit(-2**31)).alias(label), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def outlier_report(df: DataFrame, cols: list[str], k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Fences and counts of values strictly outside them, per column."""
    df = with_age_years(df)
    fences = fences or fit_fences(df, cols, k)
    structs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        f = fences[c]
        lo = F.lit(f.lower if f else None).cast("double")
        hi = F.lit(f.upper if f else None).cast("double")
        n_out = F.count_if((v < lo) | (v > hi))
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(f.q1 if f else None).cast("double").alias("q1"),
            F.lit(f.q3 if f else None).cast("double").alias("q3"), F.lit(f.iqr if f else None).cast("double").alias("iqr"),
            lo.alias("lower"), hi.alias("upper"), n_out.cast("long").alias("outliers"),
            F.try_divide(n_out * 100.0, F.count(v)).alias("percent"),
        ).alias(c))
    return long_report(df.agg(*structs), [F.col(c) for c in cols])


def capping_effect(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Range, quartiles and outliers of each column before and after capping, and values changed."""
    df = with_age_years(df)
    fences = fit_fences(df, cols, k)
    structs = []
    for c in cols:
        f = fences[c]
        before = nan_to_null(F.col(c).cast("double"))
        after = capped(before, f)
        lo = F.lit(f.lower if f else None).cast("double")
        hi = F.lit(f.upper if f else None).cast("double")
        changed = F.count_if(before != after).cast("long")
        for stage, v in (("before", before), ("after", after)):
            structs.append(F.struct(
                F.lit(c).alias("column"), F.lit(stage).alias("stage"),
                F.min(v).alias("min"), F.max(v).alias("max"),
                F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
                F.count_if((v < lo) | (v > hi)).cast("long").alias("outliers"),
                changed.alias("capped"),
            ).alias(f"{c}_{stage}"))
    out = long_report(df.agg(*structs), [F.col(f"{c}_{s}") for c in cols for s in ("before", "after")])
    return out.select("column", "stage", "min", "max", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"), "outliers", "capped")
