"""Table-level profiles of raw and clean screening records.

Each report is one wide aggregation over the data, reshaped into a long
table afterwards, so profiling many columns costs one scan instead of one
job per column and statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardioframe.functions.numbers import nan_to_null
from cardioframe.operators.cleaning import CLEAN_RULES, _measure, plausible
from cardioframe.operators.reshape import long_report, stacked
from cardioframe.schema import COLUMN_DESCRIPTIONS, RAW_COLUMNS


def _present(df: DataFrame, c: str):
    """The value as a double, with NaN turned into NULL."""
    return nan_to_null(_measure(df, c).cast("double"))


def table_overview(df: DataFrame, descriptions: dict[str, str] = COLUMN_DESCRIPTIONS) -> DataFrame:
    """Row count plus each column's position, type and meaning."""
    ncols = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.lit(descriptions.get(f.name, "")).alias("description"),
            F.col("rows").cast("long").alias("rows"),
            F.lit(ncols).alias("columns"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return long_report(counted, structs)


def profile_columns(df: DataFrame, cols: list[str] | None = None, rel_err: float = 0.01) -> DataFrame:
    """Count, range, mode, mean, approximate quartiles and sample spread of each column."""
    cols = cols or [c for c in RAW_COLUMNS if c != "id"]
    accuracy = max(1, int(round(1 / rel_err)))
    aggs = []
    for c in cols:
        v = _present(df, c)
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(v).alias("non_null"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                F.mode(v, True).alias("mode"),
                F.avg(v).alias("mean"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
                F.stddev_samp(v).alias("std"),
                F.var_samp(v).alias("variance"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    out = long_report(wide, [F.col(c) for c in cols])
    return out.select(
        "column", "non_null", "min", "max", "mode", "mean",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"),
        "std", "variance",
    )


def approx_quartiles(df: DataFrame, cols: list[str], rel_err: float = 0.01) -> DataFrame:
    """Quartiles within a rank error of ``rel_err * n``, from one pass of mergeable sketches."""
    accuracy = max(1, int(round(1 / rel_err)))
    structs = [
        F.struct(F.lit(c).alias("column"),
                 F.percentile_approx(_present(df, c), [0.25, 0.5, 0.75], accuracy).alias("q")).alias(c)
        for c in cols
    ]
    out = long_report(df.agg(*structs), [F.col(c) for c in cols])
    return out.select(
        "column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"),
    )


def column_mode(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Most frequent present value of each column (smallest on ties) and its count.

    Values are counted per (column, value) with map-side partial counts, then
    the best value per column is picked from the small counted table.
    """
    cols = cols or [c for c in RAW_COLUMNS if c != "id"]
    spark = df.sparkSession
    values = stacked(df.select([_present(df, c).alias(c) for c in cols]), cols).where(F.col("value").isNotNull())
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    best = counts.groupBy("column").agg(
        F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg"))).alias("b")
    ).select("column", (-F.col("b.neg")).alias("mode"), F.col("b.count").alias("count"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return (
        names.join(best, "column", "left")
        .select("column", "mode", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def rule_violations(df: DataFrame, rules: dict = CLEAN_RULES) -> DataFrame:
    """Rows breaking each range rule and the pressure-order rule, with their total.

    A comparison with NULL or NaN breaks no rule.
    """
    checks = []
    for name, (lo, hi) in rules.items():
        v = _present(df, name)
        short = name.removesuffix("_years")
        checks.append((f"{short}_below", v < lo))
        checks.append((f"{short}_above", v > hi))
    checks.append(("pressure_order", _present(df, "ap_hi") <= _present(df, "ap_lo")))
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks]
    wide = df.agg(*aggs).withColumn("total", sum(F.col(n) for n, _ in checks))
    names = [n for n, _ in checks] + ["total"]
    structs = [
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"),
                 F.try_divide(F.col(n) * 100.0, F.col("_n")).alias("percent"))
        for n in names
    ]
    return long_report(wide, structs)


def filter_retention(df: DataFrame, rules: dict = CLEAN_RULES) -> DataFrame:
    """Rows the plausibility filter keeps and removes, with percents."""
    keep = F.coalesce(plausible(df, rules), F.lit(False))
    wide = df.agg(F.count(F.lit(1)).alias("original"), F.count_if(keep).alias("retained"))
    return wide.select(
        "original", "retained", (F.col("original") - F.col("retained")).alias("removed"),
        F.try_divide(F.col("retained") * 100.0, F.col("original")).alias("retained_percent"),
        F.try_divide((F.col("original") - F.col("retained")) * 100.0, F.col("original")).alias("removed_percent"),
    )


def _missing(df: DataFrame, c: str):
    dt = df.schema[c].dataType.simpleString()
    if dt in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL (or NaN, for floating columns) count and percent per column."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("missing"),
                 F.try_divide(F.col(c) * 100.0, F.col("_n")).alias("percent"))
        for c in df.columns
    ]
    return long_report(wide, structs)


def duplicate_report(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Total, unique and duplicate rows over all columns and over all but the id.

    Grouping by every column first collapses exact copies; the coarser
    grouping without the id then runs over that smaller result.
    """
    cols = df.columns
    rest = [c for c in cols if c != id_col]
    full = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    by_all = full.agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("unique_rows")).withColumn("subset", F.lit("all_columns"))
    person = full.groupBy(*rest).agg(F.sum("_n").alias("_n"))
    by_rest = person.agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("unique_rows")).withColumn("subset", F.lit("all_but_id"))
    out = by_all.unionByName(by_rest)
    return out.select(
        "subset", F.col("total_rows").cast("long").alias("total_rows"), F.col("unique_rows").cast("long").alias("unique_rows"),
        (F.col("total_rows") - F.col("unique_rows")).cast("long").alias("duplicate_rows"),
    )


def class_distribution(df: DataFrame, label: str = "cardio") -> DataFrame:
    """Rows and share per label value, keyed by the label itself."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") * 100.0 / total).alias("percent"))


# Imbalance bands of the majority-to-minority ratio, with the action each suggests.
IMBALANCE_BANDS = [(1.5, "balanced", "none"), (3.0, "mild", "class_weights"), (None, "severe", "oversample")]


def class_imbalance(distribution: DataFrame, label: str = "cardio") -> DataFrame:
    """Majority-to-minority ratio of a class distribution, its status and advice.

    On equal counts the smaller label is the majority. The ratio is NULL
    when only one class occurs.
    """
    top = distribution.agg(
        F.max(F.struct(F.col("count"), (-F.col(label)).alias("neg"))).alias("hi"),
        F.min(F.struct(F.col("count"), F.col(label).alias("lab"))).alias("lo"),
        F.min(label).alias("_min"), F.max(label).alias("_max"),
        F.count(F.lit(1)).alias("classes"),
    )
    majority = -F.col("hi.neg")
    two = F.col("classes") >= 2
    other = F.when(majority == F.col("_min"), F.col("_max")).otherwise(F.col("_min"))
    minority = F.when(~two, F.lit(None)).when(F.col("lo.lab") == majority, other).otherwise(F.col("lo.lab"))
    ratio = F.when(two, F.try_divide(F.col("hi.count").cast("double"), F.col("lo.count")))
    status = F.when(ratio.isNull(), F.lit(None))
    advice = F.when(ratio.isNull(), F.lit(None))
    for cut, name, action in IMBALANCE_BANDS:
        status = status.when(ratio < cut, name) if cut is not None else status.otherwise(name)
        advice = advice.when(ratio < cut, action) if cut is not None else advice.otherwise(action)
    return top.select(
        majority.cast("int").alias("majority_class"), minority.cast("int").alias("minority_class"),
        ratio.alias("ratio"), status.alias("status"), advice.alias("recommendation"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of a column, ranked by count descending then value."""
    from cardioframe.operators.ranking import global_rank

    counts = (
        df.select(nan_to_null(F.col(column).cast("double")).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = global_rank(counts, [F.col("count").desc(), F.col("value").asc()], "rank")
    return ranked.select("value", "count", F.col("rank").cast("int").alias("rank"))


def preview_rows(df: DataFrame, n: int = 10, order_by: str = "id") -> DataFrame:
    """The first ``n`` rows by key with their rank, vectors left out: a distributed top-k, then a rank over k rows."""
    df = project_columns(df)
    top = df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(order_by).asc_nulls_last(), *[F.col(c) for c in df.columns if c != order_by])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-NULL values of each column."""
    wide = df.agg(*[F.count_distinct(c).alias(c) for c in cols])
    return long_report(wide, [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("distinct")) for c in cols])


def describe_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    structs = []
    for c in cols:
        v = _present(df, c)
        structs.append(
            F.struct(
                F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                F.percentile(v, [0.25, 0.5, 0.75]).alias("q"), F.max(v).alias("max"),
            ).alias(c)
        )
    out = long_report(df.agg(*structs), [F.col(c) for c in cols])
    return out.select(
        "column", "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Display columns: ``keep`` when all exist, else every non-vector column; ``drop`` removes stale ones."""
    from pyspark.ml.linalg import VectorUDT

    if drop:
        df = df.drop(*[c for c in drop if c in df.columns])
    if keep and all(c in df.columns for c in keep):
        return df.select(*keep)
    return df.select(*[f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)])
