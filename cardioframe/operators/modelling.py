"""Splitting, fitting, tuning and persisting the logistic-regression risk model.

The estimator is an MLlib pipeline: assemble the inputs into a vector,
standardise them with the sample deviation, and fit an elastic-net
logistic regression. Splits and folds are fixed functions of the record
id, so they do not depend on row order, partitioning or reruns.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardioframe.operators import penalty_search
from cardioframe.operators.preparation import Preparation
from cardioframe.schema import FEATURES
from cardioframe.sources import files
from cardioframe.sources.tables import stored

# Penalty grid searched by cross-validation: regParam by elasticNetParam.
REG_PARAMS = [0.001, 0.01, 0.1]
ELASTIC_NETS = [0.0, 0.5, 1.0]
MAX_ITER = 100

# Name of the file that marks a saved model as complete.
COMPLETE = "_COMPLETE"


def split_of(id_col: Column, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'test' or 'train' from a hash of the id and seed alone."""
    bucket = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(10_000))
    return F.when(bucket < int(round(test_fraction * 10_000)), F.lit("test")).otherwise(F.lit("train"))


def fold_of(id_col: Column, folds: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold 0..folds-1 from a hash of the id, independent of the split hash."""
    return F.pmod(F.xxhash64(F.lit("fold"), id_col, F.lit(seed)), F.lit(folds)).cast("int")


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = "id") -> DataFrame:
    return df.withColumn("split", split_of(F.col(key), test_fraction, seed))


def split_summary(split: DataFrame, label: str = "cardio") -> DataFrame:
    """Rows, share and class counts of each split."""
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 0).cast("long").alias(f"{label}_0"),
        F.count_if(F.col(label) == 1).cast("long").alias(f"{label}_1"),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("split", "rows", (F.col("rows") / total).alias("share"), f"{label}_0", f"{label}_1")


def estimator(features: list[str], reg_param: float = 0.01, elastic_net: float = 0.0, max_iter: int = MAX_ITER) -> Pipeline:
    """Assembler, standard scaler (mean and sample deviation) and logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="error"),
        StandardScaler(inputCol="features_vec", outputCol="scaled_vec", withMean=True, withStd=True),
        LogisticRegression(featuresCol="scaled_vec", labelCol="label", regParam=reg_param,
                           elasticNetParam=elastic_net, maxIter=max_iter, family="binomial"),
    ])


def with_label(df: DataFrame, label: str = "cardio") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit_logistic(df: DataFrame, features: list[str] | None = None, reg_param: float = 0.01, elastic_net: float = 0.0,
                 max_iter: int = MAX_ITER) -> PipelineModel:
    """Fits the pipeline on the named inputs, or on those that ``resolve_features`` finds."""
    return estimator(features or resolve_features(df), reg_param, elastic_net, max_iter).fit(with_label(df))


def fit_by_stage(data: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """What ``pipeline.fit(data)`` gives, with the vectors assembled once and not in each of its passes."""
    assembler, scaler, regression = pipeline.getStages()
    vectors = assembler.transform(data).select("features_vec", "label").persist()
    scaling = scaler.fit(vectors)
    model = regression.fit(scaling.transform(vectors))
    vectors.unpersist()
    return PipelineModel([assembler, scaling, model])


def coefficients(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Intercept (position 0) and one coefficient per standardised input."""
    lr = model.stages[-1]
    names = model.stages[0].getInputCols()
    rows = [(0, "intercept", float(lr.intercept))] + [
        (i + 1, n, float(w)) for i, (n, w) in enumerate(zip(names, lr.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def auc_evaluator() -> BinaryClassificationEvaluator:
    """ROC-AUC over every distinct score, without binning."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


@dataclass
class TuningResult:
    model: PipelineModel
    grid: list[tuple[float, float]]
    avg_auc: list[float]
    best: int


def training_frame(df: DataFrame) -> DataFrame:
    """Stores training rows in the shared checkpoint folder.

    The many passes of an iterative fit then reread a short lineage, and a
    lost executor does not repeat the preparation.
    """
    return stored(df, "training")


def tune_model(train: DataFrame, features: list[str] | None = None, folds: int = 5,
               reg_params: list[float] = REG_PARAMS, elastic_nets: list[float] = ELASTIC_NETS) -> TuningResult:
    """Cross-validates the penalty grid on folds derived from the id and refits the best point.

    The inputs are those named, or the ones ``resolve_features`` finds. They are scaled
    for each fold with the other folds' statistics. All folds and penalties are fitted
    together, so the search takes a few passes over the records however large the grid is.
    """
    features = features or resolve_features(train)
    fold = fold_of(F.col("id"), folds).alias("fold")
    data = training_frame(with_label(train).select(*features, "label", fold))
    points = [(r, e) for r in reg_params for e in elastic_nets]
    blocks = penalty_search.packed(data, features).persist()
    weights = penalty_search.fit_all(blocks, features, folds, points, MAX_ITER)
    aucs = [float(a) for a in penalty_search.held_out_areas(blocks, features, weights).mean(axis=0)]
    blocks.unpersist()
    best = max(range(len(points)), key=lambda i: (aucs[i], -i))
    return TuningResult(fit_by_stage(data, estimator(features, *points[best])), points, aucs, best)


def cv_results(result: TuningResult, spark: SparkSession) -> DataFrame:
    rows = [(r, e, a, i == result.best) for i, ((r, e), a) in enumerate(zip(result.grid, result.avg_auc))]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, avg_auc double, is_best boolean")


def cv_score_summary(results: DataFrame) -> DataFrame:
    """Best, mean, population deviation and box statistics of the grid points' AUCs."""
    a = F.col("avg_auc")
    q = F.percentile(a, [0.25, 0.5, 0.75])
    return results.agg(
        F.count(F.lit(1)).cast("int").alias("points"), F.max(a).alias("best"), F.avg(a).alias("mean"),
        F.stddev_pop(a).alias("std"), F.min(a).alias("min"), q.alias("q"), F.max(a).alias("max"),
    ).select("points", "best", "mean", "std", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"), "max")


def model_summary(model: PipelineModel, spark: SparkSession) -> DataFrame:
    lr = model.stages[-1]
    row = (["standard_scaler", "logistic_regression"], len(model.stages[0].getInputCols()),
           float(lr.getRegParam()), float(lr.getElasticNetParam()), int(lr.getMaxIter()))
    return spark.createDataFrame([row], "stages array<string>, input_count int, reg_param double, elastic_net double, max_iter int")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``score`` (probability of class 1) and ``prediction`` at the default threshold."""
    out = model.transform(with_label(df) if "label" not in df.columns else df)
    return out.withColumn("score", F.element_at(vector_to_array(F.col("probability")), 2)).withColumn(
        "prediction", F.col("prediction").cast("int"))


def save_model(model: PipelineModel, prep: Preparation, path: str, spark: SparkSession) -> str:
    """Publishes the pipeline with its fences, band codes and input names as the newest version in ``path``.

    Each version has a folder of its own, which a marker file written last makes valid in one
    step. A run that fails halfway leaves the earlier version in force, and whoever still
    reads that one is not disturbed. Returns the version's folder.
    """
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    model.write().save(f"{version}/pipeline")
    spark.createDataFrame([(prep.to_json(),)], "value string").coalesce(1).write.text(f"{version}/preparation")
    names = model.stages[0].getInputCols()
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string") \
        .coalesce(1).write.json(f"{version}/features")
    files.mark(spark, f"{version}/{COMPLETE}")
    return version


def newest_model(path: str, spark: SparkSession) -> str | None:
    """Folder of the newest complete version in ``path``, if there is one."""
    complete = (v for v in reversed(files.names_in(spark, path)) if files.exists(spark, f"{path}/{v}/{COMPLETE}"))
    return next((f"{path}/{v}" for v in complete), None)


def load_model(path: str, spark: SparkSession) -> tuple[PipelineModel, Preparation]:
    """The newest complete version that ``save_model`` has published in ``path``."""
    version = newest_model(path, spark)
    if version is None:
        raise FileNotFoundError(f"{path} holds no complete model")
    model = PipelineModel.load(f"{version}/pipeline")
    prep = Preparation.from_json(spark.read.text(f"{version}/preparation").first()["value"])
    return model, prep


def feature_manifest(terms: DataFrame) -> DataFrame:
    """Ordered input names of each stored model, intercept left out."""
    return terms.where(F.col("position") > 0).select("model_id", "position", "feature")


def feature_importance(terms: DataFrame) -> DataFrame:
    """Inputs of each stored model ranked by coefficient size, keeping the sign."""
    t = terms.where(F.col("position") > 0)
    w = Window.partitionBy("model_id").orderBy(F.abs("weight").asc(), F.col("position").asc())
    return t.select(
        "model_id", "feature", F.col("weight").alias("coefficient"), F.abs("weight").alias("abs_coefficient"),
        F.when(F.col("weight") > 0, "positive").when(F.col("weight") < 0, "negative").otherwise("zero").alias("sign"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def resolve_features(df: DataFrame) -> list[str]:
    """The 17 inputs when the frame holds all of them, else the basic 13."""
    from cardioframe.schema import BASIC_FEATURES

    return list(FEATURES) if all(c in df.columns for c in FEATURES) else list(BASIC_FEATURES)


def model_feature_manifest(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Ordered input names a fitted pipeline expects; unnamed inputs get positional names."""
    names = model.stages[0].getInputCols() if hasattr(model.stages[0], "getInputCols") else []
    size = model.stages[-1].numFeatures
    rows = [(i + 1, names[i] if i < len(names) else f"feature_{i}") for i in range(size)]
    return spark.createDataFrame(rows, "position int, feature string")


def model_feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Coefficients of a fitted pipeline on its standardised inputs, ranked by size, sign kept."""
    coef = coefficients(model, spark).where(F.col("position") > 0).withColumn("model_id", F.lit(0).cast("long"))
    return feature_importance(coef.withColumnRenamed("coefficient", "weight")).drop("model_id")


def expand_vector(df: DataFrame, vector_col: str, names: list[str], prefix: str = "scaled_") -> DataFrame:
    """One ``<prefix><name>`` column per element of an ML vector column."""
    arr = vector_to_array(F.col(vector_col))
    return df.withColumns({f"{prefix}{n}": arr[i] for i, n in enumerate(names)})
