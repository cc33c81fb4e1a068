"""Jobs that prepare the processed table and train, tune, evaluate and persist the risk model."""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.functions import features as ff
from cardioframe.operators import modelling as md
from cardioframe.operators import profile as prof
from cardioframe.operators.cleaning import clean_records, drop_duplicates, filter_plausible, plausible
from cardioframe.operators.preparation import Preparation, fit_preparation, prepare_inputs, processed_table
from cardioframe.operators.scoring import LinearModel, linear_model, load_linear_model, load_trained_model, score_requests, serving_inputs
from cardioframe.plans.holdout import run_metrics, write_metrics_table
from cardioframe.schema import BASIC_FEATURES, FEATURES, MEASURES, RAW_COLUMNS, REQUEST_FIELDS
from cardioframe.session import checkpoint_root, job_folder
from cardioframe.sources.files import exists
from cardioframe.sources.requests import read_requests
from cardioframe.sources.tables import read_csv, read_screenings, stored, table_path, write_parquet

DEFAULT_FIXED_MODEL = 2


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the names, sizes and modification times of a table's files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    for st in fs.listStatus(hpath) if fs.getFileStatus(hpath).isDirectory() else [fs.getFileStatus(hpath)]:
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()[:16]


def clean_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records written once to the checkpoint folder.

    Preparation fits fences, band codes and scaling in three passes that
    depend on each other; reading a stored copy spares each pass the scan
    and the de-duplication shuffle.
    """
    return stored(clean_records(read_screenings(spark, tables_dir)), "clean")


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table of the screenings, computed (not stored)."""
    return processed_table(clean_checkpoint(spark, tables_dir))[0]


def write_processed(df: DataFrame, prep: Preparation, location: str) -> None:
    """Writes the ordered list of input names and, last, the processed table, whose marker completes the copy."""
    df.sparkSession.createDataFrame([(i + 1, n) for i, n in enumerate(prep.features)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").json(f"{location}/features")
    write_parquet(df, f"{location}/table")


def prepare_screenings(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Builds the processed table from raw screenings, writes it and returns the stored copy."""
    location = location or job_folder(spark, "processed")
    out, prep = processed_table(clean_checkpoint(spark, tables_dir))
    write_processed(out, prep, location)
    return spark.read.parquet(f"{location}/table")


def load_or_prepare_from(raw: DataFrame, location: str) -> DataFrame:
    """The stored processed table at ``location`` when complete, else one built from ``raw`` and stored.

    ``raw`` may come from any source with the raw screening columns, for
    example ``read_csv``.
    """
    spark = raw.sparkSession
    if exists(spark, f"{location}/table/_SUCCESS"):
        return spark.read.parquet(f"{location}/table")
    out, prep = processed_table(clean_records(raw).checkpoint(eager=True))
    write_processed(out, prep, location)
    return spark.read.parquet(f"{location}/table")


def load_or_prepare(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Returns the stored processed table when a complete copy exists, else builds and stores it.

    A copy is complete when Spark's commit marker ``_SUCCESS`` exists; a
    folder left by an unfinished write has none and is rebuilt. The default
    location is keyed by a fingerprint of the screenings files, so a changed
    table is never answered from an old copy.
    """
    if location is None:
        key = _fingerprint(spark, table_path(tables_dir, "screenings"))
        location = f"{checkpoint_root(spark)}/cardioframe/processed-{key}"
    if exists(spark, f"{location}/table/_SUCCESS"):
        return spark.read.parquet(f"{location}/table")
    return prepare_screenings(spark, tables_dir, location)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the 17 inputs of the processed records standardised, as named columns."""
    p = processed(spark, tables_dir)
    return p.select("id", *[F.col("scaled_features")[i].alias(f"scaled_{c}") for i, c in enumerate(FEATURES)])


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.train_test_split(processed(spark, tables_dir)).select("id", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.split_summary(md.train_test_split(processed(spark, tables_dir)))


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    codes = F.array_position(F.array(*[F.lit(x) for x in ff.BP_LABELS]), F.col("bp_category")) - 1
    p = p.withColumn("bp_code", F.when(F.col("bp_category").isNotNull(), codes))
    return prof.describe_features(p, ["bmi", "pulse_pressure", "bp_code"])


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.distinct_counts(processed(spark, tables_dir), ["bp_category", "age_group", "bmi_category"])


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each preparation stage, as a share of the raw rows."""
    raw = read_screenings(spark, tables_dir)
    kept = filter_plausible(raw)
    dedup = clean_checkpoint(spark, tables_dir)
    final = processed_table(dedup)[0]
    stages = [("raw", 1, raw), ("plausible", 2, kept), ("deduplicated", 3, dedup), ("capped", 4, dedup), ("processed", 5, final)]
    counts = None
    for name, pos, df in stages:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), F.lit(pos).alias("position"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    from pyspark.sql import Window

    raw_rows = F.max(F.when(F.col("position") == 1, F.col("rows"))).over(Window.partitionBy())
    return counts.select("stage", "position", "rows", F.try_divide(F.col("rows") * 100.0, raw_rows).alias("percent_kept"))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, validity, consistency and accuracy of the raw data, their mean and a grade."""
    from cardioframe.operators.cleaning import fit_fences, with_age_years
    from cardioframe.functions.numbers import nan_to_null

    raw = read_screenings(spark, tables_dir)
    present = sum(
        (nan_to_null(F.col(c)) if raw.schema[c].dataType.simpleString() == "double" else F.col(c)).isNotNull().cast("long")
        for c in RAW_COLUMNS
    )
    a = raw.agg(F.count(F.lit(1)).alias("n"), F.sum(present).alias("cells"),
                F.count_if(F.coalesce(plausible(raw), F.lit(False))).alias("kept"))
    kept = filter_plausible(raw)
    c = kept.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("k")).agg(
        F.count(F.lit(1)).alias("distinct"), F.sum("k").alias("rows"))
    clean = with_age_years(drop_duplicates(kept))
    fences = fit_fences(clean, MEASURES)
    inside = sum(
        F.when((F.col(m) >= fences[m].lower) & (F.col(m) <= fences[m].upper), 1).otherwise(0) for m in MEASURES if fences[m]
    )
    values = sum(nan_to_null(F.col(m).cast("double")).isNotNull().cast("long") for m in MEASURES)
    acc = clean.agg(F.sum(inside).alias("inside"), F.sum(values).alias("values"))
    long = (
        a.select(F.lit("completeness").alias("k"), F.try_divide(F.col("cells") * 100.0, F.col("n") * len(RAW_COLUMNS)).alias("v"))
        .unionByName(a.select(F.lit("validity").alias("k"), F.try_divide(F.col("kept") * 100.0, F.col("n")).alias("v")))
        .unionByName(c.select(F.lit("consistency").alias("k"), F.try_divide(F.col("distinct") * 100.0, F.col("rows")).alias("v")))
        .unionByName(acc.select(F.lit("accuracy").alias("k"), F.try_divide(F.col("inside") * 100.0, F.col("values")).alias("v")))
    )
    wide = long.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k) for k in ("completeness", "validity", "consistency", "accuracy")])
    overall = (F.col("completeness") + F.col("validity") + F.col("consistency") + F.col("accuracy")) / 4
    return wide.select(
        "completeness", "validity", "consistency", "accuracy", overall.alias("overall"),
        F.when(overall >= 95, "excellent").when(overall >= 80, "good").otherwise("needs_work").alias("grade"),
    )


def fit_logistic(spark: SparkSession, tables_dir: str, reg_param: float = 0.01, elastic_net: float = 0.0) -> DataFrame:
    """Coefficients of the elastic-net logistic regression on the standardised processed inputs."""
    model = md.fit_logistic(md.training_frame(processed(spark, tables_dir)), FEATURES, reg_param, elastic_net)
    return md.coefficients(model, spark)


@dataclass
class TrainedRun:
    model: PipelineModel
    prep: Preparation
    tuning: md.TuningResult
    test: DataFrame
    metrics: DataFrame
    clean_test: DataFrame | None = None


def _split_clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = md.train_test_split(clean_checkpoint(spark, tables_dir))
    return clean.where(F.col("split") == "train").drop("split"), clean.where(F.col("split") == "test").drop("split")


def trained_run(spark: SparkSession, tables_dir: str) -> TrainedRun:
    """Splits, fits preparation on training rows, tunes, refits and scores the test rows."""
    train_clean, test_clean = _split_clean(spark, tables_dir)
    prep = fit_preparation(train_clean)
    test = stored(prepare_inputs(test_clean, prep).select("id", "cardio", *FEATURES), "test")
    return replace(tested_run(prepare_inputs(train_clean, prep), test, prep), clean_test=test_clean)


def tested_run(train: DataFrame, test: DataFrame, prep: Preparation) -> TrainedRun:
    """Tunes and refits on the training rows, on all inputs they have, and scores the test rows."""
    tuning = md.tune_model(train)
    scored = md.predict(tuning.model, test).select("id", "cardio", "score").withColumn("_all", F.lit(1))
    metrics = run_metrics(scored.checkpoint(eager=True), ["_all"]).drop("_all")
    return TrainedRun(tuning.model, prep, tuning, test, metrics)


def train_and_evaluate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Tunes and refits the model, saves it with its preparation, and returns the test metrics row."""
    run = trained_run(spark, tables_dir)
    folder = folder or job_folder(spark, "trained")
    md.save_model(run.model, run.prep, f"{folder}/model", spark)
    stored = write_metrics_table(run.metrics.withColumn("_all", F.lit(1)), folder, ["_all"])
    return stored.drop("_all")


def tuned(spark: SparkSession, tables_dir: str) -> md.TuningResult:
    """The penalty search on the training rows of the processed table."""
    rows = md.train_test_split(processed(spark, tables_dir))
    return md.tune_model(rows.where(F.col("split") == "train"))


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.cv_results(tuned(spark, tables_dir), spark)


def cv_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.cv_score_summary(md.cv_results(tuned(spark, tables_dir), spark))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.model_summary(tuned(spark, tables_dir).model, spark)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the trained model, reloads it and counts test rows the two score differently."""
    run = trained_run(spark, tables_dir)
    path = job_folder(spark, "roundtrip")
    md.save_model(run.model, run.prep, path, spark)
    loaded, _ = md.load_model(path, spark)
    first = md.predict(run.model, run.test).select(*FEATURES, "id", "label", F.col("score").alias("s1"), F.col("prediction").alias("p1"))
    both = md.predict(loaded, first)
    differs = (F.col("p1") != F.col("prediction")) | (F.abs(F.col("s1") - F.col("score")) > 1e-12)
    return both.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).cast("long").alias("mismatches")).select(
        "rows_scored", "mismatches", F.lit(len(loaded.stages[0].getInputCols())).alias("loaded_inputs"))


def fixed_model(spark: SparkSession, tables_dir: str, model_id: int) -> LinearModel:
    from cardioframe.sources.tables import read_table

    return load_linear_model(read_table(spark, tables_dir, "model_terms"), model_id)


def scored_records(spark: SparkSession, tables_dir: str, model: LinearModel) -> DataFrame:
    """Clean, uncapped records with the model's inputs and ``score``; rows with a missing input are left out."""
    from cardioframe.functions.numbers import nan_to_null

    rows = clean_records(read_screenings(spark, tables_dir))
    values = {f: nan_to_null(F.col(f).cast("double")) for f in REQUEST_FIELDS if f != "age_years"}
    values["age_years"] = F.col("age") / 365
    inputs = serving_inputs(values)
    staged = rows.select("id", "cardio", *[inputs[f].alias(f) for f in model.features])
    complete = F.lit(True)
    for f in model.features:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return staged.where(complete).withColumn("score", model.probability({f: F.col(f) for f in model.features}))


def predict_fixed_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_FIXED_MODEL) -> DataFrame:
    """Scores clean, uncapped records with a stored linear model; rows with a missing input are left out."""
    scored = scored_records(spark, tables_dir, fixed_model(spark, tables_dir, model_id))
    return scored.select("id", "cardio", "score", F.when(F.col("score") > 0.5, 1).otherwise(0).alias("prediction"))


def evaluate_fixed_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_FIXED_MODEL) -> DataFrame:
    checkpoint_root(spark)
    scored = predict_fixed_model(spark, tables_dir, model_id).withColumn("_all", F.lit(1)).checkpoint()
    m = run_metrics(scored, ["_all"])
    return m.select((F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows"),
                    "accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc", "tn", "fp", "fn", "tp")


def feature_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardioframe.sources.tables import read_table

    return md.feature_manifest(read_table(spark, tables_dir, "model_terms"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardioframe.sources.tables import read_table

    return md.feature_importance(read_table(spark, tables_dir, "model_terms"))


def score_requests_trained(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Scores requests with a trained model, its saved fences and its band codes.

    ``model_folder`` is the ``model`` folder that ``train_and_evaluate`` wrote;
    without one a model is trained and saved first. Invalid requests keep their
    first validation error. Responses also name the measures that were clipped to
    a fence and the bands that no training row had.
    """
    if model_folder is None:
        folder = job_folder(spark, "trained")
        train_and_evaluate(spark, tables_dir, folder)
        model_folder = f"{folder}/model"
    return score_requests(read_requests(spark, tables_dir), load_trained_model(spark, model_folder))


def compare_input_sets(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Trains once on the basic inputs and once on all, and tests both on the same records.

    Both models are saved under ``folder``, each with its own input names. Records without
    the band codes and the risk score train on the basic inputs by themselves.
    """
    folder = folder or job_folder(spark, "input-sets")
    train_clean, test_clean = _split_clean(spark, tables_dir)
    prep = fit_preparation(train_clean)
    train = md.training_frame(prepare_inputs(train_clean, prep))
    test = prepare_inputs(test_clean, prep).checkpoint(eager=True)
    derived = [c for c in FEATURES if c not in BASIC_FEATURES]
    rows = None
    for name, left_out in (("basic", derived), ("full", [])):
        run = tested_run(train.drop(*left_out), test, prep)
        md.save_model(run.model, run.prep, f"{folder}/{name}/model", spark)
        reg_param, elastic_net = run.tuning.grid[run.tuning.best]
        count = len(run.model.stages[0].getInputCols())
        own = run.metrics.select(
            F.lit(name).alias("input_set"), F.lit(count).alias("input_count"), F.lit(reg_param).alias("reg_param"), F.lit(elastic_net).alias("elastic_net"),
            (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
            "accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc")
        rows = own if rows is None else rows.unionByName(own)
    write_parquet(rows, f"{folder}/comparison")
    return spark.read.parquet(f"{folder}/comparison")


#: A new model must rank test records better by more than this to replace the one in service.
LEAST_GAIN = 1e-5


def retrain_and_promote(spark: SparkSession, tables_dir: str, folder: str | None = None, first_model: int = 1) -> DataFrame:
    """Trains on the current records and puts the new model into service if it ranks the test records better.

    The model in service is the newest in ``folder``, where ``serve_saved_model`` finds it as
    well; before the first promotion it is the stored linear model ``first_model``. Both are
    tested on the same records, each with its own preparation. One row for each model.

    The comparison is kept under ``folder/comparisons``. Publishing comes last and takes one
    step, so a run that fails changes nothing. Replaced models stay in ``folder/model``: delete
    the newest version there to return to the one before. Without ``folder``, all runs on the
    same tables share one in the checkpoint folder.
    """
    if folder is None:
        folder = f"{checkpoint_root(spark)}/cardioframe/service-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    run = trained_run(spark, tables_dir)

    if md.newest_model(f"{folder}/model", spark):
        model, own_prep = md.load_model(f"{folder}/model", spark)
        scored = md.predict(model, prepare_inputs(run.clean_test, own_prep))
    else:
        scored = scored_records(spark, tables_dir, fixed_model(spark, tables_dir, first_model)).join(run.test.select("id"), "id", "left_semi")
    present = run_metrics(scored.select("id", "cardio", "score", F.lit(1).alias("_all")).checkpoint(eager=True), ["_all"])

    both = present.select(F.lit("in_service").alias("model"), "*").unionByName(run.metrics.select(F.lit("retrained").alias("model"), "*"), allowMissingColumns=True)
    measured = both.select("model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"), "accuracy", "roc_auc").collect()
    auc = {row["model"]: row["roc_auc"] for row in measured}
    # Without both labels among the test rows there is no area, and nothing to prefer the new model for.
    better = None not in (auc.get("in_service"), auc.get("retrained")) and auc["retrained"] > auc["in_service"] + LEAST_GAIN
    rows = [(*row, (row["model"] == "retrained") == better) for row in measured]
    comparison = f"{folder}/comparisons/{time.time_ns():020d}"
    write_parquet(spark.createDataFrame(rows, "model string, test_rows long, accuracy double, roc_auc double, promoted boolean").coalesce(1), comparison)
    if better:
        md.save_model(run.model, run.prep, f"{folder}/model", spark)
    return spark.read.parquet(comparison)


def swapped_inputs(test: DataFrame, model: LinearModel) -> DataFrame:
    """Quality on processed test rows when inputs take the values that the scorer derives.

    One row for no input, each single one and all of them. A linear model makes every variant
    a sum of the same terms, so one pass scores them all and only (variant, score) counts are
    shuffled afterwards.
    """
    raw = {f: F.col(f"raw.{f}").cast("double") for f in REQUEST_FIELDS if f != "age_years"} | {"age_years": F.col("raw.age") / 365}
    served = serving_inputs(raw)
    names = model.features
    # Stored, so that inputs are derived once and not again for each figure.
    both = stored(test.select("cardio", *[F.col(f).cast("double").alias(f) for f in names], *[served[f].cast("double").alias(f"served_{f}") for f in names]), "both-inputs")
    differs = {f: F.abs(F.col(f"served_{f}") - F.col(f)) > 1e-9 for f in names}
    logits = stored(both.select(
        "cardio", model.logit({f: F.col(f) for f in names}).alias("none"), model.logit({f: F.col(f"served_{f}") for f in names}).alias("all"),
        F.array(*[F.lit(weight) * (F.col(f"served_{f}") - F.col(f)) / F.lit(std) for f, weight, _, std in model.terms]).alias("moves"),
        F.array(*differs.values()).alias("differs")), "logits")

    def variant(name: str, changed: Column, logit: Column) -> Column:
        return F.struct(F.lit(name).alias("swapped"), changed.alias("changed"), logit.alias("logit"))

    variants = [variant("none", F.lit(False), F.col("none")), variant("all", F.array_contains("differs", True), F.col("all"))]
    variants += [variant(f, F.col("differs")[i], F.col("none") + F.col("moves")[i]) for i, f in enumerate(names)]
    scored = logits.select("cardio", "none", F.inline(F.array(*variants))).select(
        "cardio", "swapped", "changed", ff.sigmoid(F.col("none")).alias("usual"), ff.sigmoid(F.col("logit")).alias("score"))
    flipped = (F.col("score") > 0.5) != (F.col("usual") > 0.5)
    counts = scored.groupBy("swapped").agg(F.count_if("changed").cast("long").alias("changed"), F.count_if(flipped).cast("long").alias("flipped"))
    return counts.join(run_metrics(scored, ["swapped"]), "swapped").select("swapped", "changed", "flipped", "accuracy", "roc_auc")


def serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the trained model loses when the scorer codes its inputs, input by input.

    In training, measures are capped and bands coded by frequency; the scorer caps nothing
    and has fixed codes and a risk score of its own.
    """
    run = trained_run(spark, tables_dir)
    raw = run.clean_test.select("id", F.struct("*").alias("raw"))
    return swapped_inputs(run.test.join(raw, "id"), linear_model(run.model))


def prepare_csv(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """Builds the processed table from a comma-separated export, whatever the order of its columns."""
    location = location or job_folder(spark, "processed")
    checkpoint_root(spark)
    out, prep = processed_table(clean_records(read_csv(spark, path)).checkpoint(eager=True))
    write_processed(out, prep, location)
    return spark.read.parquet(f"{location}/table")
