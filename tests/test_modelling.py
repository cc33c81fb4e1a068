"""Laws of the split, capping, fitting, persistence and preparation jobs."""

import os
import random
import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardioframe.operators import modelling as md
from cardioframe.operators.cleaning import cap_outliers, clean_records, fit_fences
from cardioframe.operators.preparation import fit_preparation, prepare_inputs
from cardioframe.plans import modelling
from cardioframe.schema import FEATURES, MEASURES
from cardioframe.sources.tables import read_screenings


def test_split_is_disjoint_complete_stable_and_near_one_fifth(spark, sf001):
    a = modelling.train_test_split(spark, sf001)
    b = md.train_test_split(modelling.processed(spark, sf001).repartition(7)).select("id", "split")
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    ids = [r["id"] for r in rows_a]
    assert len(ids) == len(set(ids))
    share = sum(r["split"] == "test" for r in rows_a) / len(rows_a)
    assert abs(share - 0.2) <= 0.01


def test_split_summary_laws(spark, sf001):
    rows = modelling.split_summary(spark, sf001).collect()
    assert abs(sum(r["share"] for r in rows) - 1) < 1e-12
    for r in rows:
        assert r["cardio_0"] + r["cardio_1"] == r["rows"]


def test_capping_keeps_rows_and_is_idempotent(spark, odd):
    rows = clean_records(read_screenings(spark, odd))
    fences = fit_fences(rows, MEASURES)
    once = cap_outliers(rows, fences)
    twice = cap_outliers(once, fences)
    assert once.count() == rows.count()
    cols = ["id"] + MEASURES
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_fit_laws_and_refit_repeats(spark, sf001):
    data = md.training_frame(modelling.processed(spark, sf001))
    m1 = md.fit_logistic(data, FEATURES, 0.01, 0.0)
    m2 = md.fit_logistic(data, FEATURES, 0.01, 0.0)
    coef = dict(zip(FEATURES, m1.stages[-1].coefficients.toArray()))
    assert coef["age_years"] > 0 and coef["ap_hi"] > 0 and coef["cholesterol"] > 0
    diff = abs(m1.stages[-1].coefficients.toArray() - m2.stages[-1].coefficients.toArray()).max()
    assert diff < 1e-6
    scored = md.predict(m1, data)
    auc = md.auc_evaluator().evaluate(scored)
    assert auc >= 0.70


def test_model_save_load_scores_identically(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = md.train_test_split(clean_records(read_screenings(spark, folder)))
    train = clean.where("split = 'train'").drop("split")
    prep = fit_preparation(train)
    rows = prepare_inputs(train, prep)
    model = md.fit_logistic(rows, FEATURES)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test-model")
    md.save_model(model, prep, path, spark)
    loaded, prep2 = md.load_model(path, spark)
    assert prep2.band_codes == prep.band_codes and prep2.fences == prep.fences
    a = md.predict(model, rows).select("id", F.col("score").alias("a"))
    b = md.predict(loaded, rows).select("id", F.col("score").alias("b"))
    assert a.join(b, "id").where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0


def test_small_grid_tuning_marks_one_best(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = modelling.processed(spark, folder)
    result = md.tune_model(rows, FEATURES, folds=3, reg_params=[0.01, 0.1], elastic_nets=[0.0])
    res = md.cv_results(result, spark).collect()
    assert sum(r["is_best"] for r in res) == 1
    best = max(res, key=lambda r: r["avg_auc"])
    assert best["is_best"]
    summary = md.cv_score_summary(md.cv_results(result, spark)).first()
    assert summary["min"] <= summary["q1"] <= summary["median"] <= summary["q3"] <= summary["max"] == summary["best"]


def test_penalty_search_equals_single_fits_in_few_passes(spark, data_root, monkeypatch):
    rows = modelling.processed(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    fits = []
    fit = md.LogisticRegression._fit
    monkeypatch.setattr(md.LogisticRegression, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    result = md.tune_model(rows, folds=2, reg_params=[0.01, 0.1], elastic_nets=[0.0, 1.0])
    assert len(fits) == 1  # only the best point, on all rows
    folds = md.with_label(rows).withColumn("fold", md.fold_of(F.col("id"), 2)).checkpoint()
    for (reg_param, elastic_net), area in zip(result.grid, result.avg_auc, strict=True):
        models = [md.fit_logistic(folds.where(F.col("fold") != k).drop("label"), FEATURES, reg_param, elastic_net) for k in range(2)]
        single = [md.auc_evaluator().evaluate(m.transform(folds.where(F.col("fold") == k))) for k, m in enumerate(models)]
        assert area == pytest.approx(sum(single) / 2, abs=1e-4)


def test_fit_by_stage_equals_the_pipeline_fit(spark, data_root):
    rows = md.with_label(modelling.processed(spark, os.path.join(data_root, "sf0.001"))).checkpoint()
    pipeline = md.estimator(FEATURES, 0.01, 0.5)
    whole, staged = pipeline.fit(rows).stages[-1], md.fit_by_stage(rows, pipeline).stages[-1]
    assert staged.coefficients.toArray() == pytest.approx(whole.coefficients.toArray(), abs=1e-9)
    assert staged.intercept == pytest.approx(whole.intercept, abs=1e-9)


def test_inputs_are_derived_in_methods_that_the_jvm_compiles(spark, data_root, capsys):
    rows = modelling.processed(spark, os.path.join(data_root, "sf0.001"))
    md.with_label(rows).select(*FEATURES, "label", md.fold_of(F.col("id"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # HotSpot only ever interprets longer ones, which takes several times as long.
    assert sizes and max(sizes) <= 8000


def test_load_or_prepare_rebuilds_unfinished_copy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    location = os.path.join(spark.conf.get("spark.checkpoint.dir"), "processed-test")
    # An unfinished write: data files without the commit marker.
    spark.range(3).write.mode("overwrite").parquet(f"{location}/table")
    os.remove(os.path.join(location.replace("file:", ""), "table", "_SUCCESS"))
    got = modelling.load_or_prepare(spark, folder, location)
    assert "scaled_features" in got.columns
    again = modelling.load_or_prepare(spark, folder, location)
    assert sorted(got.collect()) == sorted(again.collect())


def test_training_without_band_codes_uses_the_basic_inputs(spark, data_root):
    rows = modelling.processed(spark, os.path.join(data_root, "sf0.001")).drop("bp_category_idx", "age_group_idx", "bmi_category_idx", "risk_score")
    result = md.tune_model(rows, folds=2, reg_params=[0.01], elastic_nets=[0.0])
    assert md.model_summary(result.model, spark).first()["input_count"] == 13


def test_retraining_promotes_a_better_model_once(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    service = f"{tmp_path}/service"
    small_search = partial(md.tune_model, folds=2, reg_params=[0.01], elastic_nets=[0.0])
    monkeypatch.setattr(md, "tune_model", small_search)
    expected = modelling.trained_run(spark, folder).metrics.first()

    def failing(*args):
        raise OSError("storage is full")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(md.files, "mark", failing)
        # A model in service that ranks at random, so that the new one is better.
        broken.setattr(modelling, "scored_records", lambda *args: records_at_random(spark, folder))
        modelling.retrain_and_promote(spark, folder, service)
    assert md.newest_model(f"{service}/model", spark) is None

    with monkeypatch.context() as weak:
        weak.setattr(modelling, "scored_records", lambda *args: records_at_random(spark, folder))
        first = {r["model"]: r for r in modelling.retrain_and_promote(spark, folder, service).collect()}
    assert first["retrained"]["promoted"] and not first["in_service"]["promoted"]
    assert first["retrained"]["test_rows"] == first["in_service"]["test_rows"] > 0
    assert abs(first["retrained"]["roc_auc"] - expected["roc_auc"]) < 1e-6 and abs(first["retrained"]["accuracy"] - expected["accuracy"]) < 1e-6

    published = md.newest_model(f"{service}/model", spark)
    second = {r["model"]: r for r in modelling.retrain_and_promote(spark, folder, service).collect()}
    assert second["in_service"]["promoted"] and not second["retrained"]["promoted"]
    assert abs(second["in_service"]["roc_auc"] - first["retrained"]["roc_auc"]) < 1e-6
    assert md.newest_model(f"{service}/model", spark) == published
    assert len(os.listdir(f"{service}/comparisons")) == 3


def test_retraining_starts_from_the_stored_linear_model(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(md, "tune_model", partial(md.tune_model, folds=2, reg_params=[0.01], elastic_nets=[0.0]))
    rows = {r["model"]: r for r in modelling.retrain_and_promote(spark, odd, str(tmp_path)).collect()}
    assert rows["in_service"]["test_rows"] == rows["retrained"]["test_rows"]
    assert rows["in_service"]["promoted"] != rows["retrained"]["promoted"]
    assert (md.newest_model(f"{tmp_path}/model", spark) is not None) == rows["retrained"]["promoted"]


def records_at_random(spark, folder):
    rows = clean_records(read_screenings(spark, folder))
    return rows.select("id", "cardio", (F.abs(F.xxhash64("id")) % 1000 / 1000).alias("score"))
