"""Swapping training inputs for those of the scorer, and reading exports by column name."""

import os
from functools import partial
from statistics import median

import pytest

from cardioframe.operators import modelling as md
from cardioframe.operators.cleaning import clean_records
from cardioframe.operators.preparation import fit_preparation, prepare_inputs
from cardioframe.operators.scoring import LinearModel
from cardioframe.plans import modelling
from cardioframe.plans.modelling import prepare_csv, prepare_screenings, swapped_inputs
from cardioframe.schema import FEATURES
from cardioframe.sources.tables import read_csv, read_screenings
from oracle import normalised


def test_each_variant_swaps_its_own_inputs(spark, data_root):
    from pyspark.sql import functions as F

    clean = clean_records(read_screenings(spark, os.path.join(data_root, "sf0.001"))).checkpoint()
    test = prepare_inputs(clean, fit_preparation(clean)).checkpoint()
    # Made-up weights, large on the inputs that training and scorer code differently.
    terms = tuple((f, 0.9 if f in ("risk_score", "age_group_idx") else 0.01, 1.0, 2.0) for f in FEATURES)
    records = [r.asDict() for r in test.collect()]
    middle = median(sum(w * (float(r[f]) - m) / s for f, w, m, s in terms) for r in records)
    model = LinearModel(0, -middle - 1e-6, terms)
    rows = {r.swapped: r for r in swapped_inputs(test.join(clean.select("id", F.struct("*").alias("raw")), "id"), model).collect()}
    assert set(rows) == {"none", "all", *FEATURES} and rows["none"].changed == rows["none"].flipped == 0
    for name in ("gender", "cholesterol", "gluc", "smoke", "alco", "active"):
        assert list(rows[name])[1:] == list(rows["none"])[1:]
    assert all(r.flipped <= r.changed <= rows["all"].changed for r in rows.values())

    def predicted(r, swap):
        life = 2 * (r["cholesterol"] - 1) + 2 * (r["gluc"] - 1) + 3 * r["smoke"] + r["alco"] + 2 * (1 - r["active"])
        return sum(w * ((life if f == swap else float(r[f])) - m) / s for f, w, m, s in terms) > middle + 1e-6, life != r["risk_score"]

    usual, swapped = ([predicted(r, name) for r in records] for name in (None, "risk_score"))
    assert rows["risk_score"].changed == sum(c for _, c in swapped)
    assert rows["risk_score"].flipped == sum(a[0] != b[0] for a, b in zip(usual, swapped, strict=True)) > 0
    assert rows["risk_score"].accuracy == pytest.approx(sum(p == bool(r["cardio"]) for (p, _), r in zip(swapped, records, strict=True)) / len(records))


def test_records_are_cleaned_once(spark, data_root, monkeypatch):
    cleaned, clean = [], modelling.clean_checkpoint
    monkeypatch.setattr(modelling, "clean_checkpoint", lambda *args: cleaned.append(1) or clean(*args))
    monkeypatch.setattr(md, "tune_model", partial(md.tune_model, folds=2, reg_params=[0.01], elastic_nets=[0.0]))
    rows = {r.swapped: r for r in modelling.serving_skew(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert len(cleaned) == 1
    assert set(rows) == {"none", "all", *FEATURES} and rows["all"].changed > 0


def test_export_is_read_by_column_name(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    raw = read_screenings(spark, folder)
    columns = sorted(raw.columns)
    raw.selectExpr("'x' AS note", *columns).write.option("header", True).csv(str(tmp_path / "export"))
    assert normalised(read_csv(spark, str(tmp_path / "export")).collect()) == normalised(raw.collect())
    assert normalised(prepare_csv(spark, str(tmp_path / "export")).collect()) == normalised(prepare_screenings(spark, folder).collect())
    raw.drop("gluc").write.option("header", True).csv(str(tmp_path / "short"))
    with pytest.raises(ValueError, match="gluc"):
        read_csv(spark, str(tmp_path / "short"))
