"""Small helpers: projections, feature sets, model manifests and JSON responses."""

import json
import os

from cardioframe.operators import modelling as md
from cardioframe.operators.profile import project_columns
from cardioframe.operators.scoring import response_json
from cardioframe.plans import modelling
from cardioframe.plans import requests as req_jobs
from cardioframe.schema import BASIC_FEATURES, FEATURES


def test_project_columns_drops_vectors(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, 2.0, Vectors.dense([1.0]))], ["id", "x", "v"])
    assert project_columns(df).columns == ["id", "x"]
    assert project_columns(df, keep=["x"]).columns == ["x"]
    assert project_columns(df, keep=["x", "missing"], drop=["id"]).columns == ["x"]


def test_resolve_features(spark):
    full = spark.createDataFrame([tuple([0.0] * 17)], ", ".join(f"{c} double" for c in FEATURES))
    basic = full.drop("risk_score")
    assert md.resolve_features(full) == FEATURES
    assert md.resolve_features(basic) == BASIC_FEATURES


def test_model_manifest_and_importance(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = modelling.processed(spark, folder)
    model = md.fit_logistic(rows, FEATURES)
    manifest = md.model_feature_manifest(model, spark).orderBy("position").collect()
    assert [r["feature"] for r in manifest] == FEATURES
    imp = md.model_feature_importance(model, spark).collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, 18))


def test_response_json_parses(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = response_json(req_jobs.score_requests(spark, folder)).limit(20).collect()
    for r in out:
        body = json.loads(r["response"])
        assert ("error_code" in body) or ("probability" in body)


def test_expand_vector(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]),)], ["v"])
    r = md.expand_vector(df, "v", ["a", "b"]).first()
    assert (r["scaled_a"], r["scaled_b"]) == (1.0, 2.0)


def test_read_request_bodies(spark, tmp_path):
    from cardioframe.sources.requests import read_request_bodies

    # Made-up request bodies, one per line, the last one broken on purpose.
    path = tmp_path / "bodies.jsonl"
    path.write_text('{"request_id": 5, "age_years": 50.50, "gender": "1"}\n{"request_id": 6, "age_years": \n')
    rows = {r["request_id"]: r for r in read_request_bodies(spark, str(path)).collect()}
    assert rows[5]["age_years"] == "50.50" and rows[5]["gender"] == "1" and not rows[5]["malformed"]
    assert [r for r in rows.values() if r["malformed"]]


def test_load_or_prepare_from_csv(spark, data_root, tmp_path):
    from cardioframe.sources.tables import read_csv

    folder = os.path.join(data_root, "sf0.001")
    csv = str(tmp_path / "raw_csv")
    spark.read.parquet(f"{folder}/screenings.parquet").write.option("header", True).csv(csv)
    built = modelling.load_or_prepare_from(read_csv(spark, csv), str(tmp_path / "processed"))
    direct = modelling.prepare_screenings(spark, folder, str(tmp_path / "direct"))
    assert built.count() == direct.count()
