"""Request bodies and files whose form differs from the usual one; all values are made up."""

from cardioframe.sources.requests import parse_payload
from cardioframe.sources.tables import read_csv


def test_unusual_bodies(spark):
    bodies = ['{"height":170.5,"meta":{"height":1.25}}', "{'height':170.5}", '{"height":NaN}', '{"height":170.50}']
    rows = parse_payload(spark.createDataFrame([(b,) for b in bodies], "payload string")).select("malformed", "height").collect()
    assert [(r.malformed, r.height) for r in rows] == [(False, "170.5"), (True, None), (True, None), (False, "170.50")]


def test_text_around_a_body(spark):
    bodies = [
        '{"height":170} x', '{"height":170}{"height":1}', '{"height":170},{"height":1}', '{"height":170}]', '{"height":170}]}',
        '[{"height":170}]', "null", "5", "", '{"height":170', None, ' {"height":170} ',
    ]
    rows = parse_payload(spark.createDataFrame([(b,) for b in bodies], "payload string")).select("malformed", "height").collect()
    assert [(r.malformed, r.height) for r in rows] == [(True, None)] * 11 + [(False, "170")]


def test_csv_columns_in_any_order(spark, tmp_path):
    path = tmp_path / "screenings.csv"
    path.write_text("gender,age,id,height,weight,ap_hi,ap_lo,cholesterol,gluc,smoke,alco,active,cardio\n2,18393,7,168,62.0,110,80,1,1,0,0,1,0\n")
    row = read_csv(spark, str(path)).select("id", "age", "gender").first()
    assert (row.id, row.age, row.gender) == (7, 18393, 2)
