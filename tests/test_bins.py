"""Histogram counts against the values that lie between the printed edges."""

from collections import Counter

from cardioframe.operators.cleaning import clean_records
from cardioframe.operators.derive import derive_features
from cardioframe.plans import screening
from cardioframe.sources.tables import read_screenings


def expected(values, bins):
    """Rows of each (lower, upper) bin; the last one includes its upper edge."""
    last = max(b.bin for b in bins)
    return {b.bin: sum(b.lower <= v and (v < b.upper or b.bin == last) for v in values) for b in bins}


def test_counts_agree_with_edges(spark, sf001):
    rows = derive_features(clean_records(read_screenings(spark, sf001))).select("age_years", "bmi", "ap_hi", "weight", "cardio").collect()
    bins = screening.histogram(spark, sf001).collect()
    for column in ("age_years", "bmi", "ap_hi", "weight"):
        mine = [b for b in bins if b.column == column]
        values = [r[column] for r in rows if r[column] is not None and r[column] == r[column]]
        assert {b.bin: b["count"] for b in mine} == expected(values, mine)
    bins = screening.histogram_by_class(spark, sf001).collect()
    for cardio in (0, 1):
        mine = [b for b in bins if b.column == "age_years" and b.cardio == cardio]
        assert {b.bin: b["count"] for b in mine} == expected([r.age_years for r in rows if r.cardio == cardio], mine)


def test_pair_counts_agree_with_edges(spark, sf001):
    rows = clean_records(read_screenings(spark, sf001)).selectExpr("age / 365 AS x", "ap_hi AS y", "cardio").where("y IS NOT NULL").collect()

    def places(values):
        low, span = min(values), max(values) - min(values)
        return [sum(v >= low + i * span / 20 for i in range(1, 20)) for v in values]

    want = Counter(zip(places([r.x for r in rows]), places([float(r.y) for r in rows]), [r.cardio for r in rows]))
    got = screening.pair_density(spark, sf001).where("pair = 'age_ap_hi'").collect()
    assert {(r.x_bin, r.y_bin, r.cardio): r["count"] for r in got} == want
