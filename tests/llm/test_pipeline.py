"""The whole preparation of a corpus on small made-up documents, with odd rows and clashing column names."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_and_places_it(spark, tmp_path):
    draw = random.Random(11)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(3000)]

    def text(n):
        return "\n".join(" ".join(draw.choices(words, k=12)) for _ in range(n))

    # Made-up documents; the address stands for personal data.
    good = [text(12) for _ in range(20)]
    # The same words in longer lines: no line repeats, but the document does.
    near = good[0].split()
    near = "\n".join(" ".join(near[i : i + 18]) for i in range(0, len(near), 18))
    shared = " ".join(draw.choices(words, k=20))
    texts = [*good, good[1], near, f"{text(9)}\n{shared}\nmail to someone@mail.example", f"{text(9)}\n{shared}", None, "", "too short", "again and again " * 60]
    rows = [(i, t, "en", "made up", len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, removed_lines string, block string, kept int")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == table.columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(24))
    assert shared in kept[1][22] and shared not in kept[1][23]
    assert set(kept[2]) == {*range(20), 22, 23}
    assert kept[3][22] == kept[2][22].replace("someone@mail.example", "[EMAIL]") and kept[3][5] == good[5]

    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in placed} == set(kept[3])
