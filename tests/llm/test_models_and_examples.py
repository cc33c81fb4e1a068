"""Clustering, fill-in-the-middle examples and language-model scores against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardioframe.llm import centroids, fill_in_middle, language_model
from cardioframe.llm.framed_text import FramedText


def plain_clusters(vectors, seeds, rounds):
    """Nearest centroid of each vector after the rounds, comparing every vector with every centroid."""

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(seeds))

    for _ in range(rounds):
        of = [nearest(v)[1] for v in vectors]
        for i in set(of):
            own = [v for v, o in zip(vectors, of, strict=True) if o == i]
            seeds[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(*nearest(v), seeds[nearest(v)[1]]) for v in vectors]


@pytest.mark.parametrize(("k", "spread"), [(1, 50), (2, 3), (7, 4), (12, 1000), (40, 2)])
def test_clusters_equal_a_full_search(spark, k, spread):
    draw = random.Random(k)
    # Small spreads give many equal distances; vectors repeat, also among the seeds.
    vectors = [[draw.randint(-spread, spread) + 9 * (i % 5) for _ in range(3)] for i in range(300)] + [[1, 1, 1]] * 40
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(3)
    got = sorted(centroids.cluster_vectors(df, centroids.hashed_seeds(df, k, "s:"), rounds=4).collect())
    first = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"s:{i}".encode()).hexdigest())[:k]
    want = plain_clusters(vectors, [vectors[i] for i in first], 4)
    assert [(r.distance, r.cluster, r.centroid) for r in got] == want
    assert got[0].inertia == sum(d for d, _, _ in want)
    assert all(r.cluster_inertia == sum(d for d, c, _ in want if c == r.cluster) for r in got[:20])


def test_clusters_of_nothing_and_of_too_large_numbers(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert centroids.cluster_vectors(none, centroids.hashed_seeds(none, 3, "")).count() == 0
    large = spark.createDataFrame([(1, [2**26]), (2, [0])], "id long, vector array<long>")
    with pytest.raises(Exception, match="2\\^26"):
        centroids.cluster_vectors(large, centroids.hashed_seeds(large, 1, "")).collect()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a few common words, repeated rows, markers inside a text, odd spaces and characters."""
    draw = random.Random(3)
    made = [" ".join(draw.choices("the cat sat on a mat and The dog É ran".split(), k=draw.randint(1, 30))) for _ in range(60)]
    return [*made, made[0], None, "", " \n\t", "a <S> b", "<", "<P", "😀" * 50, "x y\x0bz\n" * 40, "long " * 3000, "twice " * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, frames string").repartition(3)


def test_framed_text_reads_any_range():
    text = "aé😀<M>bc" * 9
    for size in (1, 2, 7, 1000):
        framed = FramedText.of([text[:5], "", text[5:]], size)
        assert framed.length == len(text) and framed.find("<M>", 5) == text.find("<M>", 5) and framed.find("<S>") == -1
        assert all("".join(framed.read(a, b)) == text[a:b] for a in range(0, 72, 5) for b in range(a, 73, 7))


def test_fill_in_middle_examples_can_be_undone(docs, texts, tmp_path):
    framed = fill_in_middle.store_frames(docs, f"file://{tmp_path}/frames")
    cut = fill_in_middle.with_cuts(framed, seed=1)
    rows = cut.select("doc_id", "n", "form", fill_in_middle.example_text().alias("example"), fill_in_middle.example_digests().alias("digests")).collect()
    forms = Counter(r.form for r in rows)
    assert len(rows) == len(texts) and min(forms["psm"], forms["spm"], forms["plain"]) > 0
    for r in rows:
        text = texts[r.doc_id] or ""
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        parts = ["<P>" + text[:a], "<S>" + text[b:]]
        want = text if r.form == "plain" else "".join(parts[:: -1 if r.form == "spm" else 1]) + "<M>" + text[a:b]
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        assert r.form == ("plain" if plain else "spm" if h[3] % 100 < 20 else "psm")
        assert (r.n, r.example) == (len(text), want)
        assert list(r.digests) == [hashlib.sha256(t.encode()).hexdigest() for t in (want, text)]


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return (*re.findall(r"[^\x20\x09-\x0D]+", lower), None)


def plain_model(training, trust):
    """The probability of a word after a history, by the definition of the smoothing."""
    counts = Counter(t[i : i + n] for t in training for n in range(1, 4) for i in range(len(t) - n + 1))
    words = {g: c for g, c in counts.items() if len(g) == 1}
    total = sum(words.values())

    def probability(history, word):
        if not history:
            return (counts[(word,)] + 1) / (total + len(words) + 1)
        return (counts[(*history, word)] + trust * probability(history[1:], word)) / (counts[history] + trust)

    return counts, total, probability


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_model_by_definition(docs, texts, order, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP", 100)
    monkeypatch.setattr(language_model, "BLOCK", 300)
    rows = language_model.score_documents(docs, F.col("doc_id") % 3 != 0, order=order, trust=5.0).collect()
    all_tokens = [tokens_of(t) for t in texts]
    counts, total, probability = plain_model([t for i, t in enumerate(all_tokens) if i % 3], 5.0)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        t = all_tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 3 == 0, len(t), total)
        assert r.n_known == sum(counts[(w,)] > 0 for w in t)
        assert r.base_score == pytest.approx(sum(math.log10(probability((), w)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(probability(t[max(i - order + 1, 0) : i], w)) for i, w in enumerate(t)))


def test_continuations_sum_to_one_and_held_out_texts_gain(spark):
    # Made-up sentences in which each word sets the next one most of the time.
    draw, words = random.Random(5), [f"w{i}" for i in range(30)]

    def sentence():
        at = [draw.randrange(30)]
        while len(at) < 40:
            at.append((at[-1] * 7 + 1) % 30 if draw.random() < 0.8 else draw.randrange(30))
        return " ".join(words[i] for i in at)

    made = [sentence() for _ in range(200)]
    _, _, probability = plain_model([tokens_of(t) for t in made], 5.0)
    for history in [(), ("w1",), ("w1", "w8"), ("never", "w8")]:
        assert sum(probability(history, w) for w in [*words, None, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    held = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.8 * held[1]


def test_scores_without_training_or_rows(spark, docs, texts):
    none = language_model.score_documents(docs, F.lit(None).cast("boolean")).collect()
    assert len(none) == len(texts) and all((r.score, r.base_score, r.n_known, r.train_tokens) == (0, 0, 0, 0) for r in none)
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0
    lost = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (4, None, 3)], "doc_id long, text string, block int")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in language_model.score_documents(lost, F.lit(True)).collect()) == [(0, 3), (0, 3), (4, 1)]
