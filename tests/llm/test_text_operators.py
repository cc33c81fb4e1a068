"""Text operators against plain versions on small made-up rows, odd ones included."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardioframe.llm import encoding, line_dedup, near_duplicates, packing, pii, quality, repeated_passages, token_files, transducer, vector_search
from cardioframe.llm.shingles import shingle_hashes
from cardioframe.llm.suffix_sort import deep_shallow_order

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, repeated lines, long runs, odd characters, empty and missing ones."""
    draw = random.Random(7)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    lines = [" ".join(draw.choices(words, k=draw.randint(3, 40))) for _ in range(60)]
    made = ["\n".join(draw.choices(lines, k=draw.randint(1, 9))) for _ in range(60)]
    for text in made[:15]:
        near = text.split(" ")
        near[draw.randrange(len(near))] = "changed"
        made.append(" ".join(near))
    return [*made, *made[:5], None, "", " \n\t", "a" * 3000, "ab" * 900, "É <|endoftext|> y's 'S  中文 😀\n", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4).cache()


def ids_of(texts, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(name))
    return tokenizer, [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(docs, texts):
    _, ids = ids_of(texts, WORDS)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in encoding.count_tokens(docs, encoding.tokenizer_file(WORDS)).collect()}
    assert got == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(texts, ids, strict=True))}


def test_transducer_round_trip(docs, texts):
    tokenizer, ids = ids_of(texts, WORDS)
    got = {r.doc_id: (r.ids, r.decoded) for r in transducer.transcode(docs, encoding.tokenizer_file(WORDS)).collect()}
    assert got == {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}


def test_token_files_hold_documents_in_order(spark, docs, texts, tmp_path):
    _, ids = ids_of(texts, BYTES)
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, encoding.tokenizer_file(BYTES))
    got, start = sorted(token_files.read_token_files(spark, folder).collect()), 0
    for row, x in zip(got, ids, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(x) + 1, crc([*x, 0]))
        start += row.n_tokens


def test_packing_leaves_no_gap_and_fills_sequences(docs, texts):
    _, ids = ids_of(texts, BYTES)
    rows = packing.pack(docs, encoding.tokenizer_file(BYTES), limit=64).collect()
    sequences = {}
    for r in rows:
        assert crc([*ids[r.doc_id], 2][r.start : r.start + r.length]) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(len(x) + 1 for x in ids)
    assert sum(r.length for r in rows) == total and len(sequences) <= 1.02 * total / 64 + 1


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a published test number.
    text = "é write a@b.example, 10.0.0.1 or 10.0.0.256, card 4111 1111 1111 1111 and 4111111111111112, +1 (017) 555-0100."
    df = spark.createDataFrame([(1, text), (2, None), (3, "a." * 2000 + "@b")], "doc_id long, text string")
    found = {r.doc_id: [text[s.start : s.end] for s in r.spans] for r in pii.find_personal_data(df).collect()}
    assert found == {1: ["a@b.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (017) 555-0100"], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(df).collect()}
    assert masked[1] == "é write [EMAIL], [IP] or 10.0.0.256, card [CARD] and 4111111111111112, [PHONE]." and masked[2] is None


def test_account_numbers_before_other_capitals(spark):
    # Published sample numbers in made-up sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"IBAN {german} BIC COBADEFFXXX", f"{german} {british} 12", f"ROOM CH12 IBAN {german}", f"é {british}, {german[:-1]}1 A"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "iban"] for r in pii.find_personal_data(df).collect()}
    assert found == {0: [german], 1: [german, british], 2: [german], 3: [british]}
    assert pii.mask_personal_data(df).where("doc_id = 0").first().text == "IBAN [IBAN] BIC COBADEFFXXX"


def test_personal_data_is_counted_by_kind(spark):
    # Made-up addresses and numbers, and a published test number; phone numbers come first, so that places and kinds differ.
    text = "+1 415 555 0100, +1 415 555 0101, a@b.example, c@d.example, e@f.example, 10.0.0.1, 4111 1111 1111 1111"
    row = pii.summarize_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (3, 1, 1, 2)


def test_personal_data_in_a_text_with_very_many_addresses(spark):
    # Made-up addresses; some adjoin the next one, so that both are masked as one stretch.
    draw = random.Random(3)
    text = "".join(f"a{i}@b.cd" + draw.choice([" ", " É ", "+4912345678901 "]) for i in range(700))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    plain = [(m.start(), m.end(), "phone" if m[0][0] == "+" else "email") for m in re.finditer(r"\+[0-9]+|[a-z0-9]+@b\.cd", text)]
    found = pii.find_personal_data(docs).first().spans
    assert [(s.start, s.end, s.kind) for s in found if s.kind in ("email", "phone")] == plain
    masked = re.sub(r"[a-z0-9]+@b\.cd(?:\+[0-9]+)?", "[EMAIL]", text)
    assert pii.mask_personal_data(docs).first().text == masked


def test_quality_measures_and_verdict(spark, texts):
    # Made-up texts of 120 or 200 words, in which one passage comes twice.
    names = [f"w{i}#" for i in range(200)]
    repeating = [" ".join([*names[:n], *names[: 120 - n], *names[n : 2 * n - 120]]) for n in (70, 90, 95, 100, 112)]
    repeating += [" ".join([*names[:n], *names[:n], *names[n : 200 - n]]) for n in (9, 10, 40, 45, 50, 51)]
    texts = [*texts, *repeating]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    verdicts = set()
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)

        def again(size, words=words):
            windows = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            return {i + k for i in range(len(words) - size + 1) if windows[tuple(words[i : i + size])] > 1 for k in range(size)}

        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(again(3)), len(lines) - len(set(lines)))
        assert (r.word_chars, r.n_symbols) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        longest = 0
        while again(longest + 1):
            longest += 1
        assert (r.n_repeated, r.longest_repeat) == (len(again(10)), longest)
        failed = len(words) < 50 or 100 * len(again(3)) > 50 * len(words)
        assert r.base_failed == failed
        assert r.kept == (not failed and len(again(10)) <= 0.4 * len(words) and longest <= 0.25 * len(words))
        verdicts.add((r.base_failed, r.kept))
    assert verdicts == {(True, False), (False, False), (False, True)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def test_near_duplicate_groups(docs, texts):
    sets, low = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_signature_filter_loses_fewer_pairs_than_the_bands():
    n = 4 * near_duplicates.BANDS
    short = sum(math.comb(n, k) * 0.75**k * 0.25 ** (n - k) for k in range(n) if k / n < near_duplicates.LEAST_AGREEMENT)
    assert short < (1 - 0.75**4) ** near_duplicates.BANDS


def test_line_removal(docs, texts):
    seen, gone = [], {}
    for i, text in enumerate(texts):
        gone[i] = []
        for n, line in enumerate((text or "").split("\n")):
            own = shingles(line)
            if own:
                if any(100 * len(own & s) >= 75 * len(own | s) for s in seen):
                    gone[i].append(n)
                seen.append(own)
    rows = line_dedup.deduplicate_lines(docs, removed_column="removed").collect()
    assert {r.doc_id: sorted(r.removed) for r in rows} == gone and {r.spans for r in rows} == {"kept"}


def test_copies_of_short_lines_go(spark):
    rows = [(1, "Read more\n\nRead more now\nOk"), (2, "read  MORE\n\nok\nRead less"), (3, "more Read\nOk")]
    cut = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Read more\n\nRead more now\nOk", 2: "\nRead less", 3: "more Read"}


def test_passage_removal(docs, texts):
    raw, size = [(t or "").encode() for t in texts], 400
    count = Counter(t[i : i + size] for t in raw for i in range(len(t) - size + 1))
    for r in repeated_passages.remove_repeated_passages(docs, size).collect():
        text = raw[r.doc_id]
        cut = {k for i in range(len(text) - size + 1) if count[text[i : i + size]] > 1 for k in range(i, i + size)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in cut)


def test_passages_with_many_surroundings(spark, monkeypatch):
    # Made-up texts around one passage; some also share what comes before or after it.
    draw = random.Random(11)

    def made(n):
        return "".join(draw.choices("abcdefgh", k=n))

    passage, heads, tails = made(450), [made(150) for _ in range(3)], [made(150) for _ in range(3)]
    texts = [made(draw.randint(0, 300)) + draw.choice([*heads, ""]) + passage[draw.choice([0, 0, 90]) :] + draw.choice([*tails, ""]) + made(draw.randint(0, 300)) for _ in range(60)]
    monkeypatch.setattr(repeated_passages, "GROUP", 8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    for r in repeated_passages.remove_repeated_passages(docs, 400).collect():
        text = texts[r.doc_id]
        cut = {k for i in range(len(text) - 399) if count[text[i : i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(r.kept).decode() == "".join(c for k, c in enumerate(text) if k not in cut)


def test_deep_shallow_order():
    draw = random.Random(3)
    stem = bytes(draw.choices(b"ab", k=90))
    strings = [stem[: draw.randint(0, 90)] + bytes(draw.choices(b"abc", k=draw.randint(0, 9))) for _ in range(300)]
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)


def test_vector_search(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(0, 100, (900, 16))).astype(int)
    vectors[50:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000, None), (1100, [float("nan")] * 16)]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1, "vec_id", "embedding")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.search(table.where("id % 100 = 0"), table).collect())
    want = []
    for q in range(0, 900, 100):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    words, letters = encoding.tokenizer_file(WORDS), encoding.tokenizer_file(BYTES)
    for df in (
        encoding.count_tokens(none, words), transducer.transcode(none, words), packing.pack(none, letters), quality.judge(none),
        near_duplicates.group_near_duplicates(none), line_dedup.deduplicate_lines(none), repeated_passages.remove_repeated_passages(none),
        pii.find_personal_data(none),
    ):
        assert df.count() == 0


def test_shingles_of_many_texts_need_little_more_room_than_the_texts():
    # Made-up texts of 8 MB in all.
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(1000)) for i in range(1, 1500)])
    tracemalloc.start()
    hashes, offsets = shingle_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes
    for i in (0, 700, len(texts) - 1):
        assert hashes[offsets[i] : offsets[i + 1]].tolist() == shingle_hashes(texts[i : i + 1])[0].tolist()
