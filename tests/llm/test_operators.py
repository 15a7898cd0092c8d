"""The corpus operators against plain versions, on small tables built here.

All texts, credentials and pages are made up for the tests.
"""

import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0d]+")
KEY = "AKIA" + "Q7W2E9R4T1Y8U3I6"


def _texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    base = " ".join(rng.choice(words) for _ in range(120))
    near = base.split()
    near[60] = "other"
    passage = " ".join(rng.choice(words) for _ in range(40))
    texts = [base, base, " ".join(near), None, "", " \n\t", "One two", "one TWO", passage, "Start. " + passage + " End",
             "It's Wo.rd, A.b x..y <|ENDOFTEXT|>", "q<|endoftext|>. ROW, row.", "x" * 450, "y " * 300, base * 30, f'password = "abc123XYZ" {KEY} https://keys.example.com and token: ab']
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randint(5, 300))) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long").repartition(3).cache()


def test_quality_counts(spark, docs):
    from campaign_warehouse.llm import quality_rules

    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(_texts()):
        words, where = WORD.findall(text or ""), {}
        for j in range(len(words) - 7):
            where.setdefault(tuple(words[j:j + 8]), []).append(j)
        repeated = {k for v in where.values() if len(v) > 1 for j in v for k in range(j, j + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_long_prose_passes_the_quality_rules(spark):
    from campaign_warehouse.llm import quality_rules

    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(1500)]
    weights = [1 / (i + 10) for i in range(1500)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(60, 200))) for _ in range(1500)]
    texts += [" ".join(rng.choices(vocabulary[:25], k=rng.randint(60, 200))) for _ in range(200)]
    texts.append(" ".join(rng.choices(vocabulary, weights, k=9000)))
    measured = quality_rules.measure(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).cache()
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1700)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels)).collect()}
    assert kept[1700] and sum(kept[i] for i in range(1500, 1700)) <= 10      # 95 % are to be found


def test_binomial_tail(spark):
    from campaign_warehouse.llm.quality_rules import binomial_tail

    for n, k, p in ((50, 0, 0.02), (400, 3, 0.02), (3000, 40, 0.02)):
        exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_secrets_link_weak_parts_and_are_masked(spark, docs):
    from campaign_warehouse.llm import secret_scan

    text = _texts()[15]
    row = secret_scan.find_secrets(docs.where("doc_id = 15")).select(secret_scan.describe(F.col("spans")).alias("s")).first()
    at, host = text.index(KEY), text.index("https")
    assert row["s"] == f"assign:0:{text.index('XYZ') + 3},access:{at}:{at + 20},endpoint:{host}:{host + 24}"
    masked = secret_scan.mask(docs).where("doc_id = 15").first()["text"]
    assert len(masked) == len(text) and KEY not in masked and masked.endswith(" and token: ab")


def test_secrets_link_within_a_configuration_block(spark):
    from campaign_warehouse.llm import secret_scan

    secret, host = "aB3/" * 10, "https://" + "store." * 50 + "example.com"     # made up for the test
    filler = "\n".join(f"option_{i} = {i}" for i in range(40))
    text = f"See https://before.example.com\n\nText {filler}\n\n[keys]\nid = {KEY}\n{filler}\n\n# key\nkey = {secret}\nurl = {host}\n{filler}\n\nSee https://behind.example.com"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.find_secrets(table).first()["spans"]
    assert [text[s["start"]:s["end"]] for s in spans] == [KEY, secret, host]
    # A part right beside the identifier counts even in the next paragraph.
    near = spark.createDataFrame([(1, f"{host}\n\nUse {KEY}\n\nwith {secret}")], "doc_id long, text string")
    assert secret_scan.mask(near).first()["text"] == f"{'*' * len(host)}\n\nUse {'*' * 20}\n\nwith {'*' * 40}"


def test_base_spans_equal_plain_patterns_in_texts_full_of_secrets(spark):
    from campaign_warehouse.llm import secret_scan

    # Credentials made up for the test: many, side by side, overlapping between kinds, and near misses.
    rng = random.Random(5)
    parts = [lambda: "%032x" % rng.getrandbits(128), lambda: "%020x" % rng.getrandbits(80), lambda: "AKIA" + "Q7" * rng.randint(6, 10),
             lambda: f"PassWord\" = '{'%030x' % rng.getrandbits(120)}", lambda: "token: ab", lambda: "word é𝄞", lambda: "\n\n"]
    texts = ["".join(rng.choice(parts)() + rng.choice(["", " ", ", "]) for _ in range(n)) for n in (1, 2, 3, 40, 500, 9000)]
    table = spark.createDataFrame([*enumerate(texts), (6, ""), (7, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in secret_scan.find_secrets(table).collect()}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask(table).collect()}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(secret_scan.BASE_KINDS.values())
                          for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [tuple(s) for s in got[i]["base_spans"]] == expected
        hidden = list(text)
        for start, _, end in map(tuple, got[i]["spans"]):
            hidden[start:end] = "*" * (end - start)
        assert masked[i] == "".join(hidden)
    assert got[6]["spans"] == got[7]["spans"] == [] and (masked[6], masked[7]) == ("", None)


def test_comments_of_any_number_stay_in_a_configuration_block(spark):
    from campaign_warehouse.llm import secret_scan

    secret = "aB3/" * 10        # made up for the test
    notes = "# a note\n\n" * 50
    texts = [f"id = {KEY}\n{'x = 1' * 60}\n\n{notes}{then}" for then in (f"key = {secret}", f"Prose with {secret}")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["spans"] for r in secret_scan.find_secrets(table).orderBy("doc_id").collect()]
    assert [len(x) for x in found] == [2, 1]


def _check_repeats(docs, texts):
    from campaign_warehouse.llm import repeats

    got, seen = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}, set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g), i


def test_repeated_passages(spark, docs):
    _check_repeats(docs, _texts())


def test_repeated_passages_in_different_blocks(spark, monkeypatch):
    from campaign_warehouse.llm import repeats

    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 40)
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    shared = [prose(rng.randint(100, 400)) for _ in range(15)]
    texts = [prose(rng.randint(50, 300)) + shared[i % 15] + prose(rng.randint(0, 300)) for i in range(30)]
    _check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_equal_segments_alone_in_a_bucket():
    from campaign_warehouse.llm.repeats import STOP, mark_repeats

    segment = np.frombuffer(random.Random(3).randbytes(125), np.uint8) % 128
    joined = np.concatenate([segment, [STOP], segment, [STOP]]).astype(np.uint8)
    assert mark_repeats(joined).tolist() == list(range(126, 152))


def test_jaccard_components(spark, docs):
    from campaign_warehouse.llm import jaccard_join

    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.join_documents(docs, 4, 85).collect()}
    sets = []
    for text in _texts():
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    want = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    assert [got[i] for i in range(len(sets))] == want


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    from campaign_warehouse.llm import packing

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces, tokenizer = packing.pack(docs, path, length=64, open_windows=4).collect(), Tokenizer.from_file(path)
    for i, text in enumerate(_texts()):
        own = sorted((p["start"], np.frombuffer(p["tokens"], "<u4").tolist()) for p in pieces if p["doc_id"] == i)
        assert sum((t for _, t in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sizes.get(p["sequence_id"], 0)
        sizes[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


def test_neighbours(spark):
    from campaign_warehouse.llm import neighbours

    rng = np.random.default_rng(1)
    own = rng.normal(size=(600, 8))
    own[100:300] = own[5]                                     # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id % 100 = 0"), shard_rows=150).collect()
    found = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((own - own[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), far)) if i != q][:10]
        found += len({r["vec_id"] for r in got if r["query_id"] == q} & set(want))
    assert len(got) == 60 and found >= 57


def test_neighbours_far_from_zero_with_repeated_rows(spark):
    from campaign_warehouse.llm import neighbours

    own = 3000 + np.random.default_rng(2).normal(size=(1500, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 100 = 0")
    got = neighbours.search(table.union(queries), queries.union(queries), shard_rows=500).collect()
    found = 0
    for q in range(0, 1500, 100):
        answer = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        far = np.sqrt(((own - own[q]) ** 2).sum(1))
        assert [a[0] for a in answer] == list(range(1, 11)) and len({a[1] for a in answer}) == 10
        assert all(score == pytest.approx(far[i], rel=1e-12) for _, i, score in answer)
        found += len({a[1] for a in answer} & {i for i in np.argsort(far) if i != q and far[i] <= np.sort(far)[10]})
    assert found >= 0.9 * 150


def test_language_model_counts(spark, docs):
    from campaign_warehouse.llm import language_model

    got = {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = [WORD.findall((t or "").lower()) + [None] for t in _texts()]
    count = {}
    for i in range(0, len(tokens), 2):
        for w in tokens[i]:
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_tokens"] == len(own) and got[i]["score"] < 0


def test_page_text():
    from campaign_warehouse.llm.page_text import page_to_text

    page = ("<html><head><title>No</title></head><body><h1>Top</h1><p>One<p>Two <b>bold</b><script>x<y</script>"
            "<ul><li>a<li>b</ul><div hidden>gone</div><table><tr><td>k<td>v<tr><td>long<td>w</table>&amp; end")
    assert page_to_text(page) == "Top\n\nOne\n\nTwo bold\n\n- a\n- b\n\nk     v\nlong  w\n\n& end"
    assert page_to_text(None) == ""


def test_page_text_hides_only_what_is_hidden():
    from campaign_warehouse.llm.page_text import page_to_text

    for seen in ('title="a hidden place"', 'class="menu hidden lg:flex"', 'aria-hidden="true"', "data-style='display:none'", 'style="display:none;display:block"'):
        assert page_to_text(f"<p {seen}>text</p>") == "text", seen
    for unseen in ("hidden", 'class="a"hidden', "HIDDEN=''", 'style="color:red; Display : none"', "style=visibility:hidden", "style='display:none!important;display:block'"):
        assert page_to_text(f"<p {unseen}>text</p>") == "", unseen


def test_page_text_without_end_of_head():
    from campaign_warehouse.llm.page_text import page_to_text

    assert page_to_text("<html><head><meta charset=utf-8><title>No</title>\n<h1>Top</h1><p>One") == "Top\n\nOne"
    assert page_to_text("<head><style>p {}</style>Plain <b>text</b>") == "Plain text"


def test_page_text_reads_broken_markup_as_browsers_do():
    from campaign_warehouse.llm.page_text import page_to_text

    for html, text in {
        "<p title=it's>one</p><p>don't</p><p>x</p>": "one\n\ndon't\n\nx",
        '<p class="a"">one</p><p class="b">two</p>': "one\n\ntwo",
        '<svg><title>no</title><text x="1">label</text><path/></svg>after': "label\nafter",
        '<div style="visibility:hidden">no<b style="visibility:visible">yes</b></div>': "yes",
        "<article hidden><article>a</article> secret</article>ok": "ok",
        "<section><table><tr><td>a</section>b</td><td>c</td></tr></table>": "ab  c",
        "<p>shown</p><a href='cut off": "shown",
    }.items():
        assert page_to_text(html) == text, html


def test_page_text_aligns_cells_that_span_columns_and_rows():
    from campaign_warehouse.llm.page_text import page_to_text

    rows = ["<td>a<td>b<td>c", "<td colspan=2>wide<td>z", "<td rowspan=2>r<td>1<td>2", "<td>3"]
    assert page_to_text(f"<table><tr>{'<tr>'.join(rows)}</table>").split("\n") == ["a  b  c", "wide  z", "r  1  2", "   3"]


@pytest.mark.parametrize("part", ['<a "', "<b></i>", "<!", "<script></script ", "<a x='"])
def test_page_text_takes_time_in_proportion_to_broken_markup(part):
    from campaign_warehouse.llm.page_text import page_to_text

    start = time.process_time()
    page_to_text(part * 100_000)
    assert time.process_time() - start < 20     # minutes, if each part read all that follow


def test_mixing_meets_targets_without_a_jump(spark):
    from campaign_warehouse.llm import mixing

    rows = [(10 + i % 7, [0.9, 0.05, 0.05] if i % 3 else [0.1, 0.8, 0.1]) for i in range(600)] + [(5, [0.0, 0.1, 0.9])] * 60
    weighed = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>").cache()
    wholes = []
    for good in (0.48, 0.50, 0.52):
        rate = mixing.fit_rates(weighed, {"good": good, "poor": 0.9 - good, "toxic": 0.1})
        totals = weighed.withColumn("rate", rate).agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.get("posteriors", F.lit(i))) for i in range(3)]).first()
        wholes.append(sum(totals))
        assert totals[0] / sum(totals) == pytest.approx(good, abs=0.01) and totals[2] / sum(totals) == pytest.approx(0.1, abs=0.01)
    assert max(wholes) < 1.05 * min(wholes)


def test_mixing_reports_unmet_targets(spark, caplog):
    from campaign_warehouse.llm import mixing

    weighed = spark.createDataFrame([(10, [1.0, 0.0, 0.0])], "n_tokens long, posteriors array<double>")
    mixing.fit_rates(weighed, {"good": 0.5, "toxic": 0.5})
    assert "toxic" in caplog.text


def test_mixing_keeps_good_documents(spark):
    from campaign_warehouse.llm import mixing

    rows = [(i, [0.8, 0.1, 0.1], 0.3) for i in range(50)] + [(i, [0.1, 0.8, 0.1], 0.3) for i in range(50, 1050)] + [(2000, [0.0, 0.0, 1.0], 0.0), (2001, [0.9, 0.1, 0.0], 2.0)]
    mixed = spark.createDataFrame(rows, "doc_id long, posteriors array<double>, rate double")
    left = [r["doc_id"] for r in mixing.apply_rates(mixed, ["doc_id"]).collect()]
    assert set(range(50)) <= set(left) and 2000 not in left and left.count(2001) == 2
    assert 240 <= sum(50 <= i < 1050 for i in left) <= 360


def test_empty_tables(spark, docs):
    from campaign_warehouse.llm import jaccard_join, language_model, mixing, packing, quality_model, repeats

    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repeats.remove_repeats(none).count() == 0
    assert jaccard_join.join_documents(none).count() == 0
    assert language_model.score(none, F.lit(True)).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert mixing.mix(none, labels, {"good": 1.0}, ["doc_id"]).count() == 0
    model = quality_model.fit(none, labels)
    assert quality_model.score(docs, model).where("score between 0 and 1").count() == docs.count()


def test_quality_model_learns_from_labelled_texts_only(spark):
    from campaign_warehouse.llm import quality_model

    rng = random.Random(9)
    good = [" ".join(rng.choice(("river", "stone", "house", "green")) for _ in range(rng.randint(20, 200))) + "." for _ in range(200)]
    poor = ["".join(rng.choice("$#@!%0123456789") for _ in range(rng.randint(100, 900))) for _ in range(200)]
    texts = [*good, *poor, good[0] * 200, poor[0] * 200]
    docs = spark.createDataFrame([*enumerate(texts), (500, None)], "doc_id long, text string")
    # Labels without a document, without a value and given twice do no harm.
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)] + [(0, 1), (4, None), (None, 1), (900, 0)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, quality_model.fit(docs, labels)).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    unseen = [i for i in (*range(1, 400, 2), 400, 401)]
    assert sum((scores[i] > 0.5) == (i < 200 or i == 400) for i in unseen) >= 0.97 * len(unseen)
