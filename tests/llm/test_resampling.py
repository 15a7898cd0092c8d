"""Resampling towards a target against a plain version. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}
BUCKETS = 500


def _texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéX0") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words[:150] if i % 3 else words[100:], k=rng.randint(1, 80))) for i in range(900)]
    return texts + [None, "", "?!", "long" * 40 + " Ünd", texts[0], "one-two_three\x00four"], texts[1:60:3]


def _features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def _plain(docs, target, longest, percent):
    found = [_features(t, longest) for _, t in docs]
    source, wanted = Counter(b for _, f in found for b in f), Counter(b for t in target for b in _features(t, longest)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + BUCKETS) / ((source[b] + 1) * (wanted.total() + BUCKETS))))
            for b in range(BUCKETS)]
    rows = []
    for (doc_id, _), (n_words, buckets) in zip(docs, found):
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[:len(fit) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 10), (1, 100), (1, 0)])
def test_scores_and_ranks_equal_a_plain_version(spark, longest, percent):
    from campaign_warehouse.llm.resampling import resample

    texts, target = _texts()
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(3)
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=BUCKETS)
    assert sorted(map(tuple, got.collect())) == _plain(docs, target, longest, percent)


def test_the_cutoff_is_exact_whatever_the_sketch_says(spark):
    from campaign_warehouse.llm.resampling import find_cutoff

    rng = random.Random(4)
    scores = [int(rng.gauss(0, 40)) for _ in range(3000)] + [7] * 500
    table = spark.createDataFrame([(s,) for s in scores], "score long")
    for wanted in (1, 2, 350, 1700, 3499, 3500):
        for accuracy in (2, 1000, 100_000):
            assert find_cutoff(table, wanted, len(scores), accuracy) == sorted(scores, reverse=True)[wanted - 1]


def test_repeated_rows_and_empty_tables(spark):
    from campaign_warehouse.llm.resampling import resample

    target = spark.createDataFrame([("word " * 30,)], "text string")
    same = spark.createDataFrame([(None, "word " * 25)] * 10 + [(3, "word " * 25)] * 10, "doc_id long, text string")
    ranks = [r["rank"] for r in resample(same, target, 50).collect() if r["rank"]]
    assert sorted(ranks) == list(range(1, 11))
    assert resample(same.limit(0), target, 50).count() == 0
