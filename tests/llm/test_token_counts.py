"""Token counts against the tokenizer library. All texts are made up for the tests."""

import os
import random

import pytest

PARTS = [*"abst're've'll dm'' \n\t  .!?é漢　\xa0​ 12٣½Ⅷaaa=-_🙂", "\U00010d4a", "<|endoftext|>", "'s", "'re", "'S", "  ",
         " '", "\r\n", "ing", "the", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 0x7F), rng.randint(0, 0x3000), rng.randint(0xE000, 0x1FFFF)]))
                      for _ in range(20)) for _ in range(500)]
    # Added tokens split across rows are ordinary text; long runs reach over many chunks.
    return texts + [None, "", " ", "a <|endof", "text|> b", "a" * 70_000, "ab" * 20_000 + " " * 5000 + "x", "it's " * 3000]


def test_counts_equal_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    from campaign_warehouse.llm.token_counts import count_tokens

    texts, library = _texts(), Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs.repartition(3), tokenizer).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(texts)}
    assert {i: (got.get(i), w) for i, w in want.items() if got.get(i) != w} == {}
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_chunks_of_any_length_split_alike():
    import numpy as np

    from campaign_warehouse.llm.token_counts import KINDS, find_starts

    symbols = np.random.default_rng(2).integers(0, KINDS, 5000).astype(np.uint8)
    symbols[::70] += KINDS
    whole = find_starts(symbols, 5000)
    for chunk in (1, 3, 64, 4999, 9000):
        assert (find_starts(symbols, chunk) == whole).all()


def test_compiled_states_start_anew_when_full(tokenizer, monkeypatch):
    from campaign_warehouse.llm import token_counts

    with open(tokenizer, encoding="utf-8") as file:
        transducer = token_counts.TokenCounter(file.read()).transducer
    words = [w.encode() for t in _texts()[:300] for w in t.split()]
    plain = [transducer.count(w) for w in words]
    monkeypatch.setattr(token_counts, "MAX_STATES", 20)
    assert [transducer.count(w) for w in words] == plain
