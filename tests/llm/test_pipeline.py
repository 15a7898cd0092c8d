"""The whole way from documents to packed sequences, on small tables with odd rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, spans string, rate double, kept int"
HASH = "0123456789abcdef" * 2       # a made-up credential


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


def _write(spark, folder, rows):
    table = [(i, text, lang, source, len(text or ""), "own", 0.5, 7) for i, text, lang, source in rows]
    spark.createDataFrame(table, FIELDS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in rows if i is not None and i < 40]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rows = [(i, _prose(i, 120), "en" if i % 2 else None, "web" if i % 3 else None) for i in range(60)]
    rows += [(100, rows[0][1] + " More.", "en", "web"), (101, rows[1][1], "en", "web"), rows[2]]     # near copy, copy, repeated row
    rows += [(102, f"{_prose(102, 80)} key {HASH} {_prose(103, 80)}", "en", "web"), (103, _prose(104, 20_000), "en", "web"),
             (104, None, None, None), (105, "", "en", "web"), (106, "spam " * 200, "en", "web"), (None, _prose(107, 90), "en", "web")]
    _write(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)), "stage")
        if name != "packing":
            assert docs.columns == columns
            left[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = {*range(60), 102, 103}
    assert clean <= set(left["quality rules"]) and not {105, 106} & set(left["quality rules"])
    assert clean <= set(left["near copies"]) and not {100, 101} & set(left["near copies"])
    masked = left["secrets"][102]["text"]
    assert masked == left["near copies"][102]["text"].replace(HASH, "*" * 32) and HASH not in masked
    assert (left["secrets"][102]["spans"], left["secrets"][102]["kept"]) == ("own", 7)
    assert clean <= set(left["mixing"])
    pieces = docs.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert clean <= {r["doc_id"] for r in pieces}
    assert all(r["sum(length)"] % r["max(doc_tokens)"] == 0 for r in pieces)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
