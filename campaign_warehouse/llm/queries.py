"""Each operator applied to its whole table, with the settings used in production.

Every function takes the session and a folder of Parquet tables and returns one row per
document (or query, or piece) with counts and digests that describe the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.llm import jaccard_join, language_model, mixing, neighbours, packing, page_text, quality_model, quality_rules, repeats, resampling, secret_scan, token_counts
from campaign_warehouse.llm.store import keep
from campaign_warehouse.sources.tables import read_table

# The vocabulary that documents are packed with.
TOKENIZER = "word_bpe_49k.json"
# The vocabulary that tokens are counted with, and the most that a model takes at once.
COUNTED_TOKENIZER, TOKEN_LIMIT = "byte_bpe_50k.json", 512
# What part of all tokens each domain makes up after mixing.
SHARES = {"good": 0.94, "poor": 0.05, "toxic": 0.01}


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based verdict on every document, with the counts it rests on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = keep(quality_rules.measure(docs).drop("text"), "quality")
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, i)) for i in range(len(secret_scan.BASE_KINDS))]
    return found.select("doc_id", *[n.cast("bigint").alias(f"n_{kind}") for n, kind in zip(counts, secret_scan.BASE_KINDS)],
                        F.sha2(secret_scan.describe(F.col("base_spans")), 256).alias("base_sha256"),
                        secret_scan.describe(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by 4-word shingle sets with a similarity of 0.85 or more."""
    return jaccard_join.join_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that good text makes up 94 % of all tokens, poor
    text 5 % and toxic text 1 %."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                       read_table(spark, data_dir, "labels"), SHARES, ["doc_id"])
    shares = [F.get("posteriors", F.lit(i)).alias(f"p_{domain}") for i, domain in enumerate(mixing.DOMAINS)]
    return mixed.select("doc_id", "n_tokens", *shares, "rate")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def render_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.render(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model that has never seen a fifth of them."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fit(docs, labels.where(~held_out))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is as language, by a model that has never seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stood earlier in the corpus, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), digest=True)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it is too long for a model."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark, in order."""
    drawn = resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
