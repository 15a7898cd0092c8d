"""Turns a raw document table into packed training sequences.

The stages run in order. Each takes the session, the documents that the stage before has
left, and the folder of the other tables (such as labels), and its result is written and
read again before the next one starts, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from campaign_warehouse.llm import jaccard_join, mixing, packing, quality_rules, secret_scan
from campaign_warehouse.llm.queries import SHARES, TOKENIZER
from campaign_warehouse.llm.store import keep
from campaign_warehouse.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# The columns that stages read.
READ = ("doc_id", "text", "lang")


def keeps_columns(stage: Stage) -> Stage:
    """Hide the names of all other columns from a stage, so that its own never replace them."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in READ else f"_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)

    return run_stage


@keeps_columns
def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # Written before anything is filtered, or the filter would measure every text again.
    measured = keep(quality_rules.measure(docs), "quality")
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(measured, cutoffs).where("kept").select(*docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


@keeps_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite credentials with asterisks."""
    return secret_scan.mask(docs)


@keeps_columns
def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains to their shares; only documents that are mostly toxic or poor may go."""
    mixed = mixing.mix(docs, read_table(spark, data_dir, "labels"), SHARES, docs.columns)
    return mixing.apply_rates(mixed, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of fixed length, as pieces of documents with their tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", reject_poor),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
