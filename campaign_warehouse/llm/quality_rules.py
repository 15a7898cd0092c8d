"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each document gets a few measures that grow as text gets worse (repetition, symbols,
capitals, exclamation marks). A document is rejected when one measure exceeds the cutoff
of its stratum, by default its language. Cutoffs come from labelled documents: for every
stratum and rule, a cutoff is eligible only if an exact binomial test shows that it
rejects at most the allowed share of good documents. The error probability is split over
all strata and rules, so the guarantee holds for all of them together. Of the eligible
cutoffs the loosest one is taken that still rejects nearly as many poor documents as the
strictest one. A stratum with too few labelled documents for a proof has no cutoff, and
its documents are only held to the fixed base rules.

Everything is built from DataFrame functions. Labelled documents are counted per stratum,
rule and rounded value before anything is ranked, so no stratum meets in one task.

Defined results: a null or blank text has no words and fails the base rules; a null
stratum value is a stratum of its own; repeated rows are judged one by one; labels for
unknown documents, null labels and labels beside a null ``doc_id`` count for nothing; an
empty table gives an empty result. Input columns other than the document's own text, ID
and stratum are ignored by the measures and passed on unchanged; the columns added here
replace input columns of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.native import count_chars, words

WINDOW = 8            # words per repeated window
STRETCH = 50          # words per stretch in which different words are counted
MIN_WORDS = 20        # shorter documents fail
MAX_REPEAT_PCT = 30   # documents with a larger share of repeated words fail
STEPS = 200           # cutoffs tried per unit of a measure

# Measures that the cutoffs apply to; all are shares that rise as the text gets worse. None
# may rise with length: words come back in any long text, so they are compared by stretches.
RULES = {
    "repeat_share": "n_repeat_words / n_words",
    "same_word_share": "1 - n_stretch_words / n_words",
    "symbol_share": "least(n_symbols / n_words, 2)",
    "shout_share": "least(n_exclamations / n_words, 2)",
    "capital_share": "n_capitals / word_chars",
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, line, symbol and repetition counts and ``base_failed``."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "n_stretch_words", "n_exclamations", "n_capitals"]
    kept = [c for c in docs.columns if c not in added]
    split = docs.select(*[F.col(f"`{c}`") for c in kept],
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"),
                        words(F.col(f"`{text}`")).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *[F.col(f"`{c}`") for c in kept], "_words",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        count_chars(F.col("_text"), r"[#*$%&|<>]").alias("n_symbols"),
        count_chars(F.col("_text"), "!").alias("n_exclamations"),
        count_chars(F.col("_text"), r"\p{Lu}").alias("n_capitals"),
        lines.alias("_lines"),
        F.aggregate(F.sequence(F.lit(1), F.greatest(F.size("_words"), F.lit(1)), F.lit(STRETCH)), F.lit(0),
                    lambda total, i: total + F.size(F.array_distinct(F.slice("_words", i, STRETCH)))).cast("bigint").alias("n_stretch_words"),
        F.when(F.size("_words") >= WINDOW,
               F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words") - WINDOW + 1, F.lit(1))),
                           lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).alias("_hashes"),
    )
    # Only texts with a repeated window pay for finding which windows those are.
    ranked = counted.withColumn("_ranked", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = ranked.withColumn("_starts", F.when(F.col("_ranked").isNotNull(), F.array_sort(F.transform(
        F.filter("_ranked", lambda x, j: (F.get("_ranked", j - 1)["h"].eqNullSafe(x["h"]))
                 | (F.get("_ranked", j + 1)["h"].eqNullSafe(x["h"]))),
        lambda x: x["i"]))))
    repeated = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(WINDOW), F.get("_starts", j + 1) - s)),
        F.lit(0), lambda total, step: total + step)
    result = starts.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")) \
        .withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("bigint"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    return result.withColumn("base_failed", failed).select(*[F.col(f"`{c}`") for c in kept], *added)


def log_factorial(x: Column) -> Column:
    """ln(x!) to double precision: Stirling's series at x + 8, stepped back down."""
    y = x + 8.0
    series = (y + 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) \
        + 1 / (1260 * y * y * y * y * y)
    for step in range(1, 9):
        series = series - F.log(x + float(step))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k <= n p, summed from the term at k downwards.

    Terms shrink towards 0 there, and those further than 12 standard deviations down are
    below double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log(1 - p))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 50).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        j = k - i + 1
        term = acc["term"] * j / (n - j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    steps = F.when(terms >= 1, F.sequence(F.lit(1), F.greatest(terms, F.lit(1)))).otherwise(
        F.array().cast("array<int>"))
    return top * F.aggregate(steps, start, add, lambda acc: acc["sum"])


def _rule_values() -> Column:
    """Each rule's value, rounded up to a step, as an array of (rule, step) pairs."""
    return F.array(*[F.struct(F.lit(rule).alias("rule"),
                              F.ceil(F.round(F.expr(share) * STEPS, 6)).cast("int").alias("step"))
                     for rule, share in RULES.items()])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02,
                error: float = 0.05, poor_share: float = 0.95) -> DataFrame:
    """One row per stratum and rule that has a proven cutoff: ``stratum``, ``rule``, ``cutoff``.

    At most ``false_rejection`` of a stratum's good documents are rejected by all rules
    together, with probability ``1 - error`` over all strata at once.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("_good"))
    labelled = measured.where(~F.col("base_failed")).join(marks.where(F.col("_good").isNotNull()), "doc_id")
    values = labelled.select(F.col(f"`{stratum}`").alias("stratum"), F.col("_good"), F.explode(_rule_values()).alias("_v"))
    steps = values.groupBy("stratum", "_v.rule", "_v.step").agg(
        F.sum(F.when(F.col("_good") == 1, 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("_good") == 0, 1).otherwise(0)).alias("poor"))
    # From here on there are at most 2 * STEPS + 1 rows for a stratum and rule.
    from pyspark.sql import Window

    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    risk = false_rejection / len(RULES)
    tests = steps.select("stratum").distinct().agg((F.count(F.lit(1)) * len(RULES)).alias("_tests"))
    tried = steps.select(
        "stratum", "rule", "step", F.sum("good").over(group).alias("n"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("wrong"),
        F.coalesce(F.sum("poor").over(above), F.lit(0)).alias("caught"))
    proven = tried.join(F.broadcast(tests)).where(F.col("wrong") <= F.col("n") * risk) \
        .where(binomial_tail(F.col("wrong"), F.col("n"), risk) <= error / F.col("_tests"))
    best = proven.withColumn("_most", F.max("caught").over(group))
    return best.where((F.col("caught") > 0) & (F.col("caught") >= poor_share * F.col("_most"))) \
        .groupBy("stratum", "rule").agg((F.max("step") / F.lit(STEPS)).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false for documents that fail a base rule or exceed a cutoff.

    The cutoffs of a stratum become one row; their number is that of the strata.
    """
    wide = cutoffs.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_{rule}") for rule in RULES])
    named = wide.withColumnRenamed("stratum", "_stratum")
    joined = measured.join(named, F.col(f"`{stratum}`").eqNullSafe(F.col("_stratum")), "left")
    over = F.lit(False)
    for rule, share in RULES.items():
        # Compare rounded steps, as the cutoffs were fitted on them.
        step = F.ceil(F.round(F.expr(share) * STEPS, 6)) / F.lit(STEPS)
        over = over | F.coalesce(step > F.col(f"_{rule}"), F.lit(False))
    verdict = F.when(F.col("base_failed"), F.lit(False)).otherwise(~over)
    return joined.withColumn("kept", verdict).drop("_stratum", *[f"_{rule}" for rule in RULES])
