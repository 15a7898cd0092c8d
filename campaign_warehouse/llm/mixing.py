"""Weighs documents so that the tokens of each domain come to given shares of the whole.

A document may belong to several domains in part. A classifier learned from labelled
documents gives each one its domain posteriors: naive Bayes over the words that tell the
domains apart best, and over a few marks of the text's form. Each document then gets a rate,
how often it is to be used. Rates start at 1 and are fitted by projected gradient steps on
the squared differences between the expected domain totals and their targets: each step is
one distributed sum per domain, moves every rate by its document's posteriors, and sets
negative rates to 0.

Everything is built from DataFrame functions. The classifier is fitted on at most
``sample_rows`` labelled documents, chosen by hash; totals and rates cover all documents.
The steps made so far are a few numbers per domain, from which each row computes its own
rate again, so neither source sizes nor the number of steps matter to any task.

Defined results: a null or empty text has no tokens, the domains' prior shares as
posteriors, and a rate like any other; repeated rows are weighed one by one; without any
labelled documents every document is wholly of the first domain; no text belongs to a domain
without labelled documents; a domain that no text
belongs to can't be raised, so its target stays unmet; an empty table gives an empty
result. Other columns are passed on, and the columns added replace ones of the same name.
"""

from __future__ import annotations

import logging
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_warehouse.llm.native import count_chars
from campaign_warehouse.llm.store import keep

logger = logging.getLogger(__name__)

DOMAINS = {  # what the labels say about the documents of each domain
    "good": "quality = 1 and toxic = 0",
    "poor": "quality = 0 and toxic = 0",
    "toxic": "toxic = 1",
}
SAMPLE_ROWS = 20_000
WORDS_PER_DOMAIN = 100


def describe(docs: DataFrame) -> DataFrame:
    """Add ``_features``, the different words of ``text`` in lower case with marks for texts
    of odd form, and ``n_tokens``, how many words the text has. Punctuation separates words.

    Each step's columns are used more than once by the next, so Spark works them out once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D.,;:!?]+"), ""))
    counted = split.withColumn("_distinct", F.array_distinct("_words")).withColumn("n_tokens", F.size("_words").cast("bigint"))
    size = F.greatest(F.col("n_tokens"), F.lit(1))
    marks = {"<capitals>": count_chars(text, r"\p{Lu}") > 0.4 * F.greatest(F.length(text), F.lit(1)),
             "<symbols>": count_chars(text, r"[#*$%&|<>]") > 0.2 * size,
             "<repeats>": F.size("_distinct") < 0.35 * size}
    return counted.withColumn("_features", F.concat("_distinct", F.array(*[
        F.when(holds, F.lit(mark)).otherwise("") for mark, holds in marks.items()]))).drop("_words", "_distinct")


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Column | None:
    """Each domain's log score as an array, from the column ``_features``; None without labels."""
    domain = F.coalesce(*[F.when(F.expr(rule), F.lit(i)) for i, rule in enumerate(DOMAINS.values())])
    sample = labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
    # The sample's size is bounded by the parameter, so it goes to every task.
    known = keep(describe(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("domain", "_features"), "labelled")
    total = {r["domain"]: r["n"] for r in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not total:
        return None
    everything = sum(total.values())
    sizes = F.create_map(*[F.lit(x) for item in total.items() for x in item])
    seen = known.select("domain", F.explode("_features").alias("word")).where("word != ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("_all"), *[F.sum((F.col("domain") == i).cast("int")).alias(f"n{i}") for i in range(len(DOMAINS))])
    each = seen.where("_all >= 5").withColumn("domain", F.explode(F.array(*[F.lit(i) for i in total])))
    inside = F.get(F.array(*[F.col(f"n{i}") for i in range(len(DOMAINS))]), F.col("domain"))
    n = sizes[F.col("domain")]
    share, rest = inside / n, (F.col("_all") - inside) / F.greatest(everything - n, F.lit(1))
    spread = F.sqrt((F.col("_all") / everything) * (1 - F.col("_all") / (everything + 1.0)) * (1 / n + 1 / F.greatest(everything - n, F.lit(1))))
    best = Window.partitionBy("domain").orderBy(F.desc(F.abs(share - rest) / spread), "word")
    chosen = each.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= WORDS_PER_DOMAIN)
    table = {r["word"]: [r[f"n{i}"] for i in range(len(DOMAINS))] for r in chosen.collect()}  # some hundred words
    return _log_scores(table, [total.get(i, 0) for i in range(len(DOMAINS))])


def _log_scores(table: dict[str, list[int]], total: list[int]) -> Column:
    """Naive Bayes over the presence of some words, given in how many documents each stood."""
    chance = {w: [(c + 0.5) / (n + 1) for c, n in zip(counts, total)] for w, counts in table.items()}
    # Nothing is known of a domain without labelled documents, so no text belongs to it.
    start = F.array(*[F.lit(log(n / sum(total)) + sum(log(1 - p[i]) for p in chance.values()) if n else -1e9)
                      for i, n in enumerate(total)])
    if not table:
        return start
    vocabulary = F.array(*map(F.lit, chance))
    weights = F.array(*[F.array(*[F.lit(log(x) - log(1 - x)) for x in p]) for p in chance.values()])
    found = F.transform(F.array_intersect("_features", vocabulary),
                        lambda w: F.get(weights, (F.array_position(vocabulary, w) - 1).cast("int")))
    return F.aggregate(found, start, lambda sums, x: F.zip_with(sums, x, lambda a, b: a + b))


def fit_rates(weighed: DataFrame, targets: dict[str, float], steps: int = 40, close: float = 0.002) -> Column:
    """The rate of each row of ``weighed`` (``n_tokens``, ``posteriors``), as an expression.

    ``targets`` are the domains' shares. The whole is the number of tokens for which these
    shares come closest to what the documents hold, by least squares, so most rates stay near 1
    and results change smoothly with the targets. Targets still unmet after ``steps`` steps, or
    out of reach, are logged as a warning. A step is scaled by how much the
    totals of the domains move together when the rates above 0 move, which one sum per pair
    of domains tells, so a few steps do.
    """
    p = [F.get("posteriors", F.lit(i)) for i in range(len(DOMAINS))]

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        rated = weighed.select("n_tokens", "posteriors", rate.alias("_rate"))
        movable = F.when(F.col("_rate") > 0, F.col("n_tokens")).otherwise(0)
        row = rated.agg(*[F.sum(F.col("n_tokens") * F.col("_rate") * x) for x in p],
                        *[F.sum(movable * x * y) for x in p for y in p]).first()
        values = np.array([float(x or 0) for x in row])
        return values[:len(p)], values[len(p):].reshape(len(p), len(p))

    rate, slopes = F.lit(1.0), []
    now, together = sums(rate)
    have = np.maximum(now, 1e-9)
    share = np.array([targets.get(d, 0.0) for d in DOMAINS]) / max(sum(targets.values()), 1e-12)
    whole = float(share @ now) / max(float(share @ share), 1e-12)
    for _ in range(steps):
        # A domain without any text can't be moved.
        off = np.where(now > 0, now - share * whole, 0.0)
        if max(abs(off) / have) < close:
            break
        slopes.append(F.array(*map(F.lit, np.linalg.solve(together + np.diag(0.01 * have), off).tolist())))
        rate = F.aggregate(F.array(*slopes), F.lit(1.0), lambda r, g: F.greatest(
            F.lit(0.0), r - sum((x * F.get(g, F.lit(i)) for i, x in enumerate(p)), F.lit(0.0))))
        now, together = sums(rate)
    for domain, total, wanted, size in zip(DOMAINS, now, share * whole, have):
        if abs(total - wanted) >= close * max(size, 1.0):
            logger.warning("Domain %s has %.0f expected tokens, wanted %.0f", domain, total, wanted)
    return rate


def weigh(docs: DataFrame, scores: Column | None) -> DataFrame:
    """Add ``n_tokens`` (words) and ``posteriors`` to the documents."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "posteriors")]
    if scores is None:
        scores = F.array(*[F.lit(0.0 if i == 0 else -1e9) for i in range(len(DOMAINS))])
    scored = describe(docs.select(*kept)).select(*kept, "n_tokens", scores.alias("_scores"))
    odds = scored.withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    return odds.withColumn("_sum", total).select(*kept, "n_tokens", F.transform("_odds", lambda x: x / F.col("_sum")).alias("posteriors"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], columns: list[str],
        sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The given columns of the documents with ``n_tokens``, ``posteriors`` (in the order of
    ``DOMAINS``) and ``rate``. Texts are scored once; the fit reads the written scores."""
    columns = [c for c in columns if c not in ("n_tokens", "posteriors", "rate")]
    weighed = keep(weigh(docs, fit_classifier(docs, labels, sample_rows))
                   .select(*[F.col(f"`{c}`") for c in columns], "n_tokens", "posteriors"), "posteriors")
    return weighed.withColumn("rate", fit_rates(weighed, targets))


def apply_rates(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Each document as often as its rate says: 0 drops it, 2 gives it twice.

    Of documents with a rate between two whole numbers, a part in proportion is rounded up,
    chosen by ID, so that domains keep their shares. Documents that are more likely good than
    not stay in any case.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    least = (F.get("posteriors", F.lit(list(DOMAINS).index("good"))) > 0.5).cast("int")
    counted = mixed.withColumn("_times", F.greatest(F.floor(F.col("rate") + chance).cast("int"), least)).where("_times >= 1")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))) \
        .select(*[F.col(f"`{c}`") for c in columns])
