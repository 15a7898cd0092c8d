"""Draws the documents that look most like a target corpus, with a random share of others.

Every run of consecutive words is a feature, dealt into a fixed number of buckets. A bucket's
gain says how much more common it is in the target than in the documents; a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws documents without replacement, with chances that follow their weights.

1. Each task counts the buckets of its texts in one array; the arrays are added up. The gains
   are an array of fixed size, which every task gets to score its texts.
2. A quantile sketch of the scores gives a bracket around the cutoff. Exact counts of the
   documents above and from the bracket on tell whether the cutoff lies inside; if not, the
   bracket is widened. Only its scores are then put in order to find the cutoff.
3. The drawn documents are numbered score by score, so no task sorts them all.

Defined results: a null or empty text has no features and weight 0; repeated rows count and are
drawn one by one; a null ID counts as an empty one in the noise and comes last in ties; without
documents or without enough words nothing is drawn; an empty target makes all gains favour rare
buckets; other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import slices, text_bytes
from campaign_warehouse.llm.store import keep, ship_code

BUCKETS = 10_000
LONG_FEATURE = 64
# A sketch with this accuracy errs by at most one part in so many of all documents.
SKETCH_ACCURACY = 1000

# Bytes of words: digits, letters and everything beyond ASCII. A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _checksum_steps() -> np.ndarray:
    """What each byte value adds in a CRC-32 of the common kind, by its polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _checksum_steps()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many stretches of bytes, all taken one byte further at a time."""
    sizes, out = ends - starts, np.zeros(len(starts), np.uint32)
    order = np.argsort(-sizes, kind="stable")
    n_long = int(np.searchsorted(-sizes[order], -LONG_FEATURE, "left"))
    for i in order[:n_long].tolist():
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    short = order[n_long:]
    at, left = starts[short], sizes[short]
    state = np.full(len(short), 0xFFFFFFFF, np.uint32)
    for step in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -step, "left"))        # those longer than this step
        state[:n] = _STEPS[(state[:n] ^ data[at[:n] + step]) & 0xFF] ^ state[:n] >> 8
    out[short] = ~state
    return out


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the row it belongs to, and each row's number of words."""
    lower = _LOWER[data]
    inside = _IN_WORD[lower]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    # The words again, with one space after each, so that a run of words is one stretch.
    sizes, number = ends - starts, np.arange(len(starts))
    to = np.cumsum(sizes) - sizes + number
    spaced = np.full(int(sizes.sum()) + len(starts), 32, np.uint8)
    spaced[np.arange(int(sizes.sum())) + np.repeat(number, sizes)] = lower[inside]
    row = np.searchsorted(offsets, starts, "right") - 1
    n_words = np.bincount(row, minlength=len(offsets) - 1)
    found, rows = [], []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(row[:len(row) - n + 1] == row[n - 1:]) if len(row) >= n else np.zeros(0, np.int64)
        found.append(checksums(spaced, to[whole], to[whole + n - 1] + sizes[whole + n - 1]) % np.uint32(buckets))
        rows.append(row[whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows), n_words


def _count_batches(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in batches:
            data, offsets = text_bytes(texts.column("text"))
            for a, b in slices(offsets):
                found, _, _ = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], longest, buckets)
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    return run


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. One row per bucket reaches the driver."""
    ship_code(texts.sparkSession)
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _count_batches(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in counted.collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source."""
    s_all, t_all, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh_batches(gain: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            data, offsets = text_bytes(docs.column("text"))
            words, sizes, weights = ([np.zeros(0, np.int64)] for _ in range(3))
            for a, b in slices(offsets):
                found, rows, n_words = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], longest, len(gain))
                size = np.bincount(rows, minlength=b - a)
                total = np.zeros(b - a, np.int64)
                np.add.at(total, rows, gain[found])
                words.append(n_words)
                sizes.append(size)
                weights.append(total // np.maximum(size, 1))
            yield pa.record_batch([docs.column("doc_id"), *(pa.array(np.concatenate(c).astype(np.int64)) for c in (words, sizes, weights))],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return run


def score(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise) of
    every document. ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``."""
    gain = gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = texts.mapInArrow(_weigh_batches(gain, longest), "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def find_cutoff(scores: DataFrame, wanted: int, total: int, accuracy: int = SKETCH_ACCURACY) -> int:
    """The score of the document in place ``wanted``, from the highest down."""
    place, margin = 1 - wanted / total, 2 / accuracy
    while True:
        ends = [max(place - margin, 0.0), min(place + margin, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            break
        if ends == [0.0, 1.0]:      # the sketch may miss the very ends
            low, high, above = *scores.agg(F.min("score"), F.max("score")).first(), 0
            break
        margin *= 4
    # One row per whole-number score inside the bracket.
    counts = scores.where(F.col("score").between(low, high)).groupBy("score").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("upto", upto + above).where(F.col("upto") >= wanted).agg(F.max("score")).first()[0]


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words.

    Returns the columns of ``score`` for every document with ``rank``, which numbers the drawn
    ones from the highest score down, ties to the smaller ``doc_id``, and is null for others.
    """
    scored = keep(score(docs, target, longest, buckets, seed), "resampling")
    fit = F.col("n_words") >= min_words
    total = scored.where(fit).count()
    wanted = total * percent // 100
    none = F.lit(None).cast("long")
    if not wanted:
        return scored.withColumn("rank", none)
    reached = fit & (F.col("score") >= find_cutoff(scored.where(fit), wanted, total))
    top = scored.where(reached)
    # Scores are whole numbers of a small range, so this table stays small at any size.
    before = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    places = top.groupBy("score").agg(F.count("*").alias("n")).select("score", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("_before") + inside
    drawn = top.join(places, "score").select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return drawn.unionByName(scored.where(~reached).withColumn("rank", none))
