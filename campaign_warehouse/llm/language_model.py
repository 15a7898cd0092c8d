"""Scores texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times that of
the word within its class. Classes go by the ends of words; a softmax over all classes adds
up the weights of hashed features: the word before, the two words before together, and the
word before the last one. Words within a class have add-one shares of its training tokens.

* Word counts cover all training texts. Blocks of texts send each word once, with its
  count, to the bucket of its hash, and get the totals of just their own words back, so no
  task needs the whole vocabulary and a frequent word costs one number a block.
* The class weights are trained by gradient steps in numpy, over all training texts: every
  task goes through its share from the same start, and their weights are averaged in
  proportion to the words seen. Their number is fixed, whatever the corpus.
* Texts are scored in sparse batches: rows of weights are looked up and added.

Defined results: a null or empty text is one end token; without training texts every word
is unknown; repeated rows get equal scores; a null ``doc_id`` goes to a block like any
other; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import hash_words, mix, slices, text_bytes, word_spans
from campaign_warehouse.llm.store import keep, ship_code

CLASSES, BUCKET_BITS = 64, 13
BLOCK_BYTES = 16 << 20
BATCH = 4096
END = np.uint64(0)         # hash and class of the end token
_LOW = np.uint64(CLASSES - 1)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the class in the lowest bits, and the end of every row."""
    starts, ends, before = word_spans(data, offsets)
    words = hash_words(data, starts, ends, lower=True)
    if len(words):
        last = data[ends - 1].astype(np.uint64)
        two = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
        kind = mix((last | np.uint64(32)) * np.uint64(256) + (two | np.uint64(32))) % np.uint64(CLASSES - 1) + np.uint64(1)
        words = (words & ~_LOW) | kind
    return np.insert(words, before[1:], END), before[1:] + np.arange(1, len(offsets))


def _features(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Three feature numbers for every token, from the tokens before it in its row."""
    start = np.repeat(np.append(0, ends[:-1]), np.diff(np.append(0, ends)))
    at = np.arange(len(tokens))
    one = np.where(at - 1 >= start, tokens[at - 1], np.uint64(1))
    two = np.where(at - 2 >= start, tokens[at - 2], np.uint64(2))
    shift = np.uint64(64 - BUCKET_BITS)
    return np.stack([mix(one + np.uint64(11)) >> shift, mix(one * np.uint64(3) + mix(two)) >> shift,
                     mix(two + np.uint64(77)) >> shift], 1).astype(np.int32)


class ClassModel:
    """Class probabilities as a softmax over sums of feature weights."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def log_chances(self, features: np.ndarray) -> np.ndarray:
        total = self.weights[features[:, 0]] + self.weights[features[:, 1]] + self.weights[features[:, 2]]
        total -= total.max(1, keepdims=True)
        return total - np.log(np.exp(total).sum(1, keepdims=True))

    def learn(self, features: np.ndarray, kinds: np.ndarray, squares: np.ndarray, rate: float = 0.15) -> None:
        """One step against the gradient, scaled for each weight by its gradients so far."""
        slope = np.exp(self.log_chances(features))
        slope[np.arange(len(kinds)), kinds] -= 1
        flat = features.T.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        rows = flat[order][first]
        gradient = np.add.reduceat(slope[order % len(kinds)], first)
        squares[rows] += gradient ** 2
        self.weights[rows] -= rate * gradient / np.sqrt(squares[rows] + 1e-6)


def _count(buckets: int):
    """Per block and bucket of hashes: the block's words and how often training texts have them."""
    def run(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        data, offsets = text_bytes(docs.column("text"))
        train = docs.column("train").to_numpy()
        found, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in slices(offsets):
            tokens, ends = _tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            words, number = np.unique(tokens, return_inverse=True)
            found.append(words)
            times.append(np.bincount(number, np.repeat(train[a:b], np.diff(np.append(0, ends))), len(words)).astype(np.int64))
        words, number = np.unique(np.concatenate(found), return_inverse=True)
        times = np.bincount(number, np.concatenate(times), len(words)).astype(np.int64)
        bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
        parts = [(i, bucket == i) for i in np.unique(bucket).tolist()]
        return pa.table({"block": pa.array([key[0].as_py()] * len(parts), pa.int32()), "bucket": pa.array([i for i, _ in parts], pa.int32()),
                         "words": pa.array([words[p].tobytes() for _, p in parts], pa.binary()),
                         "times": pa.array([times[p].tobytes() for _, p in parts], pa.binary())})

    return run


def _total(parts: pa.Table) -> pa.Table:
    """Adds up a bucket's words over all blocks; each block gets the totals of its own back."""
    sent = [np.frombuffer(x.as_py(), np.uint64) for x in parts.column("words")]
    times = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in parts.column("times")])
    words, number = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(number, times, len(words)).astype(np.int64)
    kinds = (words & _LOW).astype(np.int64)
    sums = np.stack([np.bincount(kinds, total, CLASSES), np.bincount(kinds, total > 0, CLASSES)]).astype(np.int64)
    back = np.split(total[number], np.cumsum([len(x) for x in sent])[:-1])
    n = len(sent)
    return pa.table({"block": parts.column("block"), "words": parts.column("words"), "times": pa.array([x.tobytes() for x in back], pa.binary()),
                     # A bucket's class sums stand in its first row only.
                     "classes": pa.array([sums.tobytes()] + [None] * (n - 1), pa.binary())})


def _train(start: np.ndarray, pieces: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, squares, seen = ClassModel(start.copy()), np.zeros_like(start), 0
        for docs in batches:
            data, offsets = text_bytes(docs.column("text"))
            for a, b in slices(offsets, 1 << 20):
                tokens, ends = _tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                features, kinds = _features(tokens, ends), (tokens & _LOW).astype(np.int64)
                for i in range(0, len(tokens), BATCH):
                    model.learn(features[i:i + BATCH], kinds[i:i + BATCH], squares)
                seen += len(tokens)
        if seen:
            parts = np.split(model.weights, pieces)
            yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array([seen] * pieces, pa.int64()),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["piece", "seen", "weights"])

    return run


def _average(parts: pa.Table) -> pa.Table:
    seen, total = parts.column("seen").to_numpy().astype(np.float64), 0
    for share, weights in zip(seen / seen.sum(), parts.column("weights")):
        total = total + share * np.frombuffer(weights.as_py(), np.float32)
    return pa.table({"piece": parts.column("piece")[:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _score(weights: np.ndarray, classes: np.ndarray):
    schema = pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    n, distinct = int(classes[0].sum()), int(classes[1].sum())
    room = np.log10(classes.sum(0) + 1.0)       # tokens, words and one unknown word of each class

    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(docs):
            return schema.empty_table()
        words = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in counts.column("words")])
        order = np.argsort(words)
        words, times = words[order], np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in counts.column("times")])[order]
        model, out = ClassModel(weights), []
        data, offsets = text_bytes(docs.column("text"))
        for a, b in slices(offsets, 1 << 20):
            tokens, ends = _tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            c, kinds = times[np.searchsorted(words, tokens)], (tokens & _LOW).astype(np.int64)
            features, chance = _features(tokens, ends), np.empty(len(tokens))
            for i in range(0, len(tokens), BATCH):
                own = kinds[i:i + BATCH]
                chance[i:i + BATCH] = model.log_chances(features[i:i + BATCH])[np.arange(len(own)), own]
            first = np.append(0, ends[:-1])
            share = np.log10(c + 1.0)
            out.append([np.diff(np.append(0, ends)), np.add.reduceat((c > 0).astype(np.int64), first),
                        np.add.reduceat(share - np.log10(n + 1.0 * (distinct + 1)), first),
                        np.add.reduceat(chance / np.log(10) + share - room[kinds], first)])
        size, known, base, score = map(np.concatenate, zip(*out))
        return pa.table([docs.column("doc_id"), docs.column("train"), size, known, np.full(len(size), n), base, score], schema=schema)

    return run


def score(docs: DataFrame, train: Column) -> DataFrame:
    """Train on the rows where ``train`` holds and score all of them.

    Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word shares) and ``score``, both as log10.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    sent = placed.groupBy("block").applyInArrow(_count(blocks), "block int, bucket int, words binary, times binary")
    counts = keep(sent.groupBy("bucket").applyInArrow(_total, "block int, words binary, times binary, classes binary"), "words")
    classes = np.zeros((2, CLASSES), np.int64)
    for row in counts.where("classes is not null").select("classes").toLocalIterator():   # one small row a bucket
        classes += np.frombuffer(row["classes"], np.int64).reshape(2, CLASSES)

    start = np.tile(np.log((classes[0] + 1) / (classes[0].sum() + CLASSES)) / 3, (1 << BUCKET_BITS, 1)).astype(np.float32)
    learned = docs.where("train").select("text").mapInArrow(_train(start, 16), "piece int, seen long, weights binary") \
        .groupBy("piece").applyInArrow(_average, "piece int, weights binary").collect()   # 2 MB in all
    weights = start
    if learned:
        weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(learned)]).reshape(start.shape)
    return placed.groupBy("block").cogroup(counts.select("block", "words", "times").groupBy("block")).applyInArrow(
        _score(weights, classes), "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
