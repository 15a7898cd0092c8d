"""Joins documents whose word n-gram sets are nearly equal, by exact Jaccard similarity.

1. Documents with equal sets collapse into one; only their smallest ID goes on.
2. Sets that may be similar meet in families. Each set has many keys, every one made of
   several of its minimum hashes, and sets that share a key belong to one family. There are
   so many keys that a pair at the threshold is missed with a probability below 1e-9.
   Families are built from edges to the smallest member of each key, never from all pairs.
3. Inside a family the join is exact, over an inverted index whose lists are ordered by set
   size. Blocks of a list that hold sets too small or too large are skipped by position.
   The answers of one set are worked out in full; those of a set much like it follow from
   them by visiting only the lists of n-grams in which the two differ.
4. Links between documents become components.

A family too large for one task is cut into blocks of bounded size, and every two blocks
are joined in a task of their own, so no link is lost.

Defined results: null, empty and blank texts have no n-grams and link with nothing, not
even each other; a text with fewer words than an n-gram has its whole word sequence as its
only one; repeated rows, and rows that share an ID, count as one document; a null ``doc_id``
links with nothing; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import hash_words, mix, slices, text_bytes, word_spans
from campaign_warehouse.llm.components import components
from campaign_warehouse.llm.store import keep, ship_code

KEY_HASHES = 5
MISSED = 1e-9
BLOCK_BYTES = 24 << 20


def _grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each row, rows on end, and where each row's begin."""
    starts, ends, before = word_spans(data, offsets)
    words = hash_words(data, starts, ends, lower=True)
    weights = mix(np.arange(1, n + 1, dtype=np.uint64))  | np.uint64(1)
    count = np.diff(before)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)])
    at = np.arange(first[-1]) + np.repeat(before[:-1] - first[:-1], size)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    stop = np.repeat(before[1:], size)
    for j in range(n):
        total += np.where(at + j < stop, padded[at + j] * weights[j], np.uint64(j))
    return mix(total), first


def _sets(docs: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a batch: the first row, n-gram hashes, and where each row's begin."""
    data, offsets = text_bytes(docs.column("text"))
    for a, b in slices(offsets):
        yield a, *_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], n)


def _describe(n: int, keys: int):
    """One row per document: its set's size and digest, and the keys of its families."""
    seeds = np.random.default_rng(5).integers(1, 2**31, (keys, KEY_HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            for at, grams, first in _sets(docs, n):
                rows, full = len(first) - 1, np.flatnonzero(np.diff(first))
                sizes, digests = np.zeros(rows, np.int64), [None] * rows
                for i in full.tolist():
                    own = np.unique(grams[first[i]:first[i + 1]])
                    sizes[i], digests[i] = len(own), blake2b(own.tobytes(), digest_size=16).digest()
                found = np.zeros((rows, keys), np.uint64)
                if len(full):
                    short, begin = (grams >> np.uint64(32)).astype(np.uint32), first[:-1][full]
                    for k in range(keys):
                        key = np.full(len(full), k, np.uint64)
                        for seed in seeds[k]:
                            # The top half of the product depends on all bits of the hash.
                            mixed = short * seed
                            mixed ^= mixed >> np.uint32(15)
                            key = mix(key + np.minimum.reduceat(mixed, begin))
                        found[full, k] = key
                has = np.diff(first) > 0
                keys_of = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(has * keys)]).astype(np.int32),
                                                   found[has].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id")[at:at + rows], pa.array(sizes), pa.array(digests, pa.binary()), keys_of],
                    ["doc_id", "n_shingles", "digest", "keys"])

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of distinct numbers, the first set of its component."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ranked = [sets[i] for i in order]
    size, total = np.array([len(s) for s in ranked]), len(sets)
    numbers, inverse, df = np.unique(np.concatenate(ranked), return_inverse=True, return_counts=True)
    shared = df[inverse] > 1       # others can't be in two sets
    owner = np.repeat(np.arange(total), size)
    grams = np.split(inverse[shared], np.cumsum(np.bincount(owner[shared], minlength=total))[:-1])
    lists = np.sort(inverse[shared] * total + owner[shared])   # by n-gram, then by set size

    def count(wanted: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the n-grams each set from low to high has."""
        a, b = np.searchsorted(lists, wanted * total + low), np.searchsorted(lists, wanted * total + high)
        each = b - a
        pick = np.arange(each.sum()) + np.repeat(a - (np.cumsum(each) - each), each)
        return np.bincount(lists[pick] % total - low, minlength=high - low)

    root = np.arange(total)
    model = np.full(total, -1)     # a set much like this one, whose answers are known
    answers: dict[int, tuple[int, np.ndarray]] = {}
    for x in range(total - 1):
        high = int(np.searchsorted(size, size[x] * 100 / percent, "right"))
        # A partner is no smaller, so it would share at least this part of the set.
        if high <= x + 1 or 100 * len(grams[x]) < percent * size[x]:
            continue
        known = answers.get(int(model[x]))
        if known is not None and known[0] >= high:
            base = grams[model[x]]
            both = known[1][x:high] - count(np.setdiff1d(base, grams[x], True), x, high) \
                + count(np.setdiff1d(grams[x], base, True), x, high)
        else:
            # Some room above, so that slightly larger sets can build on these answers.
            top = int(np.searchsorted(size, size[x] * 130 / percent, "right"))
            full = np.concatenate([np.zeros(x, np.int64), count(grams[x], x, top)])
            if len(answers) >= 64:
                del answers[next(iter(answers))]
            answers[x] = top, full
            near = x + np.flatnonzero(10 * full[x:] >= 7 * size[x:top])
            model[near] = x
            both = full[x:high]
        linked = x + np.flatnonzero(100 * both >= percent * (size[x] + size[x:high] - both))
        roots = np.unique(root[np.append(linked, x)])
        if len(roots) > 1:
            root[np.isin(root, roots[1:])] = roots[0]
    first = np.full(total, total)
    np.minimum.at(first, root, order)
    out = np.empty(total, np.int64)
    out[order] = first[root]
    return out


def _join_block(n: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(members: pa.Table) -> pa.Table:
        ids = members.column("doc_id").to_numpy()
        sets = [np.unique(grams[first[i]:first[i + 1]]) for batch in members.to_batches()
                for _, grams, first in _sets(batch, n) for i in range(len(first) - 1)]
        return pa.table([pa.array(ids), pa.array(ids[link_sets(sets, percent)])], schema=schema) if len(sets) else schema.empty_table()

    return run


def join_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``."""
    ship_code(docs.sparkSession)
    share = (percent / 100) ** KEY_HASHES
    keys = math.ceil(math.log(MISSED) / math.log(1 - share)) if percent < 100 else 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = keep(docs.mapInArrow(_describe(words, keys), "doc_id long, n_shingles long, digest binary, keys array<long>"), "sets")
    some = described.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    equal = some.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = equal.select(F.col("first").alias("doc_id")).distinct()

    # Only keys that sets share matter; each leads to its smallest document.
    keyed = keep(some.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key")), "keys")
    smallest = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("_last")).where("b < _last")
    families = components(keyed.join(smallest.select("key", "b"), "key").select(F.col("doc_id").alias("a"), "b"))

    sized = families.join(docs.select("doc_id", F.octet_length("text").alias("_bytes")), F.col("node") == F.col("doc_id")) \
        .groupBy("component").agg(F.ceil(F.sum("_bytes") / BLOCK_BYTES).cast("int").alias("_blocks"))
    placed = families.join(sized, "component").withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    # A block meets itself and every other one; a family of one block just itself.
    tasks = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .select(F.col("node").alias("doc_id"), "component", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
    links = docs.join(tasks, "doc_id").groupBy("component", "_i", "_j").applyInArrow(_join_block(words, percent), "a long, b long")
    linked = components(links)

    own = described.select("doc_id", "n_shingles", "digest").join(equal, "digest", "left")
    return own.join(linked, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without those that have a smaller ID in their component."""
    joined = join_documents(docs, words, percent)
    return docs.join(joined.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti") \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
