"""Packs documents into token sequences of a fixed length for training.

Each partition keeps a fixed number of open windows. A document goes into the window that
it fills best; when none has room and no new one may be opened, the fullest window is
topped up with the head of the document and emitted, and the rest is placed in turn. What
remains open at the end of every partition is laid end to end over all partitions and cut
into full sequences. The last stretch is cut into powers of two, the lengths that need no
padding, so no sequence is padded.

Memory is bounded by the open windows and one document. Documents are never shuffled; only
the left-over pieces, a fixed number of windows per partition, are numbered together.

Tokenizing: texts are cut at white space, where the tokenizers this serves never join two
words, and before punctuation if the tokenizer splits there. Each worker process asks the
tokenizer once for each different word; upper case doesn't count if the tokenizer drops it.

Defined results: a null or empty text is one piece with the end token; repeated rows are
packed one by one; a null ``doc_id`` stays null; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from campaign_warehouse.llm.bytewords import WordTable, hash_words, slices, text_bytes, word_spans
from campaign_warehouse.llm.store import keep, ship_code

LENGTH = 4096
OPEN_WINDOWS = 64
END = 2
MARKS = b".,;:!?&"
PIECES = ("doc_id long, start long, length long, doc_tokens long, part int, window long, offset long, "
          "left boolean, tokens binary")


class WordTokenizer:
    """Token IDs of texts, from a tokenizer that treats words apart. Keeps what it has seen."""

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        normalizer, letters = self.tokenizer.normalizer, string.ascii_letters
        self.drops_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        # Special tokens are found by their exact letters.
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = bytes(m for m in MARKS if self._ids("word" + chr(m)) == self._ids("word") + self._ids(chr(m)))
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.table, self.used = WordTable(), 1
        self.ids = np.full(1 << 16, self.end, np.uint32)
        self.first, self.count = np.zeros(self.table.room + 1, np.int32), np.ones(self.table.room + 1, np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        for at in range(0, len(hashes), 10_000):
            part = slice(at, at + 10_000)
            words = [raw[a:b].decode() for a, b in zip(starts[part].tolist(), ends[part].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            new, total = slice(self.table.size + 1, self.table.size + 1 + len(ids)), int(sizes.sum())
            while self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
            self.count[new], self.first[new] = sizes, self.used + np.cumsum(sizes) - sizes
            self.used += total
            self.table.add(hashes[part])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The IDs of all rows on end, each row closed by the end token, and the rows' ends."""
        starts, ends, before = word_spans(data, offsets, self.marks)
        folded = data.tobytes().lower() if self.drops_case else b""
        lower = self.drops_case and not any(s in folded for s in self.special)
        ids, sizes = [], [np.zeros(1, np.int64)]
        # Many words at a time; a row may go over several rounds.
        step = self.table.room // 2
        for at in range(0, max(len(starts), 1), step):
            a, b = starts[at:at + step], ends[at:at + step]
            hashes = hash_words(data, a, b, lower)
            number = self.table.find(hashes)
            if len(missing := np.flatnonzero(number < 0)):
                new, where = np.unique(hashes[missing], return_index=True)
                if self.table.size + len(new) > self.table.room:
                    self._clear()
                    new, where = np.unique(hashes, return_index=True)
                    missing = np.arange(len(hashes))
                self._learn(data, a[missing[where]], b[missing[where]], new)
                number = self.table.find(hashes)
            # Number 0 is the end token; it follows the last word of each row.
            last = at + step >= len(starts)
            closed = before[1:][(before[1:] > at if at else before[1:] >= 0) & ((before[1:] <= at + step) | last)]
            number = np.insert(number + 1, closed - at, 0)
            count = self.count[number].astype(np.int64)
            upto = np.cumsum(count)
            total = int(upto[-1]) if len(upto) else 0
            pick = np.arange(total) + np.repeat(self.first[number] - (upto - count), count)
            ids.append(self.ids[pick])
            sizes.append(upto[number == 0] + sum(map(len, ids[:-1])))
        return np.concatenate(ids), np.concatenate(sizes)


class OpenWindows:
    """Places documents into at most ``limit`` open windows of ``length`` tokens."""

    def __init__(self, part: int, length: int, limit: int):
        self.part, self.length, self.limit = part, length, limit
        self.room = np.full(limit, length)
        self.pieces: list[list[tuple]] = []
        self.emitted, self.done = 0, []

    def _close(self, pieces: list[tuple], left: bool = False) -> None:
        offset = 0
        for doc_id, start, tokens, total in pieces:
            self.done.append((doc_id, start, len(tokens), total, self.part, self.emitted, offset, left,
                              tokens.astype("<u4").tobytes()))
            offset += len(tokens)
        self.emitted += 1

    def place(self, doc_id: int | None, tokens: np.ndarray) -> None:
        at, total = 0, len(tokens)
        while total - at >= self.length:
            self._close([(doc_id, at, tokens[at:at + self.length], total)])
            at += self.length
        while at < total:
            rest, used = total - at, len(self.pieces)
            room = self.room[:used]
            fits = np.where(room >= rest, room, self.length + 1)
            if used and fits[best := int(fits.argmin())] <= self.length:
                size = rest
            elif used < self.limit:
                best, size = used, rest
                self.pieces.append([])
            else:
                best = int(room.argmin())
                size = int(room[best])
            self.pieces[best].append((doc_id, at, tokens[at:at + size].copy(), total))
            self.room[best] -= size
            at += size
            if not self.room[best]:
                self._close(self.pieces[best])
                self.pieces[best] = self.pieces[-1]
                self.pieces.pop()
                self.room[best], self.room[len(self.pieces)] = self.room[len(self.pieces)], self.length

    def finish(self) -> None:
        for pieces in self.pieces:
            self._close(pieces, left=True)
        self.pieces = []


_tokenizers: dict[tuple, WordTokenizer] = {}


def _pack_partition(definition: str, end: int, length: int, limit: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                        ("part", pa.int32()), ("window", pa.int64()), ("offset", pa.int64()), ("left", pa.bool_()),
                        ("tokens", pa.binary())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(definition), end)
        if key not in _tokenizers:  # worker processes serve many tasks
            _tokenizers[key] = WordTokenizer(definition, end)
        windows = OpenWindows(TaskContext.get().partitionId(), length, limit)
        for docs in batches:
            data, offsets = text_bytes(docs.column("text"))
            ids = docs.column("doc_id")
            for a, b in slices(offsets):
                tokens, ends = _tokenizers[key].encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for doc_id, at, to in zip(ids[a:b].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    windows.place(doc_id, tokens[at:to])
                yield batch(windows.done)
                windows.done = []
        windows.finish()
        yield batch(windows.done)

    return run


def pack(docs: DataFrame, tokenizer: str, end: int = END, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of documents, with their place in a sequence and their tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer file
    (read once, here). Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``tokens`` (unsigned 32-bit little-endian).
    """
    ship_code(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_pack_partition(definition, end, length, open_windows), PIECES)
    pieces = keep(placed, "packing")
    out = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    full = pieces.where(~F.col("left")).withColumn(
        "sequence_id", F.shiftleft(F.col("part").cast("long") + 1, 32) + F.col("window"))
    return full.select(*out).unionByName(_merge_left(pieces.where("left"), length).select(*out))


def _merge_left(left: DataFrame, length: int) -> DataFrame:
    """Lay the left-over pieces end to end and cut them anew."""
    parts = left.groupBy("part").agg(F.sum("length").alias("_tokens"))
    total = parts.agg(F.sum("_tokens")).first()[0] or 0
    # One row per partition is ordered here, not the pieces.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("part").orderBy("window", "offset").rowsBetween(Window.unboundedPreceding, -1)
    laid = left.withColumn("_before", F.coalesce(F.sum("length").over(inside), F.lit(0))).join(parts, "part") \
        .withColumn("_from", F.col("_first") + F.col("_before")).withColumn("_to", F.col("_from") + F.col("length"))
    tail, cuts = total - total % length, []
    at = tail
    for bit in reversed(range(length.bit_length())):
        if total % length >> bit & 1:
            cuts.append((tail // length + len(cuts), at, at + (1 << bit)))
            at += 1 << bit
    cut = "array<struct<n:bigint,a:bigint,b:bigint>>"
    full = F.when(F.col("_from") < tail, F.transform(
        F.sequence(F.floor(F.col("_from") / length), F.floor((F.least(F.col("_to"), F.lit(tail)) - 1) / length)),
        lambda i: F.struct(i.alias("n"), (i * length).alias("a"), (i * length + length).alias("b")))).otherwise(F.array().cast(cut))
    rest = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(a).alias("a"), F.lit(b).alias("b")) for n, a, b in cuts]).cast(cut),
                    lambda c: (c["a"] < F.col("_to")) & (c["b"] > F.col("_from")))
    pieces = laid.withColumn("_cut", F.explode(F.concat(full.cast(cut), rest)))
    a = F.greatest(F.col("_from"), F.col("_cut.a"))
    skipped, size = a - F.col("_from"), F.least(F.col("_to"), F.col("_cut.b")) - a
    return pieces.select(
        "doc_id", (F.col("start") + skipped).alias("start"), size.alias("length"), "doc_tokens",
        F.col("_cut.n").alias("sequence_id"), (a - F.col("_cut.a")).alias("offset"),
        F.substring("tokens", (4 * skipped + 1).cast("int"), (4 * size).cast("int")).alias("tokens"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from the pieces of ``pack``: ``sequence_id``, ``length``, ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda text, p: F.concat(text, p["tokens"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("tokens"))
