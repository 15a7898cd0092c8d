"""Removes passages that stood earlier in the corpus, byte by byte.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts earlier:
in a document with a smaller ID, or earlier in the same one. What counts as repeated is
judged on the texts as given.

1. Of the 50-byte strings inside each ``LENGTH``-byte window, the one with the smallest hash
   is the window's anchor. Equal windows have equal anchors, so only text around anchors
   that occur more than once can repeat, and it meets at the anchor's hash.
2. The segments around such anchors are dealt into buckets by that hash. Each bucket builds
   a run-length compressed Burrows-Wheeler transform of its segments, and samples the text
   positions at the runs' ends. Match lengths are worked out at run starts only, and are
   streamed from there through the text: inside a run, the match shrinks by one with each
   byte. Windows whose match is long enough form groups; all but the earliest are marked.
3. Marked stretches go back to their documents, which are cut.

Passages that very many documents share are thinned out on the way: of equal segments in one
block of documents only the earliest is sent on, and the others are marked at once; a copy
of a whole document is marked without looking into it.

Defined results: a null or empty text has no bytes; texts shorter than ``LENGTH`` are never
cut; of rows that share an ID, the cuts of each apply to all; a null ``doc_id`` is left out;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import _BACK, _BASE, _VALUES, _power, mix, slices, text_bytes
from campaign_warehouse.llm.store import keep, ship_code

LENGTH, ANCHOR = 100, 50
SPAN = LENGTH - ANCHOR + 1
STEP = 1 << 20
BLOCK_BYTES, BUCKET_BYTES = 16 << 20, 1 << 20
STOP, START = 255, 254      # no bytes of UTF-8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], before[width - 1:width - 1 + n])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, first and last window start, and content hash of every segment."""
    row_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    found = []
    for s in range(0, max(len(data) - LENGTH + 1, 0), STEP):
        piece = data[s:s + STEP + LENGTH - 1]
        n = len(piece)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[piece] * _power(_BASE, n), out=sums[1:])
        back = _power(_BACK, n)
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:n - ANCHOR + 1])
        low = np.uint64(0xFFFFFFFF)
        at = (_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), SPAN) & low).astype(np.int64)
        rows = row_of[s:s + len(at)]
        inside = np.flatnonzero(offsets[1:][rows] - s - np.arange(len(at)) >= LENGTH)
        if not len(inside):
            continue
        key = at[inside] + n * rows[inside].astype(np.int64)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        last = np.append(first[1:], len(inside)) - 1
        a, b = inside[first], inside[last]
        content = mix((sums[b + LENGTH] - sums[a]) * back[a]) + (b - a).astype(np.uint64)
        found.append((rows[a], grams[at[a]], a + s, b + s, content))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int32, np.uint64, np.int64, np.int64, np.uint64))
    return tuple(map(np.concatenate, zip(*found)))


def _blobs(key: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[list[bytes]]]:
    """The columns' values for each different key, as bytes."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return key[order][first].tolist(), [[x.tobytes() for x in np.split(c[order], first[1:])] if len(key) else [] for c in columns]


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(x, kind) for x in column.to_pylist()]])


def _send_anchors(buckets: int, blocks: int):
    """Anchor hashes with their documents: by bucket, and by block where they are settled.

    An anchor that stands more than once in a slice of documents is settled: it repeats.
    Only one of its documents then goes to the bucket, to be compared with other slices.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            data, offsets = text_bytes(docs.column("text"))
            ids = docs.column("doc_id").to_numpy()
            for a, b in slices(offsets):
                row, key, *_ = find_anchors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                owner = ids[a:b][row]
                _, one, number, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                again = count[number] > 1
                for name, groups, k, o in (
                        ("bucket", (key[one] >> np.uint64(11)).astype(np.int64) % buckets, key[one], owner[one]),
                        ("block", _block_of(owner[again], blocks), key[again], owner[again])):
                    names, (keys, owners) = _blobs(groups, k, o)
                    own, none = pa.array(names, pa.int32()), pa.nulls(len(names), pa.int32())
                    yield pa.RecordBatch.from_arrays([own if name == "bucket" else none, own if name == "block" else none,
                                                      pa.array(keys, pa.binary()), pa.array(owners, pa.binary())], ["bucket", "block", "keys", "owners"])

    return run


def _block_of(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _find_repeated(blocks: int):
    """By block of documents: the anchors that occur more than once, with their documents."""
    def run(parts: pa.Table) -> pa.Table:
        keys, owners = _join(parts.column("keys"), np.uint64), _join(parts.column("owners"), np.int64)
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[number] > 1
        names, (keys, owners) = _blobs(_block_of(owners[again], blocks), keys[again], owners[again])
        return pa.table([pa.array(names, pa.int32()), pa.array(keys, pa.binary()), pa.array(owners, pa.binary())], ["block", "keys", "owners"])

    return run


SEGMENTS = "bucket int, block int, text binary, sizes binary, owners binary, starts binary, ends binary"


def _cut_segments(buckets: int, blocks: int):
    """Segments around repeated anchors by bucket, and stretches already known to repeat."""
    names = ["bucket", "block", "text", "sizes", "owners", "starts", "ends"]
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), *[(x, pa.binary()) for x in names[2:]]])

    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(docs) or not len(repeated):
            return schema.empty_table()
        wanted = np.unique(mix(_join(repeated.column("keys"), np.uint64)) + _join(repeated.column("owners"), np.int64).view(np.uint64))
        docs = docs.filter(pc.invert(docs.column("copy"))).sort_by("doc_id")
        data, offsets = text_bytes(docs.column("text"))
        ids, out, seen = docs.column("doc_id").to_numpy(), [[] for _ in names], np.zeros(0, np.uint64)
        for a, b in slices(offsets):
            part = data[offsets[a]:offsets[b]]
            row, key, first, last, content = find_anchors(part, offsets[a:b + 1] - offsets[a])
            owner, origin = ids[a:b][row], (offsets[a:b] - offsets[a])[row]
            marked = mix(key) + owner.view(np.uint64)
            hit = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, marked), len(wanted) - 1)] == marked)
            whole = mix(key[hit]) + content[hit]
            new = np.zeros(len(hit), bool)
            new[np.unique(whole, return_index=True)[1]] = True
            new &= ~np.isin(whole, seen)
            seen = np.concatenate([seen, whole[new]])
            again, hit = hit[~new], hit[new]
            columns = [[-1], [int(_block_of(ids[:1], blocks)[0])], [b""], [b""], [owner[again].tobytes()], [(first - origin)[again].tobytes()],
                       [(last - origin)[again].tobytes()]]
            bucket = (key[hit] >> np.uint64(11)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            hit, bucket = hit[order], bucket[order]
            size = last[hit] - first[hit] + LENGTH
            text = part[np.arange(size.sum()) + np.repeat(first[hit] - (np.cumsum(size) - size), size)]
            cut = np.flatnonzero(np.diff(bucket, prepend=-2))
            where = np.append(0, np.cumsum(size))
            for i, j in zip(cut.tolist(), np.append(cut[1:], len(hit)).tolist()):
                for column, value in zip(columns, (int(bucket[i]), None, text[where[i]:where[j]].tobytes(), size[i:j].tobytes(),
                                                   owner[hit[i:j]].tobytes(), (first - origin)[hit[i:j]].tobytes(), None)):
                    column.append(value)
            for whole_column, column in zip(out, columns):
                whole_column += column
        return pa.table([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return run


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of a text in order, by doubling the length that is compared."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | padded[i:i + n]
    order = np.argsort(head, kind="stable")
    new = np.append(True, head[order][1:] != head[order][:-1])
    # Past the end of the text zeros stand for nothing; a shorter suffix comes first.
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_, depth = np.flatnonzero(~(new & np.append(new[1:], True))), 8
    while len(open_):
        suffix = order[open_]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + depth, n)] + 1
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[open_] = suffix
        first = np.append(True, key[1:] != key[:-1])
        rank[suffix] = np.maximum.accumulate(np.where(first, open_, 0))
        open_, depth = open_[~(first & np.append(first[1:], True))], 2 * depth
    return order


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform with the text positions at run ends."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order = suffix_order(text)
        # Nothing precedes position 0, so it is a run of its own and its match is looked up.
        bwt = np.where(order == 0, np.uint8(START), text[order - 1])
        head = np.append(True, bwt[1:] != bwt[:-1])
        self.heads = np.flatnonzero(head)                          # where runs begin
        self.symbols = bwt[self.heads]
        self.first = order[self.heads]                             # text positions at run starts
        self.last = order[np.append(self.heads[1:], self.size) - 1]  # and at run ends

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every text position, its neighbour in suffix order and the length they share.

        Both are looked up where a run starts. From there they carry on through the text: the
        neighbour moves along, and the length falls by one.
        """
        near = np.append(-1, self.last[:-1])
        length = _shared(text, self.first, near)
        at_start, shared = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64)
        at_start[self.first], shared[self.first] = near, length
        sampled = np.zeros(self.size, np.int64)
        sampled[self.first] = self.first
        origin = np.maximum.accumulate(sampled)
        gone = np.arange(self.size) - origin
        return at_start[origin] + gone, shared[origin] - gone


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common."""
    padded = np.concatenate([text, np.arange(8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length, open_ = np.zeros(len(a), np.int64), np.flatnonzero(b >= 0)
    while len(open_):
        i, j = a[open_] + length[open_], b[open_] + length[open_]
        fits = np.maximum(i, j) < len(text)
        open_, i, j = open_[fits], i[fits], j[fits]
        same = words[i] == words[j]
        step = np.where(same.all(1), 8, (~same).argmax(1))
        length[open_] += np.minimum(step, len(text) - np.maximum(i, j))
        open_ = open_[step == 8]
    return length


def mark_repeats(text: np.ndarray) -> np.ndarray:
    """Starts of all ``LENGTH``-byte strings without ``STOP`` that also start earlier in the text."""
    near, shared = RunLengthIndex(text).matches(text)
    ends = np.flatnonzero(text == STOP)
    room = np.append(ends, len(text))[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text))
    linked = np.flatnonzero((shared >= LENGTH) & (room >= LENGTH))
    # Equal strings are a chain of neighbours; jump along it to its end, then take the earliest.
    root = np.arange(len(text))
    root[linked] = near[linked]
    while not np.array_equal(further := root[root], root):
        root = further
    earliest = np.arange(len(text))
    np.minimum.at(earliest, root[linked], linked)
    return np.flatnonzero((earliest[root] < np.arange(len(text))) & (room >= LENGTH))


def _search_bucket(blocks: int):
    def run(parts: pa.Table) -> pa.Table:
        size, owner = _join(parts.column("sizes"), np.int64), _join(parts.column("owners"), np.int64)
        start, text = _join(parts.column("starts"), np.int64), _join(parts.column("text"), np.uint8)
        order = np.lexsort((start, owner))
        where, size, owner, start = (np.cumsum(size) - size)[order], size[order], owner[order], start[order]
        # Segments in corpus order, each closed by a byte that no text has.
        first = np.cumsum(size + 1) - size - 1
        joined = np.full(int((size + 1).sum()), STOP, np.uint8)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        joined[inner + np.repeat(first, size)] = text[inner + np.repeat(where, size)]
        marked = mark_repeats(joined)
        segment = np.searchsorted(first, marked, "right") - 1
        a = np.flatnonzero(np.append(True, (np.diff(marked) > 1) | (np.diff(segment) > 0))) if len(marked) else np.zeros(0, np.int64)
        b = np.append(a[1:], len(marked)) - 1 if len(a) else a
        place = start[segment] + marked - first[segment]
        names, columns = _blobs(_block_of(owner[segment[a]], blocks), owner[segment[a]], place[a], place[b])
        return pa.table([pa.array(names, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], ["block", "owners", "starts", "ends"])

    return run


def _cut_documents(docs: pa.Table, spans: pa.Table) -> pa.Table:
    out = [[] for _ in range(5)]
    owner = _join(spans.column("owners"), np.int64)
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    first, last = _join(spans.column("starts"), np.int64)[order], _join(spans.column("ends"), np.int64)[order]
    for doc_id, copy, text in zip(docs.column("doc_id").to_pylist(), docs.column("copy").to_pylist(), docs.column("text")):
        raw = text.as_buffer() if text.is_valid else b""
        data = np.frombuffer(raw, np.uint8) if len(raw) else np.zeros(0, np.uint8)
        change = np.zeros(len(data) + 1, np.int32)
        if copy and len(data) >= LENGTH:
            change[0] = 1
        elif not copy:
            a, b = np.searchsorted(owner, doc_id), np.searchsorted(owner, doc_id, "right")
            fits = last[a:b] + LENGTH <= len(data)
            np.add.at(change, first[a:b][fits], 1)
            np.add.at(change, last[a:b][fits] + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        left = data[~gone].tobytes()
        for column, value in zip(out, (doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), left)):
            column.append(value)
    return pa.table([*[pa.array(c, pa.int64()) for c in out[:4]], pa.array(out[4], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    With ``digest``, ``kept`` holds their SHA-256 instead, so that the texts needn't move on.
    """
    ship_code(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = 1 + size // BLOCK_BYTES, 1 + size // BUCKET_BYTES

    same = docs.select("doc_id", F.sha2("text", 256).alias("_digest"))
    earliest = same.groupBy("_digest").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    copies = keep(same.join(earliest, "_digest").where("doc_id > _first").select("doc_id").distinct(), "copies")

    anchors = keep(docs.mapInArrow(_send_anchors(buckets, blocks), "bucket int, block int, keys binary, owners binary"), "anchors")
    repeated = anchors.where("bucket is not null").groupBy("bucket").applyInArrow(_find_repeated(blocks), "block int, keys binary, owners binary") \
        .unionByName(anchors.where("block is not null").select("block", "keys", "owners"))
    return _finish(docs, copies, repeated, blocks, buckets, digest)


def _finish(docs: DataFrame, copies: DataFrame, repeated: DataFrame, blocks: int, buckets: int, digest: bool) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            block = pa.array(_block_of(b.column("doc_id").to_numpy(), blocks), pa.int32())
            yield pa.RecordBatch.from_arrays([*b.columns, block], [*b.schema.names, "block"])

    marks = copies.mapInArrow(place, "doc_id long, block int").select("block", F.col("doc_id").alias("copied"))
    placed = docs.mapInArrow(place, "doc_id long, text string, block int")

    def with_copies(run):
        """Tell which documents are copies; their IDs come along with the other side's rows."""
        def both(texts: pa.Table, other: pa.Table) -> pa.Table:
            copied = other.column("copied")
            is_copy = np.isin(texts.column("doc_id").to_numpy(), copied.drop_null().to_numpy())
            return run(texts.append_column("copy", pa.array(is_copy, pa.bool_())), other.filter(pc.is_null(copied)))
        return both

    cut = repeated.unionByName(marks, allowMissingColumns=True)
    segments = keep(placed.groupBy("block").cogroup(cut.groupBy("block")).applyInArrow(
        with_copies(_cut_segments(buckets, blocks)), SEGMENTS), "segments")
    spans = segments.where("bucket >= 0").groupBy("bucket").applyInArrow(
        _search_bucket(blocks), "block int, owners binary, starts binary, ends binary")
    known = segments.where("bucket < 0").select("block", "owners", "starts", "ends")
    back = spans.unionByName(known).unionByName(marks, allowMissingColumns=True)

    def finish(texts: pa.Table, other: pa.Table) -> pa.Table:
        done = _cut_documents(texts, other)
        if digest:
            hashes = pa.array([sha256(x.as_py()).digest() for x in done.column("kept")], pa.binary())
            done = done.set_column(4, "kept", hashes)
        return done

    return placed.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(
        with_copies(finish), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
