"""Scores text quality with a small convolutional network over bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each
chunk's bytes, and the strongest response of every filter stands for the chunk. A document
is described by the largest and the mean response over its chunks, from which a logistic
layer gives the probability of good quality.

The network is fitted in one task on at most ``sample_rows`` labelled documents, chosen by
hash, and in each round at most ``CHUNKS_SEEN`` chunks of each. Scoring reads every byte of every
document, without a shuffle; memory is bounded by a batch of chunks.

Defined results: a null or empty text is scored as one chunk without bytes; repeated rows
get equal scores; without labels of both kinds every score is the share of good labels, or
0.5 without any; other columns are passed on, and ``score`` replaces a column of that name.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import slices, text_bytes
from campaign_warehouse.llm.store import ship_code

SAMPLE_ROWS = 6000
CHUNKS_SEEN = 4
CHUNK, OVERLAP, WIDTH, STRIDE, FILTERS = 1024, 128, 8, 2, 24


def _byte_values() -> np.ndarray:
    """Ten numbers for each byte: what kind of character it is, and a random direction."""
    codes = np.arange(257)
    kinds = [(codes >= 65) & (codes <= 90), (codes >= 97) & (codes <= 122), (codes >= 48) & (codes <= 57),
             (codes == 32) | (codes == 10), (codes >= 128) & (codes < 256)]
    values = np.concatenate([np.array(kinds, np.float32).T, np.random.default_rng(3).normal(0, 0.7, (257, 5))], 1)
    values[256] = 0      # past the end of a text
    return values.astype(np.float32)


BYTES = _byte_values()


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every chunk, and the row it belongs to."""
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - OVERLAP) // (CHUNK - OVERLAP)))
    row = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[:-1][row] + number * (CHUNK - OVERLAP), row


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes under every filter position: chunks x positions x inputs."""
    at = starts[:, None] + np.arange(CHUNK)
    codes = np.where(at < ends[:, None], np.append(data, 0)[np.minimum(at, len(data))], 256)
    spread = BYTES[codes].reshape(len(starts), -1)
    view = np.lib.stride_tricks.sliding_window_view(spread, WIDTH * BYTES.shape[1], axis=1)
    return view[:, ::STRIDE * BYTES.shape[1]]


class Network:
    def __init__(self, inputs: int):
        rng = np.random.default_rng(1)
        self.filters = rng.normal(0, 0.3 / np.sqrt(inputs / 10), (inputs, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights, self.bias = np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32)

    def respond(self, windows: np.ndarray) -> np.ndarray:
        flat = np.ascontiguousarray(windows).reshape(-1, windows.shape[2])
        return (flat @ self.filters).reshape(windows.shape[0], windows.shape[1], FILTERS)

    def combine(self, chunk: np.ndarray, first: np.ndarray) -> np.ndarray:
        count = np.diff(np.append(first, len(chunk)))[:, None]
        return np.concatenate([np.maximum.reduceat(chunk, first), np.add.reduceat(chunk, first) / count], 1)

    def step(self, windows: np.ndarray, first: np.ndarray, good: np.ndarray, memory: dict, rate: float) -> None:
        """One Adam step. Only the strongest position of each filter has a gradient."""
        found = self.respond(windows)
        best = found.argmax(1)
        chunk = np.tanh(np.take_along_axis(found, best[:, None], 1)[:, 0] + self.shift)
        docs = self.combine(chunk, first)
        error = ((1 / (1 + np.exp(-(docs @ self.weights + self.bias)))) - good) / len(good)
        back = error[:, None] * self.weights
        count = np.diff(np.append(first, len(chunk)))
        row = np.repeat(np.arange(len(first)), count)
        top = chunk == docs[row, :FILTERS]
        slope = (top * back[row, :FILTERS] + back[row, FILTERS:] / count[row, None]) * (1 - chunk ** 2)
        inputs = windows[np.arange(len(chunk))[:, None], best]       # chunks x filters x inputs
        gradients = {"filters": np.einsum("cf,cfi->if", slope, inputs), "shift": slope.sum(0),
                     "weights": docs.T @ error + 1e-5 * self.weights, "bias": error.sum(keepdims=True)}
        memory["t"] = memory.get("t", 0) + 1
        for name, g in gradients.items():
            m, v = memory.get(name, (0, 0))
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            memory[name] = m, v
            move = rate * (m / (1 - 0.9 ** memory["t"])) / (np.sqrt(v / (1 - 0.99 ** memory["t"])) + 1e-8)
            setattr(self, name, (getattr(self, name) - move).astype(np.float32))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, row = _chunks(data, offsets)
        chunk = np.concatenate([np.tanh(self.respond(_windows(data, starts[i:i + 32], offsets[1:][row[i:i + 32]])).max(1)
                                        + self.shift) for i in range(0, len(starts), 32)])
        docs = self.combine(chunk, np.searchsorted(row, np.arange(len(offsets) - 1)))
        return 1 / (1 + np.exp(-(docs @ self.weights + self.bias).astype(np.float64)))


def _fit(sample: pa.Table, epochs: int = 12, batch: int = 32) -> pa.Table:
    data, offsets = text_bytes(sample.column("text"))
    good = sample.column("quality").to_numpy().astype(np.float32)
    starts, row = _chunks(data, offsets)
    first = np.searchsorted(row, np.arange(len(good) + 1))
    net, memory, rng = Network(WIDTH * BYTES.shape[1]), {}, np.random.default_rng(2)
    net.bias[:] = np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
    if 0 < good.sum() < len(good):
        for epoch in range(epochs):
            order = rng.permutation(len(good))
            for i in range(0, len(order), batch):
                docs = order[i:i + batch]
                picked = [np.sort(rng.permutation(np.arange(first[d], first[d + 1]))[:CHUNKS_SEEN]) for d in docs]
                chunks = np.concatenate(picked)
                begin = np.cumsum([0, *map(len, picked[:-1])])
                net.step(_windows(data, starts[chunks], offsets[1:][row[chunks]]), begin, good[docs], memory,
                         0.01 * (1 - epoch / epochs))
    return pa.table({"model": [pickle.dumps(net)]})


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> bytes:
    """The network, from documents with ``doc_id`` and ``text`` and labels with ``doc_id`` and
    ``quality`` (0 or 1). The sample is chosen among the labels, before any text is read, so no
    more than ``sample_rows`` labelled texts move."""
    ship_code(docs.sparkSession)
    sample = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    # Its size is bounded by the parameter, so it goes to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "quality").limit(sample_rows)
    fitted = texts.select("text", "quality").groupBy().applyInArrow(lambda rows: _fit(rows), "model binary").first()
    return bytes(fitted["model"]) if fitted else pickle.dumps(Network(WIDTH * BYTES.shape[1]))


def score(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``score``, the probability that a document's quality is good."""
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = pickle.loads(model)
        for rows in batches:
            data, offsets = text_bytes(rows.column("text"))
            scores = [net.score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
            names = [c for c in rows.schema.names if c not in ("text", "score")]
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*names, "score"])

    kept = docs.drop("score")
    schema = kept.drop("text").withColumn("score", F.lit(0.0)).schema
    return kept.mapInArrow(run, schema)
