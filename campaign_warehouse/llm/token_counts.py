"""Counts the tokens of texts with a byte-level BPE tokenizer compiled to finite-state machines.

Two deterministic machines stand in for the tokenizer:

* The splitter walks over characters and says where a piece (a word with its leading space,
  a number, a run of signs, ...) begins. It has eight states. A batch of texts is cut into
  chunks of equal length, all walked side by side from every state at once; the resulting maps
  from entry to exit state are composed by a parallel prefix scan, which gives each chunk its
  true entry state. One text of any length is so split like many short ones.
* The transducer walks over the bytes of a piece. Each of its transitions carries how many
  tokens the piece gains (a number that can be negative, since a longer piece may need fewer
  tokens); their sum is the piece's token count. Its transitions are compiled from the merge
  table when first needed. Its states hold the open beginnings of tokens, so they stay few
  for words never seen before.

Counts of pieces are kept by hash, so a worker walks over each different piece once. Memory is
bounded: both the kept counts and the compiled states start anew when they reach their limit.

Defined results: a null or empty text has 0 bytes and 0 tokens; repeated rows are counted one
by one; null IDs stay; an empty table gives an empty result; other columns are ignored.
A text with characters that Python's character database doesn't know yet is counted by the
tokenizer library itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.bytewords import WordTable, hash_words, slices, text_bytes
from campaign_warehouse.llm.store import ship_code

CHUNK = 1024
MAX_STATES = 150_000

# Kinds of characters. LAST_*: white space before a visible character. CLITIC_*: an apostrophe
# followed by one or two letters that the splitter may cut off together with it.
SPACE, WHITE, LETTER, NUMBER, OTHER, CLITIC_1, CLITIC_2, LAST_SPACE, LAST_WHITE, UNKNOWN = range(10)
KINDS = 9
# Unicode's white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# What the splitter cuts off after an apostrophe.
CLITICS = ("s", "t", "m", "d", "re", "ve", "ll")

# States: what the character before was, or how many letters after an apostrophe remain.
IN_LETTERS, IN_NUMBER, IN_OTHER, AFTER_SPACE, IN_WHITE, ONE_LEFT, TWO_LEFT, FRESH = range(8)
STATES = 8


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, for every symbol and state. Symbols from KINDS
    on are the same kinds at the beginning of a text."""
    after, begins = np.zeros((2 * KINDS, STATES), np.uint8), np.ones((2 * KINDS, STATES), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, OTHER: IN_OTHER}
    for state in range(STATES):
        for kind in range(KINDS):
            if kind in runs:
                to, new = runs[kind], state not in (runs[kind], AFTER_SPACE)
            elif kind in (CLITIC_1, CLITIC_2):
                joined = state in (IN_OTHER, AFTER_SPACE)
                to, new = IN_OTHER if joined else ONE_LEFT if kind == CLITIC_1 else TWO_LEFT, not joined
            elif kind in (SPACE, WHITE):
                to, new = IN_WHITE, state != IN_WHITE
            else:
                to, new = AFTER_SPACE if kind == LAST_SPACE else FRESH, True
            if state in (ONE_LEFT, TWO_LEFT):
                to, new = FRESH if state == ONE_LEFT else ONE_LEFT, False
            after[kind, state], begins[kind, state] = to, new
    after[KINDS:] = after[:KINDS, FRESH, None]
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _splitter()


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    names = [unicodedata.category(chr(c)) for c in range(0x110000)]
    kinds = np.array([UNKNOWN if n == "Cn" else by_category.get(n[0], OTHER) for n in names], np.uint8)
    kinds[[ord(c) for c in WHITE_SPACE]] = WHITE
    kinds[ord(" ")] = SPACE
    return kinds


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code point of the UTF-8 character that begins at each position."""
    first = data[at].astype(np.int32)
    points = first.copy()
    for size, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        low = {2: 0xC0, 3: 0xE0, 4: 0xF0}[size]
        which = np.flatnonzero((first >= low) & (first < {2: 0xE0, 3: 0xF0, 4: 0x100}[size]))
        value = first[which] & mask
        for i in range(1, size):
            value = value << 6 | data[at[which] + i] & 0x3F
        points[which] = value
    return points


def _symbols(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Splitter symbols of characters; ``edges`` are the characters that begin a text."""
    kinds = _kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[edges] = first[-1] = True
    white = kinds <= WHITE
    before_visible = white[:-1] & ~white[1:] & ~first[1:-1]
    kinds[:-1][before_visible] += LAST_SPACE - SPACE
    at = np.flatnonzero(points == ord("'"))
    one, two = (np.where(first[np.minimum(at + i, len(points))], 0, np.append(points, 0)[np.minimum(at + i, len(points))])
                for i in (1, 2))
    for clitic in CLITICS:
        if len(clitic) == 1:
            kinds[at[one == ord(clitic)]] = CLITIC_1
        else:
            kinds[at[(one == ord(clitic[0])) & (two == ord(clitic[1]))]] = CLITIC_2
    return kinds + KINDS * first[:-1].astype(np.uint8)


def find_starts(symbols: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Which characters begin a piece."""
    n_chunks = -(-len(symbols) // chunk)
    padded = np.zeros(n_chunks * chunk, np.uint8)
    padded[:len(symbols)] = symbols
    steps = np.ascontiguousarray(padded.reshape(n_chunks, chunk).T) * STATES
    # Where each chunk leads from every state.
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (n_chunks, 1))
    for step in steps:
        maps = AFTER[step[:, None] + maps]
    # Prefix scan: after each round, a map covers twice as many chunks up to its own.
    reach = 1
    while reach < n_chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.full(n_chunks, FRESH, np.uint8)
    state[1:] = maps[:-1, FRESH]
    starts = np.empty(steps.shape, bool)
    for i, step in enumerate(steps):
        starts[i] = BEGINS[step + state]
        state = AFTER[step + state]
    return starts.T.ravel()[:len(symbols)]


def _byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, the other bytes are numbered on from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of a piece of bytes by walking over it once.

    A state lists every place in the piece at which the tokens so far could end while the
    bytes since then begin a token: the node of those bytes in the vocabulary's tree, the token
    that ends at the place, and how many tokens stand before it, counted from the piece's own
    number. Byte pair merges give exactly one token sequence in which all neighbours fit
    together, so of the tokens that end at the next byte, just one fits.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = _byte_alphabet()
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for text, token in vocabulary.items():
            node = 0
            for byte in map(letters.__getitem__, text):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.token)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = token
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocabulary[a], vocabulary[b]] = rank
            self.parts[vocabulary[a + b]] = rank, vocabulary[a], vocabulary[b]
        self.never = len(merges)
        self._edge = cache(self._edge)
        self._clear()

    def _clear(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[int, tuple[int, int]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self._number(((0, -1, 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged from
        bytes, each with the rank of the merge that replaces it."""
        if token not in self.parts:
            return [(token, self.never)]
        rank, *parts = self.parts[token]
        inner = self._edge(parts[side], side)
        return [*inner[:-1], (inner[-1][0], rank), (token, self.never)]

    def _fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart, as no merge ever reaches over their border."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.rank.get((x, y), self.never)
            # Of merges with the same rank, the leftmost comes first.
            if rank < x_until and rank <= y_until and rank < self.never:
                return False
            if x_until == y_until == self.never:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the token count."""
        places, ending, gained = [], -1, 0
        for node, last, before in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token[child]
            if token >= 0 and ending < 0:
                fits = last < 0 or self.fitting.get((last, token))
                if fits is None:
                    fits = self.fitting[last, token] = self._fits(last, token)
                if fits:
                    ending, gained = token, before + 1
            if self.children[child]:
                places.append((child, last, before))
        moved = (*((node, last, before - gained) for node, last, before in places), (0, ending, 0))
        self.moves[state << 8 | byte] = found = self._number(moved), gained
        return found

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._clear()
        state = total = 0
        for byte in piece:
            state, gained = self.moves.get(state << 8 | byte) or self._move(state, byte)
            total += gained
        return total


class TokenCounter:
    """Token counts of many texts at once. Keeps the counts of pieces it has seen."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, split, added = parsed["model"], parsed["pre_tokenizer"] or {}, parsed["added_tokens"]
        plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or parsed["normalizer"] or not plain:
            raise ValueError("only byte-level BPE tokenizers without normalizer or leading space are supported")
        self.definition = definition
        self.transducer = Transducer(model["vocab"], model["merges"])
        names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names))) if names else None
        self._clear()

    def _clear(self) -> None:
        self.table = WordTable()
        self.counts = np.zeros(self.table.room, np.int32)

    def _count_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw, counts = data.tobytes(), np.empty(len(starts), np.int64)
        step = self.table.room // 2
        for at in range(0, len(starts), step):
            a, b = starts[at:at + step], ends[at:at + step]
            hashes = hash_words(data, a, b)
            number = self.table.find(hashes)
            if len(missing := np.flatnonzero(number < 0)):
                new, where = np.unique(hashes[missing], return_index=True)
                if self.table.size + len(new) > self.table.room:
                    self._clear()
                    new, where = np.unique(hashes, return_index=True)
                    missing = np.arange(len(hashes))
                where = missing[where]
                learned = [self.transducer.count(raw[i:j]) for i, j in zip(a[where].tolist(), b[where].tolist())]
                self.counts[self.table.size:self.table.size + len(new)] = learned
                self.table.add(new)
                number = self.table.find(hashes)
            counts[at:at + step] = self.counts[number]
        return counts

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where texts spell out tokens that stand outside the merge table."""
        if self.added is None or not self.added.search(data.tobytes()):
            return []
        return [(a + m.start(), a + m.end()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                for m in self.added.finditer(data[a:b].tobytes())]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text, given all texts' UTF-8 bytes and where each begins and ends."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        spelled = self._added_tokens(data, offsets)
        # Added tokens split a text into parts that don't see each other.
        edges = np.unique(np.concatenate([offsets[:-1], np.array(spelled, np.int64).ravel()]))
        at = np.flatnonzero(data & 0xC0 != 0x80)
        points = _code_points(data, at)
        unknown = np.flatnonzero(_kinds()[points] == UNKNOWN)
        points[unknown] = ord("a")
        symbols = _symbols(points, np.searchsorted(at, edges[edges < len(data)]))
        starts = at[find_starts(symbols)]
        counts = self._count_pieces(data, starts, np.append(starts[1:], len(data)))
        for a, b in spelled:
            first, last = np.searchsorted(starts, (a, b))
            counts[first:last] = 0
            counts[first] = 1
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        totals = np.diff(upto)
        for row in np.unique(np.searchsorted(offsets, at[unknown], "right") - 1).tolist():
            totals[row] = self._ask_library(data[offsets[row]:offsets[row + 1]].tobytes().decode())
        return totals

    def _ask_library(self, text: str) -> int:
        from tokenizers import Tokenizer

        if not hasattr(self, "library"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.library = Tokenizer.from_str(self.definition)
        return len(self.library.encode(text, add_special_tokens=False).ids)


_counters: dict[int, TokenCounter] = {}


def _count_batches(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _counters:      # worker processes serve many tasks
            _counters[key] = TokenCounter(definition)
        for docs in batches:
            data, offsets = text_bytes(docs.column("text"))
            parts = [_counters[key].count(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in slices(offsets)]
            tokens = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.record_batch([docs.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens)],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a byte-level BPE
    tokenizer file, read once, here. No row moves between tasks.
    """
    ship_code(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count_batches(definition), "doc_id long, n_bytes long, n_tokens long")
