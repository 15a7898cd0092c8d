"""Repairs conversations so that user and assistant take turns, with the fewest changes.

A repaired conversation is empty, or an optional system message followed by pairs of a user and
an assistant message. Four edits lead there, each with a price: keep a message (free), give it
the other role (1), delete it (2), or insert an empty message (5). Blank messages and repeats of
an earlier message have to go; a message that breaks off costs 5 more if it stays. Of the
cheapest repairs, the one whose edits spell the first word in the alphabet (D, I, K, R) is taken.

All rows of a conversation go to one task, sorted by turn, and stream through it twice: first
without their texts, when a dynamic program is carried from batch to batch and leaves a pointer
of four bytes per message, then with their texts, when the edits are known. Spark's sort puts
the second copy behind the first and spills it to disk where it is large. So a task never holds
a conversation's texts, whatever its length; the pointers take little more room than the list of
edits itself.

Defined results: a null role or text counts as empty; rows without a turn come first, and rows of
the same turn are ordered by role and text; repeated rows are repeats of an earlier message; rows
without a ``conv_id`` form one conversation; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_warehouse.llm.store import ship_code

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ("sound", "blank", "duplicate", "truncated")
INITIALS = "sua"

# What a repaired conversation ends with so far. It may stop after nothing or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# A message that is inserted or gets another role takes the one that has to follow.
NEXT = (USER, USER, ASSISTANT, USER)
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# From any state, three insertions do what another state could: dearer ones are given up.
HOPELESS = 3 * INSERT


class Program:
    """The dynamic program over one conversation's messages, compiled as it is used.

    Its state lists, for each way a repaired conversation may end so far, the extra cost of the
    best repair, in the alphabetical order of their edits.
    """

    def __init__(self):
        self.states = [((NOTHING, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, int], tuple[int, int, int]] = {}
        self.pointers: list[dict[int, tuple[int, str]]] = []

    def _compile(self, number: int, message: int) -> tuple[int, int, int]:
        initial, fault = (INITIALS + " ")[message // len(FAULTS)], FAULTS[message % len(FAULTS)]
        best: dict[int, tuple[int, int, str, int]] = {}
        for place, (ending, cost) in enumerate(self.states[number]):
            options = [(ending, "D", DELETE)]
            if fault in ("sound", "truncated"):
                at, price = ending, TRUNCATED if fault == "truncated" else 0
                for edits in ("", "I", "II"):
                    if (at, initial) in KEPT:
                        options.append((KEPT[at, initial], edits + "K", price))
                    options.append((NEXT[at], edits + "R", price + REROLE))
                    at, price = NEXT[at], price + INSERT
            for to, edits, price in options:
                way = cost + price, place, edits, ending
                best[to] = min(best.get(to, way), way)
        least = min(best.values())[0]
        left = sorted((place, edits, to, cost - least) for to, (cost, place, edits, _) in best.items() if cost - least <= HOPELESS)
        state = tuple((to, cost) for _, _, to, cost in left)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        self.pointers.append({to: (came_from, edits) for to, (_, _, edits, came_from) in best.items()})
        self.moves[number, message] = move = self.numbers[state], least, len(self.pointers) - 1
        return move

    def move(self, number: int, message: int) -> tuple[int, int, int]:
        """The next state, the added cost, and where its pointers stand."""
        return self.moves.get((number, message)) or self._compile(number, message)

    def finish(self, number: int, pointers: array) -> tuple[int, list[str]]:
        """The remaining cost, and the edits at each message with those at the end."""
        cost, _, ending = min((cost + MISSING[to] * INSERT, place, to) for place, (to, cost) in enumerate(self.states[number]))
        edits = ["I" * MISSING[ending]]
        for i in reversed(pointers):
            ending, edit = self.pointers[i][ending]
            edits.append(edit)      # one of few strings, so this holds references only
        return cost, edits[::-1]


class Conversation:
    """One conversation while it streams by."""

    def __init__(self, conv_id: int | None, program: Program):
        self.conv_id, self.program = conv_id, program
        self.state = self.cost = self.illegal = self.seen = self.length = 0
        self.faults = [0] * len(FAULTS)
        self.turns: list[int] = []      # the first, the last and how many
        self.pointers, self.before = array("I"), ""
        self.edits: list[str] | None = None
        self.next_role = "user"

    def judge(self, message: int, turn: int | None) -> None:
        """A message on the first pass."""
        self.state, price, pointer = self.program.move(self.state, message)
        self.cost += price
        self.pointers.append(pointer)
        self.faults[message % len(FAULTS)] += 1
        initial = (INITIALS + " ")[message // len(FAULTS)]
        self.illegal += self.before != "" and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns = [self.turns[0], turn, self.turns[2] + 1]

    def _place(self, turn: int | None, role: str, text: str, edit: str) -> tuple:
        self.length += 1
        self.next_role = "assistant" if role[:1] == "u" else "user"
        return self.length, turn, role, text, edit

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """What becomes of a message on the second pass."""
        if self.edits is None:
            rest, self.edits = self.program.finish(self.state, self.pointers)
            self.cost += rest
        yield from self._edit(self.edits[self.seen], turn, role, text)
        self.seen += 1
        if self.seen == len(self.edits) - 1:
            yield from self._edit(self.edits[-1], None, "", "")

    def _edit(self, edits: str, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        for edit in edits:
            if edit == "I":
                yield self._place(None, self.next_role, "", edit)
            elif edit != "D":
                yield self._place(turn, role if edit == "K" else self.next_role, text, edit)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, tuple | None]]:
    """Each conversation with each of its repaired messages, then once without one."""
    program, current = Program(), None
    for batch in batches:
        for conv_id, again, message, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current, None
                current = Conversation(conv_id, program)
            if again:
                for placed in current.apply(turn, role, text):
                    yield current, placed
            else:
                current.judge(message, turn)
    if current is not None:
        yield current, None


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 10,000 rows and about 4 MB."""
    done, held = [], 0
    for row in rows:
        done.append(row)
        held += size(row)
        if len(done) == 10_000 or held > 4 << 20:
            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done, held = [], 0
    if done:
        yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("edit", pa.string())])
    rows = ((c.conv_id, *placed) for c, placed in _walk(batches) if placed is not None)
    return _batches(rows, schema, lambda row: len(row[4]))


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((name, pa.int64()) for name in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows() -> Iterator[tuple]:
        digest = hashlib.sha256()
        for c, placed in _walk(batches):
            if placed is not None:
                number, _, role, text, _ = placed
                digest.update(f"{chr(10) if number > 1 else ''}{role}:{text}".encode())
                continue
            gaps = c.turns[1] - c.turns[0] + 1 - c.turns[2] if c.turns else 0
            yield c.conv_id, gaps, *c.faults[1:], c.illegal, c.cost, "".join(c.edits), digest.hexdigest()
            digest = hashlib.sha256()

    return _batches(rows(), schema, lambda row: len(row[7]))


def _twice_in_order(conversations: DataFrame) -> DataFrame:
    """Every conversation's messages by turn, first without and then with their texts.

    All windows share the partitioning by conversation, so rows move between tasks once.
    """
    ship_code(conversations.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), text.alias("text")).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(visible == "", 1).when(F.col("repeated"), 2).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    placed = rows.withColumn("repeated", repeated).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))).withColumn("message", kind * len(FAULTS) + fault)
    copies = placed.withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
    return copies.select("conv_id", "again", "message", "turn", F.when(F.col("again"), F.col("role")).alias("role"),
                         F.when(F.col("again"), F.col("text")).alias("text"), "place") \
        .sortWithinPartitions("conv_id", "again", "place").drop("place")


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired messages: ``conv_id``, ``place`` (from 1), ``turn`` (null if inserted),
    ``role``, ``text`` and ``edit`` (K kept, R other role, I inserted). Deleted ones are absent.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    return _twice_in_order(conversations).mapInArrow(
        _repair_batches, "conv_id long, place long, turn long, role string, text string, edit string")


def report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turns (``gaps``), messages by fault, neighbours whose
    roles can't follow each other (``illegal``), the ``cost`` of the repair, its edits in order
    (``audit``), and a SHA-256 digest of the repaired ``role:text`` lines."""
    return _twice_in_order(conversations).mapInArrow(
        _report_batches, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")
