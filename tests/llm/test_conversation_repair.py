"""Conversation repair against a search through all edits. All chat turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def _cheapest(rows):
    """The report of one conversation, by trying every sequence of edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = VISIBLE.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        follows, name = ("a", "assistant") if last == "u" else ("u", "user")
        if inserted < 3:
            cost, edits, lines = best(i, follows, inserted + 1)
            found.append((cost + 5, "I" + edits, (name + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, lines = best(i + 1, last, 0)
            found.append((cost + 2, "D" + edits, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                if role[:1] == follows or (last, role[:1]) == ("", "s"):
                    cost, edits, lines = best(i + 1, role[:1], 0)
                    found.append((cost + extra, "K" + edits, (f"{role}:{text}", *lines)))
                cost, edits, lines = best(i + 1, follows, 0)
                found.append((cost + extra + 1, "R" + edits, (f"{name}:{text}", *lines)))
        return min(found, default=(10**6, "", ()))

    cost, edits, lines = best(0, "", 0)
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _rows():
    rng = random.Random(3)
    roles = ["system", "user", "assistant", "user", "assistant", "", "tool", None]
    texts = ["a.", "b", "c?", " ", "", "d!\n", "e", "f.", "g.", None]
    rows = [(i, rng.choice([None, 0, 1, 2, 3, 4, 5, 9]), rng.choice(roles), rng.choice(texts), i)
            for i in range(1500) for _ in range(rng.randint(1, 9))]
    # Roles that leave it open until the end which messages are the user's.
    rows += [(2000, i, "system", f"{i}.", 0) for i in range(31)]
    return rows + [(None, 1, "user", "a.", 0), (None, 2, "assistant", "b.", 0)]


def test_repairs_are_the_cheapest(spark):
    from campaign_warehouse.llm.conversation_repair import repair, report

    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in _rows():
        conversations[conv_id].append((turn, role or "", text or ""))
    table = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in report(table).collect()}
    want = {i: _cheapest(rows) for i, rows in conversations.items()}
    assert {i: (got.get(i), w) for i, w in want.items() if got.get(i) != w} == {}
    lines = defaultdict(list)
    for r in repair(table).orderBy("conv_id", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert all(hashlib.sha256("\n".join(lines[i]).encode()).hexdigest() == w[-1] for i, w in want.items())
    assert report(table.limit(0)).count() == repair(table.limit(0)).count() == 0


def test_a_long_conversation_streams_over_many_batches(spark):
    from campaign_warehouse.llm.conversation_repair import report

    # Every thousandth message is missing, so its neighbours have the same role.
    table = spark.range(60_000).where("id % 1000 <> 999").selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('text ', id, '.') AS text")
    row = report(table).first()
    assert (row["gaps"], row["illegal"], row["duplicate"], row["truncated"]) == (59, 59, 0, 0)
    # A message without an answer goes for 2, which is cheaper than any answer.
    assert row["cost"] == 2 * 60 and row["audit"].count("D") == 60 and len(row["audit"]) == 59_940
