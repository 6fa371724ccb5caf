"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from ridewire.llm.conversation_repair import FAULTS, ROLES, cheapest_edits, hash_conversations, plan_repairs, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\v\f\r"


def search(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Least (cost, edits) that turn (role initial, fault) pairs into an allowed order, by trying every edit."""

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserts: int) -> tuple[int, str]:
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        fitting = "a" if last == "u" else "u"
        if inserts < 3:
            cost, rest = best(at, fitting, inserts + 1)
            options.append((cost + 2, "I" + rest))
        if at < len(turns):
            role, fault = turns[at]
            cost, rest = best(at + 1, last, 0)
            options.append((cost + 3, "D" + rest))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                cost, rest = best(at + 1, fitting, 0)
                options.append((cost + 2 + extra, "R" + rest))
                if role == fitting or (role == "s" and last == ""):
                    cost, rest = best(at + 1, role, 0)
                    options.append((cost + extra, "K" + rest))
        return min(options) if options else (10**9, "")

    return best(0, "", 0)


def test_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(400):
        turns = []
        while len(turns) < rng.randrange(12):
            turns += [(rng.choice(ROLES), rng.choice(FAULTS))] * rng.choice([1, 1, 2, 5])
        symbols = bytes(ROLES.index(role) + 4 * FAULTS.index(fault) for role, fault in turns)
        edits, cost = cheapest_edits(symbols)
        assert (cost, edits) == search(tuple(turns))


def test_a_run_longer_than_a_block_equals_its_plain_costs():
    users = 3_001
    edits, cost = cheapest_edits(bytes([1]) * users)
    assert len(edits.replace("I", "")) == users
    assert cost == sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in edits) == users + 1


def expected(rows: list[tuple]) -> tuple:
    """Counts, edits and hash of one conversation, straight from the rules."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "sound")
        seen.add((role, text))
    initials = [role[:1] if role[:1] in ("s", "u", "a") else "" for _, role, _ in rows]
    cost, edits = search(tuple(zip(initials, faults)))
    lines, at, last = [], 0, ""
    for edit in edits:
        fitting = "assistant" if last == "u" else "user"
        role, text = (fitting, "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit != "D":
            role = fitting if edit == "R" else role
            last = role[:1]
            lines.append(f"{role}:{text}")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def test_conversations_with_every_fault(spark):
    rng = random.Random(11)
    texts = ["Hello.", "How are you?", "cut off", "Fine!  \n", "", " \t", None, "Ja, gerne. Ünd", "x" * 300_000 + "."]
    roles = ["user", "assistant", "system", "tool", None, ""]
    conversations = {
        c: [(c, rng.choice([None, *range(8)]), rng.choice(roles[:3] if rng.random() < 0.8 else roles), rng.choice(texts), "x") for _ in range(rng.randrange(1, 9))]
        for c in [None, *range(60)]
    }
    conversations[7] = [(7, 3, "user", "Hello.", "x")] * 5  # repeated rows
    turns = spark.createDataFrame([row for rows in conversations.values() for row in rows], SCHEMA)
    plans = plan_repairs(turns)
    hashes = {row["conv_id"]: row["repaired_sha256"] for row in hash_conversations(repair_turns(turns, plans)).collect()}
    found = {row["conv_id"]: (*row[1:], hashes.get(row["conv_id"])) for row in plans.collect()}
    assert found == {c: expected(rows) for c, rows in conversations.items()}


def test_an_empty_table_gives_nothing(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(turns)
    assert plans.count() == 0 and repair_turns(turns, plans).count() == 0
