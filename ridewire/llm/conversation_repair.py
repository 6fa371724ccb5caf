"""Put the turns of conversations back into order at the least cost.

Stored conversations lack turns, repeat them, hold blank or cut-off ones or name the wrong
speaker. A sound conversation starts with an optional system turn, then user and assistant
take turns until an assistant turn ends it. Each stored turn can be kept, given another
role or deleted, and empty turns can be inserted; the cheapest edits win.

Only a turn's role and fault decide what it costs, so equal consecutive turns form runs. The
costs of one turn are a small matrix between the four states a conversation can be in, and a
run's costs are a power of it in min-plus algebra (add along a path, take the least path).
Powers of two are computed once and cached. With the costs after each run known, the edits
are read off turn by turn.

The rows of a conversation pass a task one by one in order. It keeps one byte a turn, as
many as the list of edits that it returns, and never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (START, ASSISTANT)
AFTER_ROLE = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
# The user or assistant turn that can follow in each state.
NEXT = (USER, USER, ASSISTANT, USER)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NEVER = 1 << 60

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
ROLES, FAULTS = ("s", "u", "a", ""), (SOUND, TRUNCATED, BLANK, DUPLICATE)
SPACE = r"\x20\x09-\x0D"
BATCH_ROWS, BLOCK = 4_096, 1_024

Costs = tuple[int, int, int, int]


def turn_cost(symbol: int, state: int, edit: str) -> tuple[int, int]:
    """(cost, next state) of an edit of one turn: K keeps it, R gives it the role that fits, D deletes it."""
    role, fault = ROLES[symbol % 4], FAULTS[symbol // 4]
    if edit == "D":
        return DELETE_COST, state
    after = AFTER_ROLE.get((role, state)) if edit == "K" else NEXT[state]
    if after is None or fault in (BLANK, DUPLICATE):
        return NEVER, state
    return (REROLE_COST if edit == "R" else 0) + (TRUNCATED_COST if fault == TRUNCATED else 0), after


def _with_inserts(after: list[int]) -> Costs:
    """Least costs from each state if turns may be inserted first."""
    best = list(after)
    for _ in range(3):
        best = [min(cost, INSERT_COST + best[NEXT[state]]) for state, cost in enumerate(best)]
    return tuple(best)


END: Costs = _with_inserts([0 if state in MAY_END else NEVER for state in range(4)])


@lru_cache(maxsize=None)  # at most 16 symbols and 60 powers
def run_costs(symbol: int, power: int) -> tuple[Costs, ...]:
    """Least cost between every two states over 2**power equal turns, inserts before each included."""
    if power:
        half = run_costs(symbol, power - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    columns = []
    for end in range(4):
        steps = [[turn_cost(symbol, state, edit) for edit in "DKR"] for state in range(4)]
        columns.append(_with_inserts([min([cost for cost, after in options if after == end] + [NEVER]) for options in steps]))
    return tuple(zip(*columns))


def costs_before(symbol: int, length: int, after: Costs) -> Costs:
    """Least costs to the end of the conversation from before a run, given those from after it."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after)) for row in run_costs(symbol, power))
    return after


def _edits(symbols: bytes) -> str:
    """The cheapest edits of a conversation as initials; of equally cheap ones the first in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    blocks = [(symbol, min(BLOCK, length - at)) for symbol, length in runs for at in range(0, length, BLOCK)]
    costs = END
    after_block = []
    for symbol, length in reversed(blocks):
        after_block.append(costs)
        costs = costs_before(symbol, length, costs)
    state, audit = START, []
    for symbol, length in blocks:
        after = [after_block.pop()]
        for _ in range(length):
            after.append(costs_before(symbol, 1, after[-1]))
        while length:
            best, rest = after[length][state], after[length - 1]
            for edit in "DIKR":
                cost, then = (INSERT_COST, NEXT[state]) if edit == "I" else turn_cost(symbol, state, edit)
                if cost + (after[length] if edit == "I" else rest)[then] == best:
                    break
            audit.append(edit)
            state, length = then, length - (edit != "I")
    while state not in MAY_END:
        audit.append("I")
        state = NEXT[state]
    return "".join(audit)


_short_edits = lru_cache(maxsize=100_000)(_edits)


def cheapest_edits(symbols: bytes) -> tuple[str, int]:
    """The edits of a conversation and their cost."""
    cost = END
    for symbol, length in reversed([(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]):
        cost = costs_before(symbol, length, cost)
    return (_short_edits if len(symbols) <= 64 else _edits)(symbols), cost[START]


def _in_order(turns: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by conversation, each conversation's rows together and in order."""
    order = [F.col("conv_id"), *columns, F.col("turn").asc_nulls_first(), "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _plain(turns: DataFrame) -> DataFrame:
    """The four columns that count; a null role or text reads as one space."""
    text = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long"), *text)


def find_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) for every turn: blank, duplicate, truncated or sound, whichever comes first.

    A duplicate has the role and text of an earlier turn of its conversation. A turn is
    truncated if its last character other than white space is no full stop, exclamation or question mark.
    """
    plain = _plain(turns).repartition("conv_id")
    # Rows of a conversation are together already, so numbering the copies moves none of them.
    copy = F.expr("row_number() over (partition by conv_id, role, text order by turn asc nulls first)")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return plain.withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and the cheapest edits.

    Returns conv_id, gaps (turn numbers missing between the least and the greatest), the
    numbers of blank, duplicate and truncated turns, illegal (neighbours whose roles can't
    follow each other), cost, and audit: K for each turn kept, R for one given another role,
    D for one deleted, I for one inserted, in order. Roles are known by their first letter.

    Turns are taken by number, those without one first, then by role and text. Repeated rows
    are duplicates, null roles and texts read as one space, rows without a conv_id form one
    conversation, and an empty table gives an empty result.
    """
    role = F.substring("role", 1, 1)
    place = F.coalesce(*[F.when(role == r, F.lit(i)) for i, r in enumerate(ROLES[:3])], F.lit(3))
    fault = F.coalesce(*[F.when(F.col("fault") == f, F.lit(4 * i)) for i, f in enumerate(FAULTS)])
    ordered = find_faults(turns).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = T.StructType.fromDDL(f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        done = []
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            symbols, numbers, first, last = bytearray(), 0, None, None
            for _, turn, symbol in own:
                symbols.append(symbol)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            faults = [sum(symbols.count(4 * FAULTS.index(fault) + role) for role in range(4)) for fault in counts[1:4]]
            roles = symbols.translate(bytes(b"suax"[i % 4] for i in range(256)))
            legal = sum(roles.count(pair) for pair in (b"su", b"ua", b"au"))
            audit, cost = cheapest_edits(bytes(symbols))
            gaps = last - first + 1 - numbers if numbers else 0
            done.append((conversation, gaps, *faults, len(symbols) - 1 - legal, cost, audit))
            if len(done) >= BATCH_ROWS or len(audit) > 1 << 20:
                yield _batch(done, schema)
                done = []
        yield _batch(done, schema)

    return ordered.select("conv_id", "turn", (place + fault).alias("symbol")).mapInArrow(plan, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema))], names=schema.names)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text of every turn left, in order.

    ``plans`` is the result of ``plan_repairs``. Each task returns the turns of a
    conversation together and by place.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = T.StructType.fromDDL(f"conv_id {kind}, place long, role string, text string")
    own = _plain(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    edits = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        conversation, audit, at, place = None, "", 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                state = NEXT[state]
                yield conversation, place, ("user", "assistant")[state - USER], ""
                at, place = at + 1, place + 1

        state = START
        for batch in batches:
            for conv_id, plan, _, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                done.extend(inserted())
                if plan is not None:  # it comes before the turns
                    conversation, audit, at, place, state = conv_id, plan, 0, 0, START
                    continue
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = NEXT[state] if edit == "R" else AFTER_ROLE[role[:1], state]
                done.append((conversation, place, ("user", "assistant")[state - USER] if edit == "R" else role, text))
                place, size = place + 1, size + len(text)
                if len(done) >= BATCH_ROWS or size > 1 << 24:
                    yield _batch(done, schema)
                    done, size = [], 0
        done.extend(inserted())
        yield _batch(done, schema)

    return _in_order(edits.unionByName(own), F.col("audit").isNull()).mapInArrow(repair, schema)


def hash_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) for the conversations that ``repair_turns`` left turns of.

    The hash covers the lines ``role:text`` in order. It is fed turn by turn, so a
    conversation's texts are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        done = []
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in own:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            done.append((conversation, digest.hexdigest()))
            if len(done) >= BATCH_ROWS:
                yield _batch(done, schema)
                done = []
        yield _batch(done, schema)

    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, schema)
