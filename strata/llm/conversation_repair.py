"""Repair of conversations whose turns went missing, doubled, broke off or changed their role.

A repaired conversation is empty or has an optional system turn, then pairs of a user and an assistant turn. Edits
are letters: K keeps a turn, R gives it another role, D deletes it and I inserts an empty one.

What a conversation needs depends only on its turns' roles and faults, one symbol each: its signature. All different
signatures form one automaton that shares endings: a node is an ending that any of them has. Each node gets, once for
all conversations and for each state of the grammar, the least cost of repairing that ending and the first edit of
the best way to do so; the node of the next shorter ending has the rest. Sorted by their endings, signatures that share a
node are neighbours, so a task holds the nodes of one signature at a time.

Turns are never gathered: a conversation's turns pass through its task in order, and only their symbols, a byte each,
are held. So a conversation may be much longer than memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1

# Symbols of a signature: a turn that must go; the initials of roles; the same in capitals for turns that break off.
MUST_GO = "x"
OTHER_ROLE = "o"

# The grammar: state 0 is the start, 1 follows a system turn, 2 a user turn and 3 an assistant turn.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL_STATES = (0, 3)
NO_WAY = 1 << 60

NOTHING_SHA256 = hashlib.sha256().hexdigest()

#: For each state the least cost, and the first edits: insertions before the next turn, then that turn's own.
Node = tuple[tuple[int, str], ...]


def _with_insertions(costs: list[tuple[int, str]]) -> Node:
    """Also allow turns to be inserted first; two can be needed at most."""
    for _ in range(3):
        for state in range(4):
            for role in "ua":
                after = NEXT_STATE.get((state, role))
                if after is not None:
                    cost, edits = costs[after]
                    costs[state] = min(costs[state], (cost + INSERT_COST, "I" + edits))
    return tuple(costs)


END: Node = _with_insertions([(0 if state in FINAL_STATES else NO_WAY, "") for state in range(4)])


@lru_cache(maxsize=100_000)
def _longer(symbol: str, relative: tuple[int, ...]) -> Node:
    """The node of an ending with one more turn in front; `relative` are the costs of the shorter ending."""
    truncated = TRUNCATED_COST if symbol.isupper() else 0
    costs = []
    for state in range(4):
        ways = [(relative[state] + DELETE_COST, "D")]
        if symbol != MUST_GO:
            for role in "sua":
                after = NEXT_STATE.get((state, role))
                if after is not None and role == symbol.lower():
                    ways.append((relative[after] + KEEP_COST + truncated, "K"))
                elif after is not None and role != "s":
                    ways.append((relative[after] + ROLE_COST + truncated, "R"))
        costs.append(min(ways))
    return _with_insertions(costs)


def _next_role(state: int) -> str:
    """The role of a turn that is inserted or changed there: the only one allowed besides a system turn."""
    return "a" if state == 2 else "u"


def _walk(edits: str, state: int, symbol: str) -> int:
    """The grammar's state after the edits of one turn."""
    for edit in edits:
        if edit != "D":
            role = symbol.lower() if edit == "K" else _next_role(state)
            state = NEXT_STATE[state, role]
    return state


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """signature, cost and edits (the first in ASCII order of the cheapest) for each of the different signatures."""

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes, costs = "", [END], array("q", [0])  # by length of the ending; a node's costs are added to its total here
        for batch in batches:
            found = []
            for ending in batch.column("backwards").to_pylist():
                shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, ending)))
                del nodes[shared + 1 :], costs[shared + 1 :]
                for symbol in ending[shared:]:
                    least = min(cost for cost, _ in nodes[-1])
                    costs.append(costs[-1] + least)
                    nodes.append(_longer(symbol, tuple(min(cost - least, NO_WAY) for cost, _ in nodes[-1])))
                last, state, edits = ending, 0, []
                for node, symbol in zip(reversed(nodes[1:]), reversed(ending)):
                    edits.append(node[state][1])
                    state = _walk(edits[-1], state, symbol)
                edits.append(END[state][1])
                found.append((ending[::-1], costs[-1] + nodes[-1][0][0], "".join(edits)))
            columns = zip(*found, strict=True)
            kinds = (pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["signature", "cost", "edits"])

    endings = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    endings = endings.repartitionByRange("backwards").sortWithinPartitions("backwards")
    return endings.mapInArrow(solve, "signature string, cost long, edits string")


def _symbols(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, content (a digest of the text), fault and the signature's symbol of each turn."""
    text, blank = F.coalesce("text", F.lit("")), r"[^\x20\x09-\x0D]"
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("content"),
        F.when(~text.rlike(blank), "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )
    # Spreads by conversation once; the turns that agree are neighbours in it, so no window holds them all.
    same = Window.partitionBy("conv_id", "role", "content").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1)
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("copy"), "duplicate").otherwise(F.col("fault"))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    symbol = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)
    return rows.select("conv_id", "turn", "role", "content", fault.alias("fault"), symbol.alias("symbol"), initial.alias("initial"))


def _grouped(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[bool, tuple]]:
    """The rows of a stream sorted by conv_id, and for each whether it begins a conversation."""
    first, last = True, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
            yield first or row[0] != last, row
            first, last = False, row[0]


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `size` characters of their last column."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += 50 + len(row[-1] or "")
        if characters > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def diagnose(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its signature.

    `conversations` has conv_id, turn, role and text. Turns count in order of `turn`, nulls first; those of one number in
    order of role and a digest of the text. A turn has one fault at most: blank (no text), else duplicate (an earlier turn has its role
    and text), else truncated (doesn't end in . ! or ?). Null roles and texts are read as empty ones. Returns conv_id, gaps
    (missing numbers between the smallest and largest turn), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow each other) and signature.
    """
    schema = pa.schema([(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal")] + [("signature", pa.string())])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> Iterator[tuple]:
            conv_id, symbols = None, None
            for new, (row_id, turn, fault, symbol, initial) in _grouped(batches, ["conv_id", "turn", "fault", "symbol", "initial"]):
                if new:
                    if symbols is not None:
                        yield conv_id, missing, *faults.values(), illegal, symbols.decode()
                    conv_id, symbols, missing, illegal, last_turn, before = row_id, bytearray(), 0, 0, None, None
                    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                if turn is not None:
                    missing += 0 if last_turn is None else max(0, turn - last_turn - 1)
                    last_turn = turn
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                symbols += symbol.encode()
            if symbols is not None:
                yield conv_id, missing, *faults.values(), illegal, symbols.decode()

        yield from _in_batches(finished(), schema)

    rows = _symbols(conversations).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "content")
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "fault", "symbol", "initial")
    kinds = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
    return rows.mapInArrow(summarise, kinds)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The diagnosis of each conversation with the cost and the edits of its cheapest repair."""
    found = diagnose(conversations).checkpoint()
    return found.join(cheapest_edits(found.select("signature")), "signature").drop("signature").checkpoint()


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new after the edits of `plan_repairs`: conv_id, position (from 0), edit, role and text.

    The rows of a conversation are neighbours and in order. A conversation without remaining turns has no row.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    names = {"u": "user", "a": "assistant"}

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            edits, at, position, state, conv_id = "", 0, 0, 0, None
            for new, (row_id, own_edits, role, text) in _grouped(batches, ["conv_id", "edits", "role", "text"]):
                if new:  # the plan comes first
                    yield from insertions(edits, at, position, state, conv_id)
                    edits, at, position, state, conv_id = own_edits, 0, 0, 0, row_id
                    continue
                while True:
                    letter = edits[at]
                    at += 1
                    if letter == "D":
                        break
                    given = role if letter == "K" else names[_next_role(state)]
                    yield conv_id, position, letter, given, "" if letter == "I" else text
                    state, position = NEXT_STATE[state, given[0]], position + 1
                    if letter != "I":
                        break
            yield from insertions(edits, at, position, state, conv_id)

        def insertions(edits: str, at: int, position: int, state: int, conv_id: int | None) -> Iterator[tuple]:
            for position in range(position, position + len(edits) - at):
                role = _next_role(state)
                yield conv_id, position, "I", names[role], ""
                state = NEXT_STATE[state, role]

        yield from _in_batches(turns(), schema)

    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast("string").alias("edits"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"),
    )
    heads = plans.select("conv_id", "edits")
    rows = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("edits").isNull(), F.col("turn").asc_nulls_first(), "role", "content")
    kinds = "conv_id long, position long, edit string, role string, text string"
    return rows.select("conv_id", "edits", "role", "text").mapInArrow(edit, kinds)


def repair_report(conversations: DataFrame) -> DataFrame:
    """For each conversation its diagnosis, the cost and letters (audit) of its cheapest repair, and a SHA-256 digest of
    the repaired turns as lines `role:text`."""
    plans = plan_repairs(conversations)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            conv_id, state = None, None
            for new, (row_id, role, text) in _grouped(batches, ["conv_id", "role", "text"]):
                if new:
                    if state:
                        yield conv_id, state.hexdigest()
                    conv_id, state = row_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if state:
                yield conv_id, state.hexdigest()

        yield from _in_batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    repaired = repaired_turns(conversations, plans).select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
    repaired = repaired.withColumnRenamed("conv_id", "repaired_id")
    joined = plans.join(repaired, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    return joined.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("repaired_sha256", F.lit(NOTHING_SHA256)).alias("repaired_sha256"),
    )
