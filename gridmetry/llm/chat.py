"""Repair the order of roles in conversations, then render them as chat text.

A legal conversation is an optional system turn, then user and assistant turns
in alternation, the last one by the assistant.  Each turn can be kept, merged
into the turn before it, given another role, or preceded by empty turns.
Dynamic programming over the automaton of legal orders finds the cheapest
repair of a whole conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridmetry.session import cut_lineage

ROLES = ("system", "user", "assistant")
#: States: the role of the last repaired turn, or none yet.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0

TURN_OPENS, TURN_CLOSES = "<|{role}|>\n", "\n<|end|>\n"

#: An action: (is merged, role of the turn, roles of the empty turns before it).
Action = tuple[bool, int, tuple[int, ...]]


@lru_cache(maxsize=None)
def moves(role: int) -> dict[tuple[int, int], tuple[float, Action]]:
    """The cheapest action for a turn of ``role`` (0: unknown) between two states."""
    best: dict[tuple[int, int], tuple[float, Action]] = {}

    def offer(a: int, b: int, cost: float, action: Action) -> None:
        if cost < best.get((a, b), (math.inf,))[0]:
            best[a, b] = (cost, action)

    for a in range(4):
        if a != START:
            offer(a, a, MERGE + RELABEL * (role != a), (True, a, ()))
        for n in range(3):
            for empty in product((SYSTEM, USER, ASSISTANT), repeat=n):
                path = (a, *empty)
                if all(y in NEXT[x] for x, y in zip(path, path[1:], strict=False)):
                    for b in NEXT[path[-1]]:
                        offer(a, b, INSERT * n + RELABEL * (role != b), (False, b, empty))
    return best


#: What it costs to end after each state: a last question gets an empty answer.
ENDS = {START: math.inf, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0.0}


def costs(roles: list[int], start: int) -> list[dict[int, tuple[float, int]]]:
    """Per turn, the cheapest cost of each state after it and the state before."""
    layers, now = [], {start: 0.0}
    for r in roles:
        layer: dict[int, tuple[float, int]] = {}
        for (a, b), (cost, _) in moves(r).items():
            if a in now and now[a] + cost < layer.get(b, (math.inf,))[0]:
                layer[b] = (now[a] + cost, a)
        layers.append(layer)
        now = {b: c for b, (c, _) in layer.items()}
    return layers


def repair(roles: list[int], start: int, end: int | None) -> list[Action]:
    """The cheapest actions from state ``start`` to ``end``, or to a legal end."""
    layers = costs(roles, start)
    last = layers[-1]
    state = end if end is not None else min(last, key=lambda b: (last[b][0] + ENDS[b], -b))
    actions = []
    for role, layer in zip(reversed(roles), reversed(layers), strict=True):
        before = layer[state][1]
        actions.append(moves(role)[before, state][1])
        state = before
    return actions[::-1]


RENDERED = [
    T.StructField("piece", T.LongType()),
    *(T.StructField(name, T.StringType()) for name in ("turn_role", "action", "rendered")),
]


def _borders(turns: DataFrame) -> dict[int, tuple[int, int | None]]:
    """For partitions cut inside a conversation: the state at their start, and
    the one at their end where the conversation goes on.

    Each partition reports the cost of every pair of states over its first and
    its last conversation, so two small rows per partition are collected.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, edges = TaskContext.get().partitionId(), []
        for batch in batches:
            for conv, role in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not edges or edges[-1][0] != conv:
                    if len(edges) == 2:
                        edges.pop()
                    edges.append((conv, {a: {a: 0.0} for a in range(4)}))
                table = edges[-1][1]
                for a, now in table.items():
                    after: dict[int, float] = {}
                    for (x, y), (cost, _) in moves(role).items():
                        if x in now:
                            after[y] = min(after.get(y, math.inf), now[x] + cost)
                    table[a] = after
        rows = [(part, n, conv, a, b, c) for n, (conv, t) in enumerate(edges) for a, now in t.items() for b, c in now.items()]
        yield _batch(rows, ["part", "n", "conv", "a", "b", "cost"], [pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.float64()])

    found: dict[tuple[int, int], tuple[str, dict]] = {}
    rows = turns.mapInArrow(summarise, "part int, n int, conv string, a int, b int, cost double").collect()
    for r in rows:
        found.setdefault((r.part, r.n), (r.conv, {}))[1][r.a, r.b] = r.cost
    chains: list[tuple[str, list[tuple[int, dict]]]] = []
    for (part, _), (conv, table) in sorted(found.items(), key=lambda x: x[0]):
        if chains and chains[-1][0] == conv:
            chains[-1][1].append((part, table))
        else:
            chains.append((conv, [(part, table)]))
    borders: dict[int, tuple[int, int | None]] = {}
    for _, chain in chains:
        if len(chain) < 2:
            continue
        now, layers = {START: 0.0}, []
        for _, table in chain:
            layer: dict[int, tuple[float, int]] = {}
            for (a, b), cost in table.items():
                if a in now and now[a] + cost < layer.get(b, (math.inf,))[0]:
                    layer[b] = (now[a] + cost, a)
            layers.append(layer)
            now = {b: c for b, (c, _) in layer.items()}
        state = min(now, key=lambda b: (now[b] + ENDS[b], -b))
        goes_on = False
        for n, ((part, _), layer) in reversed(list(enumerate(zip(chain, layers, strict=True)))):
            before = layer[state][1]
            # Another conversation may end in the partition where this one begins.
            enters, leaves = borders.get(part, (START, None))
            borders[part] = (before if n else enters, state if goes_on else leaves)
            state, goes_on = before, True
    return borders


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) with legal role orders.

    Returns conv_id, turn, piece, turn_role, action and rendered.  Joining a
    conversation's ``rendered`` texts by ``piece`` gives its chat text.  Pieces
    follow the input's turns, so even a conversation that holds most of the
    table is never put into one row: action is keep, merge (continues the turn
    before), relabel (has another role now), merge+relabel, insert (an empty
    turn) or end; the last two have no ``turn``.

    Turns are ordered by turn, then role and text; repeated ones are merged.
    Roles other than system, user and assistant, null ones too, are relabelled.
    Null texts are empty.  Turns with a null conv_id form one conversation.
    """
    role = F.lower(F.trim(F.coalesce("role", F.lit(""))))
    number = F.array_position(F.array(*map(F.lit, ROLES)), role).cast("int")
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = turns.select(
        "conv_id", "turn", number.alias("_role"), F.coalesce("text", F.lit("")).alias("text"), key.alias("_conv"),
        F.monotonically_increasing_id().alias("_row"),
    )
    order = ["_conv", F.col("turn").asc_nulls_last(), "_role", "text", "_row"]
    spark = turns.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = cut_lineage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_row"))
    borders = _borders(ordered.select("_conv", "_role"))
    schema = T.StructType([ordered.schema["conv_id"], ordered.schema["turn"], *RENDERED])
    kinds = list(to_arrow_schema(schema).types)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        enters, leaves = borders.get(part, (START, None))
        held: list[tuple] = []
        state, piece = enters, part << 33

        def finish(rows: list[tuple], last: bool) -> Iterator[tuple]:
            nonlocal piece, state
            end = leaves if last else None
            actions = repair([r[2] for r in rows], state, end)
            for (conv, turn, role, text, _), (merged, now, empty) in zip(rows, actions, strict=True):
                for e in empty:
                    yield conv, None, piece, ROLES[e - 1], "insert", _open(e, state)
                    piece, state = piece + 1, e
                did = "+".join(["merge"] * merged + ["relabel"] * (role != now)) or "keep"
                yield conv, turn, piece, ROLES[now - 1], did, ("\n" if merged else _open(now, state)) + text
                piece, state = piece + 1, now
            if end is None:
                for e in {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}[state]:
                    yield rows[0][0], None, piece, ROLES[e - 1], "insert", _open(e, state)
                    piece, state = piece + 1, e
                yield rows[0][0], None, piece, ROLES[state - 1], "end", TURN_CLOSES
                piece, state = piece + 1, START

        out: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[-1][4] != row[4]:
                    out.extend(finish(held, False))
                    held = []
                held.append(row)
            if len(out) > 5000:
                yield _batch(out, schema.names, kinds)
                out = []
        if held:
            out.extend(finish(held, True))
        yield _batch(out, schema.names, kinds)

    return ordered.mapInArrow(render, schema)


def _open(role: int, state: int) -> str:
    return (TURN_CLOSES if state != START else "") + TURN_OPENS.format(role=ROLES[role - 1])


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
