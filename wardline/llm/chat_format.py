"""Repair of the order of roles in conversations, at the least cost, and rendering as chat text.

A legal conversation may open with one system turn; then user and assistant
alternate, the user first. Every turn is kept. It may be merged into the turn
before it, given another role, or have an empty turn put before it. Dynamic
programming finds the cheapest repair. Its state is only the last role, so a
conversation can be cut anywhere: each stretch is summed up as a small table of
costs, and even one that fills many partitions is repaired exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

ROLES = ("system", "user", "assistant")
START = "start"
_STATES = (START, *ROLES)
# Which role may follow which; a conversation may end after LAST.
FOLLOWS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = ("user", "assistant")
MERGE, RELABEL, NAME, INSERT = 2, 3, 1, 4  # NAME: a role for a turn that has none of ROLES
_NEVER = 1 << 60


def _steps(role: str | None) -> list[tuple[str, str, int, str]]:
    """All ways to take a turn: state before, role it gets, cost, and the empty turn put before it (or "merge", or "")."""
    found = []
    for state in _STATES:
        for new in ROLES:
            label = 0 if new == role else RELABEL if role in ROLES else NAME
            if new in FOLLOWS[state]:
                found.append((state, new, label, ""))
            if new == state:
                found.append((state, new, label + MERGE, "merge"))
            found += [(state, new, label + INSERT, gap) for gap in FOLLOWS[state] if new in FOLLOWS[gap]]
    return found


_STEPS = {role: _steps(role) for role in (*ROLES, None)}


def _advance(costs: dict[str, int], role: str | None) -> tuple[dict[str, int], dict[str, tuple[str, str]]]:
    """Cheapest cost of each state after a turn, and the state before and the way that lead there."""
    after = dict.fromkeys(_STATES, _NEVER)
    came: dict[str, tuple[str, str]] = {}
    for state, new, cost, way in _STEPS[role if role in ROLES else None]:
        if costs[state] + cost < after[new]:
            after[new], came[new] = costs[state] + cost, (state, way)
    return after, came


def _only(state: str) -> dict[str, int]:
    return {s: 0 if s == state else _NEVER for s in _STATES}


def stretch_costs(roles: list[str | None]) -> list[list[int]]:
    """The cheapest cost of a stretch of turns from every state before it to every state after it."""
    table = []
    for state in _STATES:
        costs = _only(state)
        for role in roles:
            costs, _ = _advance(costs, role)
        table.append([min(costs[s], _NEVER) for s in _STATES])
    return table


def repair(roles: list[str | None], before: str = START, after: str | None = None) -> list[tuple[str, str]]:
    """For each turn its new role, and "merge", the role of an empty turn before it, or "".

    `before` and `after` fix the states around a stretch; with `after` None the conversation ends here.
    """
    costs, trail = _only(before), []
    for role in roles:
        costs, came = _advance(costs, role)
        trail.append(came)
    state = after or min(LAST, key=lambda s: costs[s])
    found = []
    for came in reversed(trail):
        previous, way = came[state]
        found.append((state, way))
        state = previous
    return found[::-1]


def render(role: str, text: str) -> str:
    """A turn as chat text. It lasts until the next role, so merged text simply follows."""
    return f"<|{role}|>\n{text}\n"


def _meeting_states(parts: list[tuple]) -> dict[int, tuple[str, str | None]]:
    """For each partition the state before its first conversation and after its last one, where those go on elsewhere.

    `parts` has (part, first id, last id, whether they are one stretch, costs
    of the first, costs of the last), in order: two small tables per partition.
    """
    stretches: list[tuple[object, int, str, list[list[int]]]] = []
    for part, first, last, one, head, tail in parts:
        stretches.append((first, part, "both" if one else "head", head))
        if not one:
            stretches.append((last, part, "tail", tail))
    before, after = {}, {}
    for _, run in groupby(stretches, key=lambda s: s[0]):
        run, costs, trail = list(run), [0, *[_NEVER] * len(ROLES)], []
        for _, _, _, table in run:
            choices = [min(range(len(_STATES)), key=lambda s, e=end: costs[s] + table[s][e]) for end in range(len(_STATES))]
            costs = [min(costs[s] + table[s][end], _NEVER) for end, s in enumerate(choices)]
            trail.append(choices)
        state = min((_STATES.index(r) for r in LAST), key=lambda s: costs[s])
        for k in range(len(run) - 1, -1, -1):
            _, part, side, _ = run[k]
            if side != "head" and k < len(run) - 1:
                after[part] = _STATES[state]
            state = trail[k][state]
            if side != "tail":
                before[part] = _STATES[state]
    return {part: (before.get(part, START), after.get(part)) for part, *_ in parts}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired and rendered conversations, one row per turn that was there or was put in.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn (nulls last), then role and text. A numbered turn
    that is there twice counts once; equal turns without a number are all kept.
    A null or unknown role gets the cheapest one, a null text is empty.

    Returns conv_id, position (increasing within a conversation), turn (null
    for an empty turn put in), role, action (keep, relabel, merge, insert) and
    rendered. The rendered pieces of a conversation, joined in order, are its
    chat text: a merged turn continues the turn before it.
    """
    rows = turns.select("conv_id", F.col("turn").cast("double").alias("turn"), F.col("role").cast("string").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_last(c) for c in ("conv_id", "turn", "role", "text")]
    # Only a number tells that two equal rows are one turn.
    single = rows.where("turn is not null").distinct().union(rows.where("turn is null"))
    ranged = single.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"))
    stored = write_once(ranged, "turns")
    id_type = stored.schema["conv_id"].dataType.simpleString()

    def ends(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        ids, roles = table.column("conv_id").to_pylist(), table.column("role").to_pylist()
        head = next((k for k, i in enumerate(ids) if i != ids[0]), len(ids))
        tail = next((k for k in range(len(ids), 0, -1) if ids[k - 1] != ids[-1]), 0)
        costs = [stretch_costs(roles[:head]), stretch_costs(roles[tail:])]
        columns = [[table.column("part")[0].as_py()], [ids[0]], [ids[-1]], [head == len(ids)], [costs[0]], [costs[1]]]
        kinds = [pa.int32(), table.schema.field("conv_id").type, table.schema.field("conv_id").type, pa.bool_(), *[pa.list_(pa.list_(pa.int64()))] * 2]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "first", "last", "one", "head", "tail"])

    table_type = "array<array<long>>"
    parts = stored.groupBy("part").applyInArrow(
        ends, f"part int, first {id_type}, last {id_type}, one boolean, head {table_type}, tail {table_type}"
    )
    states = _meeting_states(sorted((tuple(r) for r in parts.collect()), key=lambda r: r[0]))

    def repaired(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        before, after = states[table.column("part")[0].as_py()]
        rows = list(zip(*(table.column(c).to_pylist() for c in ("conv_id", "position", "turn", "role", "text"))))
        out = list(_rendered(rows, before, after))
        kinds = [table.schema.field("conv_id").type, pa.int64(), pa.float64(), pa.string(), pa.string(), pa.string()]
        columns = zip(*out) if out else [[]] * 6
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "position", "turn", "role", "action", "rendered"])

    return stored.groupBy("part").applyInArrow(
        repaired, f"conv_id {id_type}, position long, turn double, role string, action string, rendered string"
    )


def _rendered(rows: list[tuple], before: str, after: str | None) -> Iterator[tuple]:
    """The output rows of one partition; positions are doubled to leave room for turns put in."""
    conversations = [list(run) for _, run in groupby(rows, key=lambda r: r[0])]
    for k, run in enumerate(conversations):
        start = before if k == 0 else START
        end = after if k == len(conversations) - 1 else None
        for (conv_id, position, turn, role, text), (new, way) in zip(run, repair([r[3] for r in run], start, end)):
            if way == "merge":
                yield conv_id, 2 * position, turn, new, "merge", f"{text}\n"
                continue
            if way:
                yield conv_id, 2 * position - 1, None, way, "insert", render(way, "")
            yield conv_id, 2 * position, turn, new, "keep" if new == role else "relabel", render(new, text)
