"""Repair the order of chat roles at minimum cost, then render the chat.

A legal chat is an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Every turn of a chat is either opened
as a message, under its own role or another, or merged into the message before
it; empty messages may be put in between. Dynamic programming over the states
of that automaton (which role spoke last) finds the cheapest repair.

A chat is handled in chunks of turn numbers. For each chunk one pass finds what
it costs to get from any state to any other, a second pass over these small
tables picks the state at every chunk's border, and a third repairs and renders
all chunks side by side. So even one endless chat is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which message may follow which state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: A merge keeps all text in place; a new role changes who said it; an empty message is made up.
MERGE, RELABEL, INSERT = 2, 3, 4
FAR = 1 << 40


def _paths() -> dict[tuple[int, int], tuple[int, ...]]:
    """Shortest way from a state to a message of a role, as the messages opened."""
    found = {(s, t): (t,) for s in NEXT for t in NEXT[s]}
    while more := {
        (s, u): (*way, u) for (s, t), way in found.items() for u in NEXT[t] if (s, u) not in found
    }:
        found |= more
    return found


PATHS = _paths()


def _steps() -> dict[int, list[list[tuple[int, str, tuple[int, ...]]]]]:
    """``steps[role][state before][state after]``: cost, action, empty messages put before."""
    steps = {}
    for role in range(4):
        steps[role] = [[(FAR, "", ())] * 4 for _ in range(4)]
        for (before, after), way in PATHS.items():
            cost = INSERT * (len(way) - 1) + RELABEL * (role != after)
            steps[role][before][after] = (cost, "keep" if role == after else "relabel", way[:-1])
        for state in (SYSTEM, USER, ASSISTANT):
            merged = (MERGE + RELABEL * (role != state), "merge", ())
            steps[role][state][state] = min(merged, steps[role][state][state], key=lambda x: x[0])
    return steps


STEPS = _steps()


def closing(state: int) -> tuple[int, ...]:
    """Empty messages that make a chat in this state end with the assistant."""
    return () if state == ASSISTANT else PATHS[state, ASSISTANT]


def repair(roles: list[int], entry: int, leave: int | None = None) -> tuple[int, list[tuple[int, str, tuple[int, ...]]]]:
    """The cheapest repair of turns with these roles, from state ``entry``.

    Ends in state ``leave``, or, with None, ends the chat. Returns the cost and
    for each turn the role of its message, the action, and the roles of the
    empty messages put before it. Among equal costs the earlier role in
    ``ROLES`` wins.
    """
    costs, back = [FAR] * 4, []
    costs[entry] = 0
    for role in roles:
        best = [min((costs[s] + STEPS[role][s][t][0], s) for s in range(4)) for t in range(4)]
        back.append([s for _, s in best])
        costs = [c for c, _ in best]
    ends = [(c + (INSERT * len(closing(s)) if leave is None else FAR * (s != leave)), s) for s, c in enumerate(costs)]
    cost, state = min(ends)
    out = []
    for role, froms in zip(reversed(roles), reversed(back), strict=True):
        before = froms[state]
        out.append((state, *STEPS[role][before][state][1:]))
        state = before
    return cost, out[::-1]


def chunk_costs(roles: list[int]) -> list[int]:
    """Cost from each state (row) to each state through these turns, 16 numbers."""
    return [repair(roles, s, t)[0] for s in range(4) for t in range(4)]


def borders(chunks: list[list[int]]) -> list[int]:
    """The state at the start of every chunk of one chat, then that at its end."""
    costs, back = [0, FAR, FAR, FAR], []
    for table in chunks:
        best = [min((costs[s] + table[4 * s + t], s) for s in range(4)) for t in range(4)]
        back.append([s for _, s in best])
        costs = [c for c, _ in best]
    state = min((c + INSERT * len(closing(s)), s) for s, c in enumerate(costs))[1]
    states = [state]
    for froms in reversed(back):
        states.append(froms[states[-1]])
    return states[::-1]


def _message(role: int, text: str) -> str:
    return f"<|im_start|>{ROLES[role]}\n{text}"


CLOSE = "<|im_end|>\n"


def render(turns: list[tuple[int, str | None]], entry: int, leave: int, last: bool) -> list[tuple[str, str, str]]:
    """``(new role, action, fragment)`` for turns of ``(role, text)``.

    The fragments of a chat in turn order are the rendered chat. Marker-like
    strings inside a text are broken up, so no text can open or close a message.
    """
    plan = repair([role for role, _ in turns], entry, leave)[1]
    out, is_open = [], entry != START
    for (_, text), (role, action, empty) in zip(turns, plan, strict=True):
        text = (text or "").replace("<|im_", "<| im_")
        if action == "merge":
            fragment = "\n" + text
        else:
            fragment = CLOSE * is_open + "".join(_message(r, "") + CLOSE for r in empty) + _message(role, text)
        out.append([ROLES[role], action, fragment])
        is_open = True
    if last:
        out[-1][2] += CLOSE + "".join(_message(r, "") + CLOSE for r in closing(leave))
    return [tuple(x) for x in out]


def _by_group(df: DataFrame, keys: int, per_group: Callable[[tuple, list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``per_group(key, rows)`` to runs of equal first ``keys`` columns of a sorted table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        out = []
        for key, group in groupby(rows, key=lambda r: r[:keys]):
            out += per_group(key, list(group))
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=target)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=target)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))
    names = target.names
    return df.mapInArrow(run, schema)


def repair_chats(conversations: DataFrame, chunk_turns: int = 512) -> DataFrame:
    """Repair and render all chats; one row per turn.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, turn, role,
    new_role, action`` (keep, relabel or merge) and ``rendered``, the turn's
    part of the rendered chat. Parts joined in order of ``turn, role, text``
    are the whole chat.

    Rows repeated exactly count once. Rows that share a turn number are put in
    order of role and text. Roles are read without regard to case and outer
    spaces; a null or unknown role can become any role at the price of a
    relabel. A null text is empty. A row without ``conv_id`` is a chat of its
    own, and a null ``turn`` comes first.
    """
    role = F.lower(F.trim(F.col("role")))
    code = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLES[1:]]), role), F.lit(0)).cast("int")
    turns = (
        conversations.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("lone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0))
        .withColumn("chunk", F.coalesce(F.floor(F.col("turn") / chunk_turns), F.lit(-(1 << 62))).cast("long"))
        .withColumn("code", code)
    )
    kind = conversations.schema["conv_id"].dataType.simpleString()
    kind_turn = conversations.schema["turn"].dataType.simpleString()
    chat, part = ["conv_id", "lone"], ["conv_id", "lone", "chunk"]
    order = ["turn", "role", "text"]
    costs = _by_group(
        turns.repartition(*part).sortWithinPartitions(*part, *order).select(*part, "code"),
        3,
        lambda key, rows: [(*key, chunk_costs([r[3] for r in rows]))],
        f"conv_id {kind}, lone long, chunk long, costs array<long>",
    )

    def cut(key, rows):
        states = borders([r[3] for r in rows])
        return [(*r[:3], *ends, k == len(rows) - 1) for k, (r, ends) in enumerate(zip(rows, pairwise(states), strict=True))]

    ends = _by_group(
        costs.repartition(*chat).sortWithinPartitions(*part),
        2,
        cut,
        f"conv_id {kind}, lone long, chunk long, entry int, leave int, last boolean",
    ).withColumnsRenamed({c: f"of_{c}" for c in part})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in part]
    whole = turns.join(ends, same).select(*part, *order, "code", "entry", "leave", "last")

    def rendered(key, rows):
        done = render([(r[6], r[5]) for r in rows], *rows[0][7:])
        return [(key[0], r[3], r[4], *d) for r, d in zip(rows, done, strict=True)]

    return _by_group(
        whole.repartition(*part).sortWithinPartitions(*part, *order),
        3,
        rendered,
        f"conv_id {kind}, turn {kind_turn}, role string, new_role string, action string, rendered string",
    )
