"""Format conversations with a legal order of turns.

A legal conversation opens with at most one system message; user and assistant
then alternate, the user first. Each stored turn is read by an automaton that
may keep it, give it another role, merge it into the message before, or insert
an empty message first. Dynamic programming picks the cheapest repair of the
whole conversation.

Turns are spread by range, so a conversation of any length may lie in several
partitions. Each partition sums up its turns as a table of costs between states;
these small tables fix the states at the partition borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import checkpoint_df

ROLES = ("system", "user", "assistant")
#: States are the role of the last message, and the beginning.
BEGIN = 3
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1
FAR = 1 << 40
SCHEMA = "conv_id long, turn long, role string, new_role string, repair string, cost long, rendered string"


def _moves() -> tuple[np.ndarray, list[list[tuple[str, int | None]]]]:
    """Cost of each move by role read, old and new state, and what it does.

    A role outside the three (index 3) costs little to name.
    """
    follows = {(BEGIN, 0), (BEGIN, 1), (0, 1), (1, 2), (2, 1)}
    cost = np.full((4, 4, 4), FAR, np.int64)
    act = [[("", None)] * 4 for _ in range(4)]
    for old in range(4):
        for new in range(3):
            if (old, new) in follows:
                price, act[old][new] = 0, ("keep", None)
            elif old == new:
                price, act[old][new] = MERGE, ("merge", None)
            else:
                between = [r for r in range(3) if (old, r) in follows and (r, new) in follows]
                if not between:
                    continue
                price, act[old][new] = INSERT, ("insert", between[-1])
            for role in range(4):
                cost[role, old, new] = price + (0 if role == new else NAME if role == 3 else RELABEL)
    return cost, act


COST, ACT = _moves()


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Costs over two stretches in a row."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), FAR)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Runs of one conversation within each batch; a run may go on in the next batch."""
    for batch in batches:
        key = batch.column(0).fill_null(-(2**63)).to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if hi > lo:
                yield batch.column(0)[lo].as_py(), batch.slice(lo, hi - lo)


def _role_ids(rows: pa.RecordBatch) -> list[int]:
    return [ROLES.index(r) if r in ROLES else 3 for r in rows.column(2).to_pylist()]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost tables of a partition's first and last conversation; only these can reach past it."""
    held: list[tuple[int | None, np.ndarray]] = []
    for conv, rows in _segments(batches):
        if not held or held[-1][0] != conv:
            held = [*held[:1], (conv, np.where(np.eye(4, dtype=bool), 0, FAR))]
        total = held[-1][1]
        for role in _role_ids(rows):
            total = _join(total, COST[role])
        held[-1] = conv, total
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([part] * len(held), pa.int64()), pa.array(range(len(held)), pa.int64()),
            pa.array([c for c, _ in held], pa.int64()), pa.array([t.ravel().tolist() for _, t in held], pa.list_(pa.int64())),
        ],
        names=["part", "place", "conv_id", "costs"],
    )


def border_states(stretches: list[tuple[int, int | None, np.ndarray]]) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """State before each stretch and after it; the latter is None where the conversation ends.

    ``stretches`` are (partition, conversation, costs) in order.
    """
    out, at = {}, 0
    while at < len(stretches):
        to = at + 1
        while to < len(stretches) and stretches[to][1] == stretches[at][1]:
            to += 1
        reach = [np.where(np.arange(4) == BEGIN, 0, FAR)]
        for _, _, costs in stretches[at:to]:
            reach.append((reach[-1][:, None] + costs).min(axis=0))
        state = int(reach[-1].argmin())
        for i in range(to - 1, at - 1, -1):
            before = int((reach[i - at] + stretches[i][2][:, state]).argmin())
            out[stretches[i][0], stretches[i][1]] = before, None if i == to - 1 else state
            state = before
        at = to
    return out


def _repaired(roles: list[int], before: int, after: int | None) -> list[int]:
    """Cheapest state after each turn, between the given border states."""
    reach, came = np.where(np.arange(4) == before, 0, FAR), []
    for role in roles:
        step = reach[:, None] + COST[role]
        came.append(step.argmin(axis=0))
        reach = np.minimum(step.min(axis=0), FAR)
    state = int(reach.argmin()) if after is None else after
    out = []
    for back in reversed(came):
        out.append(state)
        state = int(back[state])
    return out[::-1]


def format_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Repair the order of roles and render every conversation.

    ``turns`` has conv_id, turn, role and text. Each of its rows gives one row:
    the new role, the repair (``keep``, ``merge`` or ``insert`` an empty message
    before), its cost, and the piece of the rendered conversation. The pieces of
    a conversation in order of turn, role and text are its full text. A null
    role or turn counts as unknown and comes first, a null text as empty; rows
    with a null conv_id form one conversation; repeated rows are merged turns.
    """
    keys = ["conv_id", "turn", "role", "text"]
    stored = checkpoint_df(
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartitionByRange(*keys).sortWithinPartitions(*keys)
    )
    found = stored.mapInArrow(_summaries, "part long, place long, conv_id long, costs array<long>").collect()
    ordered = sorted(found, key=lambda r: (r["part"], r["place"]))
    borders = border_states([(r["part"], r["conv_id"], np.array(r["costs"]).reshape(4, 4)) for r in ordered])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def conversations() -> Iterator[tuple[int | None, list[pa.RecordBatch]]]:
            conv, held = None, []
            for key, rows in _segments(batches):
                if held and key != conv:
                    yield conv, held
                    held = []
                conv = key
                held.append(rows)
            if held:
                yield conv, held

        for conv, held in conversations():
            before, after = borders.get((part, conv), (BEGIN, None))
            roles = [r for rows in held for r in _role_ids(rows)]
            states = _repaired(roles, before, after)
            done = 0
            for rows in held:
                out = []
                for text in rows.column(3).to_pylist():
                    old, new = states[done - 1] if done else before, states[done]
                    repair, inserted = ACT[old][new]
                    piece = "\n" if repair == "merge" else "" if old == BEGIN else closing
                    if inserted is not None:
                        piece += opening.format(role=ROLES[inserted]) + closing
                    if repair != "merge":
                        piece += opening.format(role=ROLES[new])
                    done += 1
                    last = closing if done == len(states) and after is None else ""
                    out.append((ROLES[new], repair, int(COST[roles[done - 1], old, new]), piece + (text or "") + last))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], *(pa.array(c) for c in zip(*out))], names=[c.split()[0] for c in SCHEMA.split(", ")]
                )

    return stored.mapInArrow(render, SCHEMA)
