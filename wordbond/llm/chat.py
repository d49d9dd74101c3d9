"""Repair the order of roles in conversations at the least cost, then render them.

A legal conversation may open with a system turn and then alternates between
user and assistant, user first. For each turn the repair chooses to keep its role,
relabel it, merge it into the turn before it, or put an empty turn in front of it.
Dynamic programming over the four states of that automaton finds the choices
with the lowest total cost. A user or assistant turn is seldom marked wrongly, so
an empty turn in front of it costs less than its relabelling, and only a turn that
says so becomes the system turn.

The table is sorted and dealt to chunks of bounded size, so a conversation of any
length spreads over tasks. A chunk sums up a conversation that crosses its border
as the least costs from each state to each other; these small tables are joined
in order to give every chunk the states in which it starts and ends.

A null or unknown role costs as much to relabel as a system turn in the wrong place. Null texts
are rendered empty. Turns that tie on their number are ordered by role and text;
repeated turns stay and are merged or relabelled like others. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.llm.sharding import numbered
from wordbond.session import materialize

MERGE, RELABEL, INSERT, RELABEL_SPEAKER = 1, 2, 3, 4
TURNS_PER_CHUNK = 4096

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
_LAST = np.array([np.inf, np.inf, 0, 0])  # a conversation ends with a user or an assistant turn
_NEVER = (np.inf, "", None)


def _choice(role: int | None, before: int, after: int) -> tuple[float, str, int | None]:
    """Cost, action and inserted role of the best way to take a turn from one state to another."""
    if after == START or (after == SYSTEM and role != SYSTEM):
        return _NEVER
    relabel = 0 if role == after else RELABEL_SPEAKER if role in (USER, ASSISTANT) else RELABEL
    ways = [(relabel, "relabel" if relabel else "keep", None)] if after in _FOLLOWS[before] else []
    ways += [(relabel + MERGE, "merge", None)] if before == after else []
    ways += [
        (relabel + INSERT, "relabel" if relabel else "keep", empty) for empty in _FOLLOWS[before] if after in _FOLLOWS[empty]
    ]
    return min(ways, key=lambda w: w[0], default=_NEVER)


_CHOICES = {role: [[_choice(role, a, b) for b in range(4)] for a in range(4)] for role in (None, SYSTEM, USER, ASSISTANT)}
_COSTS = {role: np.array([[c[0] for c in row] for row in table]) for role, table in _CHOICES.items()}


def _role(name: str | None) -> int | None:
    name = (name or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else None


def span_costs(roles: list[int | None]) -> np.ndarray:
    """The least cost of a stretch of turns from each state before it to each state after it."""
    total = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _COSTS[role]).min(axis=1)
    return total


def repair(roles: list[int | None], entry: int = START, leave: int | None = None) -> list[tuple[float, str, int | None, int]]:
    """``cost, action, inserted, role`` of each turn on the cheapest legal way between two states."""
    best, steps = np.where(np.arange(4) == entry, 0, np.inf), []
    for role in roles:
        total = best[:, None] + _COSTS[role]
        steps.append(total.argmin(axis=0))
        best = total.min(axis=0)
    state, chosen = int(np.argmin(best + _LAST)) if leave is None else leave, []
    for role, step in zip(reversed(roles), reversed(steps), strict=True):
        before = int(step[state])
        chosen.append((*_CHOICES[role][before][state], state))
        state = before
    return chosen[::-1]


def _stretches(conversations: pd.Series) -> list[tuple[int, int]]:
    """First and last-but-one row of each run of equal conversation ids."""
    keys = conversations.to_numpy()
    changes = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
    return list(zip([0, *changes], [*changes, len(keys)], strict=True))


def _border_costs(turns: pd.DataFrame) -> pd.DataFrame:
    """The costs of the first and the last conversation of a chunk, which may go on outside it."""
    turns = turns.sort_values("row_number")
    roles, stretches = [_role(r) for r in turns["role"]], _stretches(turns["conversation"])
    rows = []
    for start, end in dict.fromkeys((stretches[0], stretches[-1])):
        costs = span_costs(roles[start:end]).ravel().tolist()
        rows.append((turns["conversation"].iloc[start], turns["chunk"].iloc[0], costs))
    return pd.DataFrame(rows, columns=["conversation", "chunk", "costs"])


def _border_states(spans: pd.DataFrame) -> pd.DataFrame:
    """The states in which the best repair of one conversation enters and leaves each of its chunks."""
    spans = spans.sort_values("chunk")
    best, steps = np.array([0, np.inf, np.inf, np.inf]), []
    for costs in spans["costs"]:
        total = best[:, None] + np.reshape(costs, (4, 4))
        steps.append(total.argmin(axis=0))
        best = total.min(axis=0)
    states = [int(np.argmin(best + _LAST))]
    for step in reversed(steps):
        states.append(int(step[states[-1]]))
    states.reverse()
    last = np.arange(len(spans)) == len(spans) - 1
    return pd.DataFrame(
        {"conversation": spans["conversation"], "chunk": spans["chunk"], "entry": states[:-1], "leave": states[1:], "last": last}
    )


def _rendered(text: str | None, action: str, inserted: int | None, role: int, first: bool, last: bool) -> str:
    """The turn's part of the conversation's text; the parts of all turns in order make up the whole."""
    content = (text or "").replace("<|", "< |")  # a text can't open a turn of its own
    if action == "merge":
        opening = "\n"
    else:
        empty = f"<|{ROLES[inserted - 1]}|>\n<|end|>\n" if inserted else ""
        opening = ("" if first else "<|end|>\n") + empty + f"<|{ROLES[role - 1]}|>\n"
    return opening + content + ("<|end|>\n" if last else "")


_OUTPUT = "conversation string, turn long, role string, action string, inserted string, new_role string, cost int, rendered string"


def _repaired_chunk(turns: pd.DataFrame, borders: pd.DataFrame) -> pd.DataFrame:
    turns = turns.sort_values("row_number")
    roles, texts = [_role(r) for r in turns["role"]], turns["text"].tolist()
    known = {b.conversation: b for b in borders.itertuples()}
    rows = []
    for start, end in _stretches(turns["conversation"]):
        border = known.get(turns["conversation"].iloc[start])
        entry, leave, ends = (border.entry, border.leave, border.last) if border else (START, None, True)
        for i, (cost, action, inserted, role) in enumerate(repair(roles[start:end], entry, leave), start):
            part = _rendered(texts[i], action, inserted, role, i == start and entry == START, ends and i == end - 1)
            rows.append((action, ROLES[inserted - 1] if inserted else None, ROLES[role - 1], int(cost), part))
    made = pd.DataFrame(rows, columns=["action", "inserted", "new_role", "cost", "rendered"], index=turns.index)
    return pd.concat([turns[["conversation", "turn", "role"]], made], axis=1)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row for each turn of ``turns`` (``conv_id, turn, role, text``) with its repair.

    ``action`` is keep, relabel or merge, ``inserted`` the role of an empty turn
    put before it, ``new_role`` its role in the result and ``cost`` the price.
    ``rendered`` is its part of the conversation's text, each turn as
    ``<|role|>``, the content and ``<|end|>``. An empty table gives none.
    """
    conv_type = turns.schema["conv_id"].dataType
    # Ids travel as text with a mark in front, so that a null is a value like others.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    slim = turns.select(key.alias("conversation"), F.col("turn").cast("long"), "role", "text")
    rows = numbered(slim, ["conversation", F.col("turn").asc_nulls_last(), "role", "text"])
    rows = rows.withColumn("chunk", F.floor(F.col("row_number") / TURNS_PER_CHUNK).cast("long"))
    costs = rows.drop("text", "turn").groupBy("chunk").applyInPandas(_border_costs, "conversation string, chunk long, costs array<double>")
    states = costs.groupBy("conversation").applyInPandas(
        _border_states, "conversation string, chunk long, entry int, leave int, last boolean"
    )
    borders = materialize(states, "conversation-borders")
    repaired = rows.groupBy("chunk").cogroup(borders.groupBy("chunk")).applyInPandas(_repaired_chunk, _OUTPUT)
    conv_id = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2))).cast(conv_type)
    return repaired.select(conv_id.alias("conv_id"), *repaired.columns[1:])
