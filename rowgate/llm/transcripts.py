"""Chat turns recovered from plain transcripts by a hidden Markov model over their lines.

A line's state is its speaker's role and whether it begins a turn. What is observed of a line
is its speaker marker (a known name, a new or repeated other name, or none), whether a blank
line precedes it, and its rough length. The model is counted from transcripts with known
roles; Viterbi's algorithm then finds the likeliest roles of all lines of a transcript.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import str_texts

ROLES = ("system", "user", "assistant")
#: Names that speakers of a role go by.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "response"),
}
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in NAMES[role]}
_MARKER = re.compile(r"[\s#*\[<|>(-]{0,8}([^\W\d_][\w .-]{0,30}?)(?:\s*[*\])|>]{0,4}\s*:\s*\**|[\])|>]{1,4})(?:\s+|$)")
#: Marker kinds: no marker, a role's name, a name not met before, the last name again, another.
KINDS = 4 + len(ROLES)
FEATURES = KINDS * 2 * 3
STATES = 2 * len(ROLES)


def observe(lines: list[str]) -> tuple[list[int], list[int]]:
    """The observation of each line and where its text begins after a marker."""
    seen, ends, names, last, blank = [], [], set(), None, 0
    for line in lines:
        marker, kind, end = _MARKER.match(line), 0, 0
        if marker:
            name, end = marker[1].lower().strip(), marker.end()
            kind = 1 + _ROLE_OF[name] if name in _ROLE_OF else 4 if name not in names else 5 if name == last else 6
            names.add(name)
            last = name
        size = (len(line) > 0) + (len(line) > 40)
        seen.append((kind * 2 + blank) * 3 + size)
        ends.append(end)
        blank = int(not line.strip())
    return seen, ends


def states_of(starts: list[bool], roles: list[str]) -> list[int]:
    return [2 * ROLES.index(role) + (not start) for start, role in zip(starts, roles)]


class RoleModel:
    """Log probabilities counted from labelled lines, each count raised by a small constant."""

    def __init__(self, counts: dict[tuple[int, int, int], int]) -> None:
        first, moves, shown = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1), np.full((STATES, FEATURES), 0.1)
        for (kind, a, b), n in counts.items():
            if kind == 0:
                first[b] += n
            elif kind == 1:
                moves[a, b] += n
            else:
                shown[a, b] += n
        # A turn goes on only in its own role, and a transcript begins with a turn.
        for state in range(STATES):
            for after in range(1, STATES, 2):
                if after // 2 != state // 2:
                    moves[state, after] = 1e-12
        first[1::2] = 1e-12
        self.first = np.log(first / first.sum())
        self.moves, self.shown = (np.log(m / m.sum(axis=1, keepdims=True)) for m in (moves, shown))

    def decode(self, seen: list[int]) -> list[int]:
        """The likeliest states of a sequence of observations; ties go to the first state."""
        best, back = self.first + self.shown[:, seen[0]], np.zeros((len(seen), STATES), np.int8)
        for k, what in enumerate(seen[1:], 1):
            ways = best[:, None] + self.moves
            back[k] = ways.argmax(axis=0)
            best = ways.max(axis=0) + self.shown[:, what]
        path = [int(best.argmax())]
        for row in back[:0:-1]:
            path.append(int(row[path[-1]]))
        return path[::-1]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """A model from transcripts with columns ``text``, ``starts`` (does each line begin a
    turn) and ``roles`` (each line's role). Only sums of counts reach the driver, at most one
    for each pair of states and each state and observation. Rows whose lists do not match
    their lines are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, starts, roles in zip(str_texts(batch.column(0)), *(batch.column(k).to_pylist() for k in (1, 2))):
                seen, _ = observe(text.split("\n"))
                if len(starts or ()) == len(roles or ()) == len(seen):
                    states = states_of(starts, roles)
                    counts[0, 0, states[0]] += 1
                    counts.update((1, a, b) for a, b in zip(states, states[1:]))
                    counts.update((2, a, b) for a, b in zip(states, seen))
        columns = list(zip(*((*key, n) for key, n in counts.items()))) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "a", "b", "n"])

    rows = labelled.select("text", "starts", "roles").mapInArrow(count, "kind long, a long, b long, n long")
    return RoleModel({(r["kind"], r["a"], r["b"]): r["n"] for r in rows.groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect()})


def turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn; lines of a turn keep their breaks, markers go."""
    if not text.strip():
        return []
    lines = text.split("\n")
    seen, ends = observe(lines)
    found: list[tuple[str, list[str]]] = []
    for line, end, state in zip(lines, ends, model.decode(seen)):
        if state % 2 == 0:
            found.append((ROLES[state // 2], [line[end:]]))
        else:
            found[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in found]


def chat_format(said: list[tuple[str, str]]) -> str:
    """Turns in the canonical form: each between a line naming its role and an end mark.

    Marks inside a turn's own text are broken up with a space, so that none can pass for real.
    """
    plain = [(role, text.replace("<|", "< |")) for role, text in said]
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in plain)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """(conv_id, roles, texts, chat) of every transcript (columns conv_id, text).

    NULL, empty and blank transcripts have no turns and an empty ``chat``. Rows are handled
    one by one, so repeated ids stay repeated.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(t, shared.value) for t in str_texts(batch.column(1))]
            roles, texts = ([[turn[k] for turn in said] for said in found] for k in (0, 1))
            lists = [pa.array(c, pa.list_(pa.string())) for c in (roles, texts)]
            chats = pa.array([chat_format(said) for said in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, chats], ["conv_id", "roles", "texts", "chat"])

    schema = "conv_id long, roles array<string>, texts array<string>, chat string"
    return transcripts.select("conv_id", "text").mapInArrow(read, schema)
