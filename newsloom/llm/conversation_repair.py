"""Repair the turn structure of damaged conversations with the fewest edits.

Roles must read: an optional system message, then pairs of a user and an assistant message; an
empty conversation is fine too. Each message is kept, given another role or deleted, and empty
messages can be inserted anywhere. Blank and repeated messages must go; a kept message that
breaks off costs a little. Among the cheapest repairs the one whose edit letters sort first
counts: Delete, Insert, Keep, Rerole.

This is a shortest path through a graph with a node for each message and role state. Each
path's weight is one whole number. Its high digits hold the cost; below them every edit has a
digit of its own for its letter, the first edit highest and zeros behind the last. So the
ordinary minimum of whole numbers settles cost and letters at once. The letters that all open
paths share are written off from time to time, which keeps the numbers short however long a
conversation is.

Spark sorts each conversation by turn and passes it on message by message; a task holds a few
open paths, never the whole conversation.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
LETTERS = "DIKR"  # in ASCII order; an edit's digit is its place here, from 1
DIGIT = 3  # bits

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a message whose role begins with this letter.
NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ROLES = {"u": "user", "a": "assistant"}
ROOM = 256  # edits before shared letters are written off

SPACE = " \t\n\x0b\f\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Repair:
    """Finds the cheapest repair of one conversation, message by message."""

    def __init__(self):
        self.room, self.cost, self.audit = ROOM, 0, []
        self.paths = {START: (0, 0, hashlib.sha256(), False)}
        self._insert()

    def _step(self, path: tuple, cost: int, letter: str, message: str | None) -> tuple:
        """Extend a path by one edit; the message is hashed only if the path is kept."""
        weight, edits, digest, begun = path[:4]
        digit = LETTERS.index(letter) + 1
        return weight + (cost << DIGIT * self.room) + (digit << DIGIT * (self.room - 1 - edits)), edits + 1, digest, begun, message

    def _settle(self, found: dict) -> None:
        """Keep the lightest path to each state and hash the message it ends with."""
        self.paths = {}
        for state, (weight, edits, digest, begun, message) in found.items():
            if message is not None:
                digest = digest.copy()
                digest.update((("\n" if begun else "") + message).encode("utf-8", "surrogatepass"))
                begun = True
            self.paths[state] = weight, edits, digest, begun

    def _insert(self) -> None:
        """Let paths continue with one or two inserted messages, if that is cheaper."""
        for _ in range(2):
            found = {state: (*path, None) for state, path in self.paths.items()}
            for state, path in self.paths.items():
                for initial, role in ROLES.items():
                    if (to := NEXT[initial].get(state)) is not None:
                        new = self._step(path, INSERT, "I", f"{role}:")
                        if to not in found or new[0] < found[to][0]:
                            found[to] = new
            self._settle(found)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        found: dict = {}
        extra = TRUNCATED if truncated else 0
        for state, path in self.paths.items():
            options = [(state, DELETE, "D", None)]
            if not must_go:
                if (to := NEXT.get(role[:1], {}).get(state)) is not None:
                    options.append((to, KEEP + extra, "K", f"{role}:{text}"))
                for initial, name in ROLES.items():
                    if (to := NEXT[initial].get(state)) is not None:
                        options.append((to, REROLE + extra, "R", f"{name}:{text}"))
            for to, cost, letter, message in options:
                new = self._step(path, cost, letter, message)
                if to not in found or new[0] < found[to][0]:
                    found[to] = new
        self._settle(found)
        self._insert()
        if max(path[1] for path in self.paths.values()) > self.room - 4:
            self._write_off()

    def _letters(self, path: tuple) -> str:
        return "".join(LETTERS[(path[0] >> DIGIT * (self.room - 1 - i) & 7) - 1] for i in range(path[1]))

    def _write_off(self) -> None:
        """Move the letters and the cost that all open paths share out of their weights."""
        letters = {state: self._letters(path) for state, path in self.paths.items()}
        shared = commonprefix(list(letters.values()))
        self.audit.append(shared)
        same = len(shared)
        costs = {state: path[0] >> DIGIT * self.room for state, path in self.paths.items()}
        least, room = min(costs.values()), self.room
        self.cost += least
        self.room = ROOM * (1 + 2 * (max(map(len, letters.values())) - same) // ROOM)
        for state, (weight, edits, digest, begun) in self.paths.items():
            digits = weight & ((1 << DIGIT * (room - same)) - 1)
            shift = DIGIT * (self.room - (room - same))
            digits = digits << shift if shift >= 0 else digits >> -shift
            self.paths[state] = ((costs[state] - least) << DIGIT * self.room) + digits, edits - same, digest, begun

    def finish(self) -> tuple[int, str, str]:
        """Cost, edit letters and hash of the repaired conversation."""
        path = min((self.paths[s] for s in (START, ASSISTANT) if s in self.paths), key=lambda p: p[0])
        audit = "".join(self.audit) + self._letters(path)
        return self.cost + (path[0] >> DIGIT * self.room), audit, path[2].hexdigest()


class Conversation:
    """Counts the faults of one conversation while its messages pass, and repairs it."""

    def __init__(self):
        self.repair, self.faults, self.illegal, self.before = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        cost, audit, digest = self.repair.finish()
        return gaps, *self.faults.values(), self.illegal, cost, audit, digest


def first_fault(id_col: str) -> Column:
    """``blank``, ``duplicate`` or ``truncated`` for a message with that fault first, else null."""
    text = F.rtrim("text", F.lit(SPACE))
    seen = F.row_number().over(Window.partitionBy(id_col, "role", "text").orderBy("turn")) > 1
    return (
        F.when(text == "", "blank").when(seen, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``messages`` has ``turn``, ``role`` and ``text``; messages follow each other by turn, null
    turns first, and within one turn by role and text. A null role or text counts as empty.
    Returns one row per id of ``conversations`` (if given, else of ``messages``): missing
    turns, messages by first fault, illegal pairs of neighbouring roles, the cost and the
    letters of the repair, and a hash of the repaired messages as lines ``role:text``. An id
    without messages has zeros, no letters and the hash of nothing.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    placed = messages.select(F.col(id_col), "turn", *texts).repartition(id_col)
    ready = placed.withColumn("fault", first_fault(id_col)).sortWithinPartitions(id_col, "turn", "role", "text")

    def run(batches):
        own, now, id_type = None, None, None

        def result():
            values = [[v] for v in (now, *own.row())]
            kinds = [id_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["id", *COUNTS, "audit", "repaired_sha256"])

        done = []
        for batch in batches:
            id_type = batch[0].type
            for name, *message in zip(*(column.to_pylist() for column in batch)):
                if own is None or name != now:
                    if own is not None:
                        done.append(result())
                    own, now = Conversation(), name
                own.add(*message)
            yield from done
            done.clear()
        if own is not None:
            yield result()

    kind = messages.schema[id_col].dataType.simpleString()
    repaired = ready.mapInArrow(run, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    if conversations is None:
        return repaired
    ids = conversations.select(F.col(id_col).alias("_id")).distinct()
    joined = ids.join(repaired, F.col("_id").eqNullSafe(F.col(id_col)), "left")
    return joined.select(
        F.col("_id").alias(id_col), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
