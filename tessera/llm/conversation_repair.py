"""Faults in the structure of conversations, and the cheapest way to mend them.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn; the first letter of a role says which it is.  Each turn can be kept (K, costs 0),
given another role (R, 3) or deleted (D, 4), and empty turns can be inserted anywhere (I, 3).
Blank turns and repeats must go, and a turn that ends without a full stop, question or
exclamation mark costs 3 more unless it goes.  Of equally cheap repairs the one with the least
string of letters is taken.

Turns are dealt out by conversation and sorted, and stream through the tasks once.  What a
conversation can still become depends on four states and their differences in cost, which
take few values, so each turn is one step in a table that fills as it is used.  The steps are
kept as two bytes a turn; they and the turns of a long conversation go to a file of the task.

Defined results: null roles and texts read as empty ones; null turns come first; turns with
equal numbers are ordered by role and text; the rows without a conversation id are one
conversation; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation's turns, and of its steps, that stay in memory.
IN_MEMORY = 1 << 24

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: What was said so far: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a new or reroled turn, which is the user's unless the user spoke last.
ANSWERED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The least inserts after which a conversation may end.
ENDING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: A state that costs so much more than another can't win any more: deleting a later
#: system turn (4) and two inserts (6) lead from any state to all that it can become.
HOPELESS = DELETE + 2 * INSERT


def spoken(state: int, initial: str) -> int | None:
    """The state after a turn with this role is kept, or None if it can't stand here."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    wanted = {"u": USER, "a": ASSISTANT}.get(initial)
    return wanted if wanted is not None and ANSWERED[state] == wanted else None


class Steps:
    """The table of steps: from the standing of the four states and a turn to their next standing.

    A standing has for each possible state its extra cost and the place of its letters in the
    order of all strings.  No string is the start of another, since each ends with the last turn.
    """

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.steps: list[tuple] = []  # next standing, added cost, and the source and letters of each state

    def after(self, standing: tuple, turn: tuple[str, bool, bool]) -> int:
        found = self.known.get((standing, turn))
        if found is None:
            found = self.known[standing, turn] = len(self.steps)
            self.steps.append(self.worked_out(standing, *turn))
        return found

    def worked_out(self, standing: tuple, initial: str, must_go: bool, truncated: bool) -> tuple:
        best: dict[int, tuple] = {}

        def offer(state: int | None, *way) -> None:
            if state is not None and (state not in best or way < best[state]):
                best[state] = way

        for state, cost, place in standing:
            offer(state, cost + DELETE, place, "D", state)
            if not must_go:
                for said, paid, letters in (state, 0, ""), (ANSWERED[state], INSERT, "I"):
                    paid += cost + TRUNCATED * truncated
                    offer(spoken(said, initial), paid, place, letters + "K", state)
                    offer(ANSWERED[said], paid + REROLE, place, letters + "R", state)
        least = min(best.values())[0]
        best = {state: way for state, way in best.items() if way[0] - least <= HOPELESS}
        order = sorted(best, key=lambda state: best[state][1:3])
        following = tuple((state, best[state][0] - least, order.index(state)) for state in sorted(best))
        return following, least, {state: (way[3], way[2]) for state, way in best.items()}


@dataclass
class Conversation:
    """The turns of one conversation as they come in, and its repair once all are there."""

    steps: Steps
    turns: SpooledTemporaryFile
    taken: SpooledTemporaryFile
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0))
    standing: tuple = ((NOTHING, 0, 0),)
    cost: int = 0
    before: str | None = None
    first: int | None = None
    last: int | None = None
    distinct: int = 0

    def __post_init__(self):
        for file in (self.turns, self.taken):
            file.seek(0)
            file.truncate()

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        known = initial if initial in ("s", "u", "a") else ""
        step = self.steps.after(self.standing, (known, fault in ("blank", "duplicate"), fault == "truncated"))
        self.standing, more, _ = self.steps.steps[step]
        self.cost += more
        self.taken.write(step.to_bytes(2, "little"))
        pickle.dump((role, text), self.turns)

    def repair(self) -> str:
        """The letters of the cheapest repair; its cost is added up to then."""
        paid, _, state = min((cost + INSERT * len(ENDING[state]), place, state) for state, cost, place in self.standing)
        self.cost += paid
        letters, end = [ENDING[state]], self.taken.tell()
        while end:
            start = max(0, end - (1 << 20))
            self.taken.seek(start)
            block = self.taken.read(end - start)
            for i in range(len(block) - 2, -1, -2):
                state, letter = self.steps.steps[int.from_bytes(block[i : i + 2], "little")][2][state]
                letters.append(letter[::-1])
            end = start
        return "".join(letters)[::-1]

    def repaired(self, letters: str) -> Iterator[tuple[str, str, str]]:
        """The edit, role and text of each turn that the repaired conversation has."""
        self.turns.seek(0)
        state = NOTHING
        for letter in letters:
            role, text = ("", "") if letter == "I" else pickle.load(self.turns)
            if letter != "D":
                state = spoken(state, role[:1]) if letter == "K" else ANSWERED[state]
                yield letter, role if letter == "K" else NAMES[state], text

    def summary(self, letters: str) -> tuple:
        digest, between = sha256(), ""
        for _, role, text in self.repaired(letters):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.counts.values(), self.cost, letters, digest.hexdigest()


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Conversation]]:
    """Each conversation of a sorted stream, which may run on over any number of batches."""
    steps, files = Steps(), [SpooledTemporaryFile(IN_MEMORY) for _ in range(2)]
    name, current = None, None
    for batch in batches:
        for conv_id, turn, numbered, role, text, fault in zip(*(batch[column].tolist() for column in batch.columns)):
            if current is None or conv_id != name:
                if current is not None:
                    yield name, current
                name, current = conv_id, Conversation(steps, *files)
            current.add(turn if numbered else None, role, text, fault)
    if current is not None:
        yield name, current


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their faults, each conversation in one partition and in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(earlier > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    turns = turns.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")
    return turns.select(F.col("conv_id").cast("string"), F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "role", "text", "fault")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``turns`` (conv_id, turn, role, text).

    gaps counts the turn numbers that are missing, blank, duplicate and truncated the turns with such a first
    fault, illegal the neighbours whose roles can't follow each other.  cost and audit are those of the
    cheapest repair, repaired_sha256 the digest of its ``role:text`` lines.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for name, found in conversations(batches):
            rows.append((name, *found.summary(found.repair())))
            if len(rows) >= 1000 or len(rows[-1][7]) > 1 << 20:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    fields = ", ".join(f"{name} {'string' if name in ('conv_id', 'audit', 'repaired_sha256') else 'long'}" for name in names)
    return sorted_turns(turns).mapInPandas(audit, fields).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (from 0), edit (K, R or I), role and text."""
    names = ["conv_id", "turn", "edit", "role", "text"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for name, found in conversations(batches):
            for turn, (edit, role, text) in enumerate(found.repaired(found.repair())):
                rows.append((name, turn, edit, role, text))
                held += len(text) + 100
                if held > IN_MEMORY:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    found = sorted_turns(turns).mapInPandas(repair, "conv_id string, turn long, edit string, role string, text string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
