import heapq
import itertools
import random
import re
from hashlib import sha256

import pandas as pd
import pytest

from tessera.llm import conversation_repair as module
from tessera.llm.conversation_repair import audit_conversations, repair_conversations

FIELDS = "conv_id long, turn long, role string, text string, fault string, numbered int"
INSERTS = [("user", ""), ("assistant", "")]


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The cost, letters and turns of the best repair, by search over (cost, letters, turns) in that order."""
    marks = faults(rows)
    queue = [(0, "", 0, ())]
    while queue:
        cost, letters, i, said = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in said)
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            return cost, letters, said
        ways = [(3, "I", i, new) for new in INSERTS]
        if i < len(rows):
            more = 3 * (marks[i] == "truncated")
            ways.append((4, "D", i + 1, None))
            if marks[i] not in ("blank", "duplicate"):
                ways.append((more, "K", i + 1, rows[i]))
                ways += [(3 + more, "R", i + 1, (role, rows[i][1])) for role, _ in INSERTS]
        for price, letter, k, new in ways:
            after = said if new is None else (*said, new)
            if re.fullmatch(r"s?(ua)*u?", "".join(role[:1] or "-" for role, _ in after)):
                heapq.heappush(queue, (cost + price, letters + letter, k, after))


def expected(rows):
    """The row of one conversation, given its (turn, role, text) in order."""
    said = [(role, text) for _, role, text in rows]
    turns = [turn for turn, *_ in rows if turn is not None]
    marks = faults(said)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(said, said[1:])]
    cost, letters, repaired = cheapest(said)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [marks.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest), repaired


def made_up(n, longest):
    """Made-up chats with wrong roles, missing turns, blank, cut and repeated texts."""
    pick = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", "", "unknown"], ["Yes.", "No!", "cut", " \n", "", "Why? ", "é…", "x. \x0b"]
    chats = {}
    for conv_id in range(n):
        rows = [(pick.choice([None, *range(9)]), pick.choices(roles, [6, 6, 2, 1, 1, 1])[0], pick.choice(texts) + str(pick.randrange(3)) * pick.randrange(2) + pick.choice(["", "."])) for _ in range(pick.randrange(1, longest))]
        chats[conv_id] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    return chats


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_repairs_match_a_search_over_all_edits(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    chats = made_up(400, 9)
    rows = [(conv_id, *row, "own", 1) for conv_id, chat in chats.items() for row in chat]
    random.Random(3).shuffle(rows)
    try:
        frame = spark.createDataFrame(rows, FIELDS)
        found = {row["conv_id"]: tuple(row)[1:] for row in audit_conversations(frame).collect()}
        turns = repair_conversations(frame).orderBy("conv_id", "turn").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    repaired = {}
    for row in turns:
        repaired.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    for conv_id, chat in chats.items():
        row, mended = expected(chat)
        assert found[conv_id] == row, chat
        assert repaired.get(conv_id, []) == list(mended)


def test_turns_and_steps_on_disk_give_the_same_repair(monkeypatch):
    chat = [(i, True, role, text, fault) for i, ((_, role, text), fault) in enumerate(zip(made_up(1, 2000)[0], itertools.cycle(["", "", "truncated", "", "blank"])))]
    columns = ["conv_id", "turn", "numbered", "role", "text", "fault"]
    batches = [pd.DataFrame([(name, *row) for row in chat[k : k + 7]], columns=columns) for name in ("1", "2") for k in range(0, len(chat), 7)]

    def repairs():
        return [(name, found.turns._rolled, found.summary(found.repair())) for name, found in module.conversations(iter(batches))]

    kept = repairs()
    monkeypatch.setattr(module, "IN_MEMORY", 100)
    spilled = repairs()
    assert [rolled for _, rolled, _ in kept + spilled] == [False, False, True, True]
    assert [(name, row) for name, _, row in kept] == [(name, row) for name, _, row in spilled]


def test_a_long_conversation_is_mended_everywhere(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Made-up turn {i}.") for i in range(30_000) if i % 1000 != 501]
    (found,) = audit_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (found["gaps"], found["illegal"], found["cost"]) == (30, 30, 90)
    assert found["audit"].count("I") == 30 and found["audit"].count("K") == len(rows)


def test_null_values_and_no_turns(spark):
    odd = [(None, None, None, None), (None, 4, "user", "Hm?"), (5, None, None, "Said."), (6, 3, "user", None), (6, 3, "user", None)]
    frame = spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: (row["gaps"], row["blank"], row["duplicate"], row["illegal"], row["audit"]) for row in audit_conversations(frame).collect()}
    assert found == {None: (0, 1, 0, 1, "DKI"), 5: (0, 0, 0, 0, "D"), 6: (0, 2, 0, 1, "DD")}
    assert audit_conversations(frame.limit(0)).count() == repair_conversations(frame.limit(0)).count() == 0
