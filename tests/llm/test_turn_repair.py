"""Conversation repair against trying all edits.  All turns are made up for the tests."""

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from commitwatch.llm.turn_repair import repair_report, repaired_turns

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def plain_repair(rows):
    """The least cost and then the first audit over all edits, turn by turn."""
    faults, seen = [], set()
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(used, last, inserted=0):
        """Cost, audit and repaired turns from turn ``used`` on, after a turn with the initial ``last``."""
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        found = [(0, "", ())] if used == len(rows) and last in ("", "a") else []

        def add(cost, edit, turn, used, inserted=0):
            rest = best(used, turn[0][0] if turn else last, inserted)
            found.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))

        if used < len(rows):
            role, text = rows[used]
            add(4, "D", None, used + 1)
            if faults[used] in (None, "truncated"):
                more = 3 * (faults[used] == "truncated")
                if role and role[0] in follows:
                    add(more, "K", (role, text), used + 1)
                for new in ("user", "assistant"):
                    if new[0] in follows:
                        add(3 + more, "R", (new, text), used + 1)
        for new in ("user", "assistant"):
            if new[0] in follows and inserted < 3:
                add(3, "I", (new, ""), used, inserted + 1)
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, out = best(0, "")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def plain_report(rows):
    found = {}
    for conv in {row[0] for row in rows if row[0] is not None}:
        own = sorted(((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text)
                      for c, turn, role, text in rows if c == conv))
        turns = [turn for known, turn, *_ in own if known]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        found[conv] = (gaps, *plain_repair([row[2:] for row in own]))
    return found


def made_up_turns():
    rng = np.random.default_rng(1)
    texts = ["Yes.", "Yes.", "No!", "Why?", "é?\n", "and then", "so. ", "", " \t\n", None, "A longer answer."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "-", None]
    rows = []
    for conv in range(70):
        for turn in range(rng.integers(1, 8)):
            role = roles[turn % 2] if rng.random() < 0.5 else roles[rng.integers(len(roles))]
            text = f"Turn {turn}." if rng.random() < 0.5 else texts[rng.integers(len(texts))]
            rows.append((conv, None if rng.random() < 0.1 else int(turn * rng.integers(1, 3)), role, text))
    return [*rows, *rows[:9], (None, 1, "user", "Lost.")]


def test_repairs_match_trying_all_edits(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA + ", copies INT, fault STRING").repartition(3)
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(turns).collect()}
    assert found == plain_report(rows)


@pytest.mark.parametrize("seed", range(2))
def test_a_conversation_that_spans_partitions_is_repaired_as_a_whole(spark, seed):
    rng = np.random.default_rng(seed)
    roles = rng.choice(["user", "assistant", "system"], 45, p=[0.45, 0.45, 0.1])
    texts = rng.choice(["One.", "Two.", "three", "Four.", ""], 45)
    rows = [(5, i, str(r), str(t) if rng.random() < 0.3 else f"{i}.") for i, (r, t) in enumerate(zip(roles, texts))]
    rows += [(conv, i, "user", "Hello.") for conv in (4, 6) for i in range(2)] + [rows[7]] * 6
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(turns).collect()}
    assert found == plain_report(rows)
    edits = sorted((row.step, row.edit) for row in repaired_turns(turns).where("conv_id = 5").collect())
    assert "".join(edit for _, edit in edits) == found[5][6]


def test_long_runs_and_conversations_without_turns(spark):
    rows = [(1, 0, "user", "Same.")] * 3000 + [(2, i, "user", f"{i}.") for i in range(300)]
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id LONG")
    found = {row.conv_id: row for row in repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].audit, found[1].cost, found[1].duplicate) == ("K" + "D" * 2999 + "I", 4 * 2999 + 3, 2999)
    assert found[2].audit == "KR" * 150 and found[2].illegal == 299
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
