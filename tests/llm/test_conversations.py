"""Conversation repair against a search over all edits.  All turns are made up and damaged for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ledgerlens.llm import conversations
from ledgerlens.llm.conversations import repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, found = set(), []
    for row in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", row[1])
        found.append("blank" if not said else "duplicate" if row in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(row)
    return found


def cheapest(rows):
    """Cost, audit and repaired lines of the cheapest edits, the least audit first."""
    found, done = faults(rows), set()
    open_ = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, out = heapq.heappop(open_)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        who = FOLLOWS[last]
        name = {"u": "user", "a": "assistant"}[who]
        heapq.heappush(open_, (cost + 2, audit + "I", at, who, (*out, f"{name}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(open_, (cost + 3, audit + "D", at + 1, last, out))
            if found[at] in ("", "truncated"):
                stay = cost + (found[at] == "truncated")
                heapq.heappush(open_, (stay + 2, audit + "R", at + 1, who, (*out, f"{name}:{text}")))
                if role[:1] == who or (role[:1], last) == ("s", ""):
                    heapq.heappush(open_, (stay, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("piece", [conversations.PIECE, 7])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(9)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", "Why?", " \n", "", None, "Go on! ", "So."]
    rows = [
        (talk, rng.choice([None, *range(6)]) if talk % 3 else turn, rng.choice(roles[: 3 if talk % 2 else 6]), rng.choice(texts) if talk % 4 else f"{turn}.")
        for talk in range(60)
        for turn in range(rng.choice([1, 2, 5, 9, 40]))
    ]
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (99, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    edits, summary = repair(table.selectExpr("*", "'clash' as talk", "0 as key", "1 as piece"))
    got = {row["conv_id"]: row for row in summary.collect()}
    talks = defaultdict(list)
    for talk, turn, role, text in rows:
        talks[talk].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(talks) and summary.count() == len(talks)
    for talk, own in talks.items():
        own.sort()
        said, turns = [row[2:] for row in own], [turn for known, turn, *_ in own if known]
        found, pairs = faults(said), zip(said, said[1:])
        cost, audit, lines = cheapest(said)
        assert got[talk].asDict() == {
            "conv_id": talk,
            "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest(),
        }
    lines = [f"{e['new_role']}:{e['text'] or ''}" for e in sorted(edits.where("talk = '=1'").collect(), key=lambda e: e["place"]) if e["edit"] != "D"]
    assert "\n".join(lines) == cheapest([row[2:] for row in talks[1]])[2]


def test_no_messages_no_repairs(spark):
    edits, summary = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert edits.count() == summary.count() == 0
