"""Conversation repair against a plain shortest-path search, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from stridelake.llm import conversation_repair as repair

EXPECTED_NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
WHITE = " \t\n\v\f\r"


def plain_repair(turns):
    """Faults, cost, edits and repaired turns of one conversation, by a search over all partial repairs at once."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return faults, cost, edits, list(out)
        role = EXPECTED_NEXT[state]
        heapq.heappush(queue, (cost + 3, edits + "I", at, role[0], (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                more, (own, text) = 3 * (faults[at] == "truncated"), turns[at]
                if own[:1] == role[0] or (state, own[:1]) == ("", "s"):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, own[0], (*out, (own, text))))
                heapq.heappush(queue, (cost + 3 + more, edits + "R", at + 1, role[0], (*out, (role, text))))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rng, rows = random.Random(block), []
    for conv_id in [None, *range(150)]:
        for turn in range(rng.choice([1, 2, 3, 6, 12, 40])):
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", None, ""])
            text = rng.choice([f"Made-up line {turn}.", f"Made-up line {turn}.", "Yes.", "cut off", " \n", "", None, "Really?! \t"])
            rows += [(conv_id, turn * rng.choice([1, 1, 1, 2]) if turn else None, role, text, "clash")] * rng.choice([1, 1, 1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    edited = repair.repaired_turns(table)
    reports = {r["conv_id"]: r for r in repair.repair_reports(edited).collect()}
    kept = {}
    for r in edited.collect():
        kept.setdefault(r["conv_id"], []).extend([(r["role"], r["text"])] if r["edit"] != "D" else [])
    assert len(reports) == 151
    for conv_id, report in reports.items():
        turns = sorted(((t, r or "" if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv_id),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
        faults, cost, edits, out = plain_repair([t[1:] for t in turns])
        numbers = {t[0] for t in turns} - {None}
        assert (report["cost"], report["audit"]) == (cost, edits)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert kept[conv_id] == out
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(200_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Made-up turn ', id, '.') text")
    report, = repair.repair_reports(repair.repaired_turns(turns.where("turn % 1000 <> 500"))).collect()
    assert report["gaps"] == 200 and report["cost"] == 600 and len(report["audit"]) == 200_000
    assert repair.repair_reports(repair.repaired_turns(turns.limit(0))).count() == 0
