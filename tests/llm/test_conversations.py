"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

from sheaf.llm.conversations import (audit_conversations, conversation_report, repair,
                                     repaired_turns)


def slow_repair(turns):
    """Cheapest edits by uniform-cost search over (turns read, last role), smallest audit first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                for role in follows[last]:
                    if role == initial:
                        heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))
                    elif role != "s":
                        heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, role))
        for role in follows[last].replace("s", ""):
            heapq.heappush(heap, (cost + 5, audit + "I", at, role))
    raise AssertionError("no repair")


def test_repair_is_the_cheapest():
    rng = random.Random(4)
    for _ in range(1500):
        turns = [(rng.choice("uuaasx"), rng.choice(["", "", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randint(0, 9))]
        expected = slow_repair(turns)
        assert repair(turns) == expected, turns
        assert repair(turns, block=3) == expected, turns


def slow_report(rows):
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn is not None, turn or 0, " " if role is None else role,
                                " " if text is None else text))
    out = {}
    for conv_id, turns in groups.items():
        turns.sort(key=lambda t: t[:3])
        numbers = [t[1] for t in turns if t[0]]
        seen, coded = set(), []
        for _, _, role, text in turns:
            bare = text.strip(" \t\n\v\f\r")
            fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                     else "truncated" if bare[-1] not in ".!?" else "")
            seen.add((role, text))
            coded.append((role[:1], fault))
        cost, audit = slow_repair(coded)
        lines, rest = [], iter(turns)
        odd = (len(audit) - audit.count("D")) % 2
        for edit in audit:
            turn = next(rest) if edit != "I" else None
            own = ("user", "assistant")[(len(lines) - odd) % 2]
            if edit != "D":
                lines.append((turn[2] if edit == "K" else own, turn[3] if turn else ""))
        faults = [f for _, f in coded]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(coded, coded[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        out[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost,
                        audit, lines)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for conv_id in range(80):
        for turn in range(rng.randint(1, 8) if conv_id else 150):
            if rng.random() < 0.85:
                rows.append((conv_id, turn if rng.random() < 0.95 else None,
                             rng.choice(["user", "assistant"]) if rng.random() < 0.3 else
                             ["user", "assistant"][turn % 2],
                             rng.choice([f"Line {turn}.", f"Line {turn}", "Yes!\n", " \t", "", "Él?"])))
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())
    rows += [(200, None, None, None), (201, 5, "", "x."), (202, 1, "system", "Be brief."), rows[0]]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | {999}] * 2, "conv_id long")
    expected = slow_report(rows)
    report = {r[0]: tuple(r)[1:] for r in conversation_report(turns, ids).collect()}
    assert report.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report == {
        i: (*e[:-1], hashlib.sha256("\n".join(map(":".join, e[-1])).encode()).hexdigest())
        for i, e in expected.items()}
    texts = defaultdict(list)
    for row in sorted(repaired_turns(turns, audit_conversations(turns)).collect()):
        assert row.turn == len(texts[row.conv_id])
        texts[row.conv_id].append((row.role, row.text))
    assert texts == {i: e[-1] for i, e in expected.items() if e[-1]}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(turns, turns).collect() == []
    assert repaired_turns(turns, audit_conversations(turns)).collect() == []
