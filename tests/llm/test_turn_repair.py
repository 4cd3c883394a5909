"""Repairs cost no more than the cheapest of all possible edits; all turns are made up."""

import hashlib
import itertools
import random
import re

from tripflow.llm.turn_repair import parse, repair, repair_conversations, repair_report

LEGAL = re.compile("(s?(ua)+)?")
GAPS = ["", "u", "a", "ua", "au"]


def cheapest(roles, faults):
    """The least (cost, edits, resulting roles) over all edits, by trying all of them."""
    choices = []
    for role, fault in zip(roles, faults):
        extra = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [(extra, "K", role), (extra + 3, "R", "u"), (extra + 3, "R", "a")]
        choices.append([(4, "D", ""), *kept])
    best = None
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(roles) + 1):
            result = gaps[0] + "".join(edit[2] + gap for edit, gap in zip(edits, gaps[1:]))
            if LEGAL.fullmatch(result):
                cost = sum(edit[0] for edit in edits) + 3 * sum(map(len, gaps))
                audit = "I" * len(gaps[0]) + "".join(edit[1] + "I" * len(gap) for edit, gap in zip(edits, gaps[1:]))
                best = min(best or (cost, audit, result), (cost, audit, result))
    return best


def test_repairs_equal_a_search_of_all_edits():
    random.seed(5)
    for size in [0, 1, 1, 1, *[2] * 25, *[3] * 60]:
        roles = [random.choice("suaat ") for _ in range(size)]
        faults = [random.choice([None, None, "blank", "duplicate", "truncated"]) for _ in range(size)]
        cost, steps = parse(roles, faults)
        result = "".join(new + (now or "") for _, new, now in steps)
        assert (cost, "".join(step[0] for step in steps), result) == cheapest(roles, faults), (roles, faults)


def test_long_conversations_take_time_in_proportion():
    cost, steps = parse(["u", "a", "a"] * 100_000, [None] * 300_000)
    assert cost == 300_000 and len(steps) == 300_001  # an inserted user turn for each third one


def test_faults_and_counts_of_one_conversation():
    turns = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Well"), (5, "user", " \n"), (None, "user", "Hi.")]
    found = repair([{"turn": turn, "role": role, "text": text} for turn, role, text in turns])
    assert found[:5] == (2, 1, 2, 1, 2)
    assert found[5:] == (15, "KDKDD", [("user", "Hi."), ("assistant", "Well")])


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string, turns string, alone int"
    rows = [(1, 2, "assistant", "Yes.", "x", 1), (1, 1, "user", "Is it?", "x", 1), (None, 1, "user", "a.", "x", 1),
            (None, 1, "user", "a.", "x", 1), (3, None, None, None, None, None)]
    turns = spark.createDataFrame(rows, schema)
    got = sorted((r.conv_id or 0, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in repair_conversations(turns).collect())
    lone = (0, 3, "KI", [("user", "a."), ("assistant", "")])
    assert got == [lone, lone, (1, 0, "KK", [("user", "Is it?"), ("assistant", "Yes.")]), (3, 4, "D", [])]
    assert repair_conversations(turns.where("conv_id = 9")).count() == 0
    report = {r.conv_id: r for r in repair_report(turns.where("conv_id = 1"), turns).collect()}
    assert set(report) == {1, 3} and (report[3].cost, report[3].audit) == (0, "")
    assert report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[1].repaired_sha256 == hashlib.sha256(b"user:Is it?\nassistant:Yes.").hexdigest()
