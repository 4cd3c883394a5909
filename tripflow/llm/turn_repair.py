"""Repair the turns of conversations so that they follow the order that chat training needs.

A legal conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Turns are parsed with a graph-structured stack: each turn may be kept, given another role or deleted, and
missing turns may be inserted, so several parses run side by side.  Parses whose stacks have the same top
are merged to the cheapest, and the cheapest one that ends legally gives the repaired conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_NAMES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"

# What lies on top of the stack.  An assistant turn completes the pair that a user turn opened, and the
# pair is reduced to PAIRS at once, so no other top occurs.
START, SYSTEM, USER, PAIRS = range(4)
_SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
_ENDS = (START, PAIRS)
_RESULT = ("conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired array<struct<role: string, text: string>>")


class Parse(NamedTuple):
    """A stack top: its cost, its place among the edits of equally cheap parses, and how it was reached."""

    cost: int
    place: int
    before: Parse | None
    step: tuple[str, str, str | None]  # edits' initials, roles inserted before the turn, the turn's new role


@cache
def _inserted(top: int) -> dict[int, str]:
    """The tops that inserting turns can reach, with the roles inserted; fewer turns are cheaper."""
    reached = {top: ""}
    for _ in _SHIFT:
        for (here, role), there in _SHIFT.items():
            if here in reached and role in _NAMES:
                reached[there] = min(reached.get(there, "uauaua"), reached[here] + role, key=len)
    return reached


@cache
def _moves(top: int, role: str, fault: str | None) -> list[tuple[int, int, tuple[str, str, str | None]]]:
    """The cheapest way from a top over one turn to every other top: ``top, cost, step``."""
    best = {}
    for here, new in _inserted(top).items():
        edits = [(DELETE, "D", here, None)]
        if fault in (None, "truncated"):
            extra = TRUNCATED if fault else 0
            edits += [(extra, "K", _SHIFT.get((here, role)), role)]
            edits += [(extra + REROLE, "R", _SHIFT.get((here, other)), other) for other in _NAMES if other != role]
        for cost, initial, there, now in edits:
            if there is not None:
                way = (cost + INSERT * len(new), "I" * len(new) + initial, new, now)
                best[there] = min(best.get(there, way), way, key=lambda w: w[:2])
    return [(there, cost, (initials, new, now)) for there, (cost, initials, new, now) in best.items()]


def parse(roles: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, str, str | None]]]:
    """The cost and the steps of the cheapest repair; of equally cheap ones, that whose edits sort first.

    ``roles`` are initials; the last step holds what is inserted at the end.
    """
    tops = {START: Parse(0, 0, None, ("", "", None))}
    for role, fault in zip(roles, faults):
        found = {}
        for top, parsed in tops.items():
            for there, cost, step in _moves(top, role, fault):
                # No edits of a level begin with all edits of another parse there, so places compare like texts.
                way = (parsed.cost + cost, parsed.place, step[0], parsed, step)
                if there not in found or way[:3] < found[there][:3]:
                    found[there] = way
        places = {edits: i for i, edits in enumerate(sorted({way[1:3] for way in found.values()}))}
        tops = {top: Parse(way[0], places[way[1:3]], way[3], way[4]) for top, way in found.items()}
    ends = [(parsed.cost + INSERT * len(new), parsed.place, "I" * len(new), new, parsed)
            for top, parsed in tops.items() for there, new in _inserted(top).items() if there in _ENDS]
    cost, _, initials, new, parsed = min(ends, key=lambda end: end[:3])
    steps = [(initials, new, None)]
    while parsed.before:
        steps.append(parsed.step)
        parsed = parsed.before
    return cost, steps[::-1]


def _faults(turns: list[dict]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    seen, faults = set(), []
    for turn in turns:
        text = (turn["text"] or "").rstrip(_BLANKS)
        key = (turn["role"], turn["text"])
        faults.append("blank" if not text else "duplicate" if key in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(key)
    return faults


def repair(turns: list[dict]) -> tuple:
    """Gaps, faults of each kind, illegal neighbours, cost, edits and repaired turns of one ordered conversation."""
    numbers = {turn["turn"] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    roles, faults = [(turn["role"] or "")[:1] for turn in turns], _faults(turns)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, steps = parse(roles, faults)
    repaired = []
    for turn, role, (_, new, now) in zip([*turns, None], [*roles, None], steps):
        repaired += [(_NAMES[inserted], "") for inserted in new]
        if now:
            repaired.append((turn["role"] if now == role else _NAMES[now], turn["text"]))
    count = Counter(faults)
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost,
            "".join(step[0] for step in steps), repaired)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation of ``turns`` (``conv_id, turn, role, text``) at the least cost.

    Returns one row for each conversation: ``gaps`` in its turn numbers, turns that are ``blank``, a
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end), ``illegal`` neighbours by role, the repair's ``cost``, its ``audit`` and the ``repaired`` turns.  The
    audit has a letter for each edit: Keep costs 0, Rerole 3, Delete 4, Insert 3.  Blank and duplicate turns are
    deleted; a truncated turn that stays costs 3 more.  Equally cheap repairs are told apart by their audit.

    Turns are ordered by number (null first), then role and text, so repeated rows lie side by side.  A null
    text is blank, and a null or unknown role is never kept.  Turns without a conversation's id have nothing to
    be ordered with, so each is repaired alone.  Other columns are ignored; no turns give no rows.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    grouped = (turns.select("conv_id", alone.alias("alone"), F.struct("turn", "role", "text").alias("entry"))
               .groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("entry")).alias("turns")))

    def prepare() -> Callable:
        return lambda ids, conversations: (ids, *zip(*map(repair, conversations)))

    return map_columns(grouped.select("conv_id", "turns"), _RESULT.format(kind=dict(turns.dtypes)["conv_id"]), prepare)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of ``turns`` with a digest in place of the repaired turns, for every id in ``conversations``.

    The digest is the SHA-256 of the turns as ``role:text``, joined by line breaks.  A conversation of which
    no turn is left has zeros, no edits and the digest of an empty text.
    """
    repaired = repair_conversations(turns)
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    digests = repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    gone = ids.join(turns.select("conv_id"), "conv_id", "left_anti")
    return digests.unionByName(gone.select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in digests.columns if c not in ("conv_id", "audit", "repaired_sha256")],
        F.lit("").alias("audit"), F.sha2(F.lit("").cast("binary"), 256).alias("repaired_sha256")))
