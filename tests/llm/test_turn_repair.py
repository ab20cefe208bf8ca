"""All conversations here are made up for the tests."""

import random
import re
from itertools import product

import pytest

from chargebase.llm import turn_repair as tr

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """(cost, audit) of a sound conversation, by trying all edits of the letters ``turns``."""
    found = []
    for edits in product(*[["D"] if t == "-" else ["D", *"KR", "IK", "IR", "IIK", "IIR"] for t in turns], ["", "I", "II"]):
        roles = [[]]
        for turn, letters in zip([*turns, ""], edits):
            for letter in letters:
                new = {"D": [""], "K": [turn.lower()], "R": ["u", "a"], "I": ["u", "a"]}[letter]
                roles = [r + [n] for r in roles for n in new]
        if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in roles):
            audit = "".join(edits)
            cut = sum(3 for t, e in zip(turns, edits) if t.isupper() and e != "D")
            found.append((sum(tr.COSTS[x] for x in audit) + cut, audit))
    return min(found)


def solved(turns, parts=1):
    """The audit that the library finds with the turns in so many stretches."""
    size = -(-len(turns) // parts)
    stretches = [turns[i : i + size] for i in range(0, len(turns), size)]
    path = tr.borders([[tr.reach(s, start) for start in range(4)] for s in stretches])
    return "".join("".join(tr.edits(s, a, b)) for s, a, b in zip(stretches, path, path[1:])) + "I" * tr._MISSING[path[-1]]


@pytest.mark.parametrize("short", [0, 12])
def test_matches_exhaustive_search(monkeypatch, short):
    monkeypatch.setattr(tr, "SHORT", short)
    rng = random.Random(short)
    for _ in range(60):
        turns = "".join(rng.choices("suaxSUAX-", [2, 5, 5, 1, 1, 2, 2, 1, 2], k=rng.randrange(1, 4)))
        assert solved(turns) == cheapest(turns)[1], turns


def test_stretches_make_no_difference():
    rng = random.Random(7)
    for _ in range(100):
        turns = "".join(rng.choices("suaxSUA-", k=rng.randrange(1, 60)))
        assert solved(turns, 1) == solved(turns, 3) == solved(turns, 8)


def test_long_conversation_spans_tasks(spark):
    rows = [(1, i, "user" if i % 2 == 0 or i == 2001 else "assistant", f"Number {i}.") for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = tr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.place >> 33 for r in repaired.select("place").collect()}) > 1
    summary = tr.repair_summary(repaired, spark.createDataFrame(rows, SCHEMA)).first()
    assert (summary.audit, summary.cost, summary.illegal) == ("K" * 2001 + "R" + "K" * 1998, 3, 2)


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, None, "system", "Be brief."), (1, 1, None, "Hello!"), (1, 2, "user", "\t\n"), (1, 2, "user", None),
        (None, 5, "assistant", "Where"), (2, 0, "user", "long " * 100_000 + "."), (2, 3, "assistant", "漢字!  "),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", place string")
    repaired = tr.repair_conversations(turns)
    ids = spark.createDataFrame([(None,), (1,), (2,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in tr.repair_summary(repaired, ids).collect()}
    brief = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert brief == {1: (0, 2, 1, 0, 4, 15, "KKDRDD"), None: (0, 0, 0, 1, 0, 4, "D"), 2: (2, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 0, 0, 0, "")}
    kept = [(r.role, r.text) for r in repaired.where("conv_id = 1 and edit <> 'D'").orderBy("place", "step").collect()]
    assert kept == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tr.repair_conversations(none).count() == 0 and tr.repair_summary(tr.repair_conversations(none), none).count() == 0
