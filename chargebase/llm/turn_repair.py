"""Mend damaged conversations with as few edits as possible.

A sound conversation may open with a system turn, and then user and assistant take turns until the
assistant has the last word. Each turn can be kept, given another role or deleted, and empty turns can
be inserted; the cheapest edits that lead to a sound conversation are looked for. Between two turns
all that matters of the past is who spoke last, which leaves four states.

Within a stretch of turns the edits are found as Hirschberg aligns two texts: the costs of the first half
from where it starts, and those of the second half to where it ends, meet in the middle and show
the state to pass through there. Both halves are then treated alike, so no table of all turns is kept.
Stretches are what one task has of a conversation. A longer conversation is first crossed stretch by
stretch, by the costs between the states at their borders, so it need not fit one task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargebase.session import stored

KEEP, ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, ROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs more if it stays although it breaks off.
TRUNCATED_COST = 3
FAULTS = ("blank", "duplicate", "truncated")
WHITE = r"[\x20\x09-\x0D]"
#: The states: nothing yet, then after a turn of system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_SPEAKER = {"u": USER, "a": ASSISTANT}
#: Turns that a conversation lacks at its end, by state.
_MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Stretches up to this length are remembered, as most conversations are short and alike.
SHORT = 12

#: Cost of reaching a state, and the place of its edits in alphabetical order among all states'.
Reach = dict[int, tuple[int, int]]


def _moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(edits, cost, next state) of all that may happen at one turn. Turns are letters: the role's
    initial, in upper case if the turn is truncated, or - if it must go."""
    found = [(DELETE, COSTS[DELETE], state)]
    if turn != "-":
        more = TRUNCATED_COST if turn.isupper() else 0
        for before, cost, at in (("", more, state), (INSERT, more + COSTS[INSERT], _ANSWER[state])):
            if turn.lower() == "s" and at == START:
                found.append((before + KEEP, cost, SYSTEM))
            if _SPEAKER.get(turn.lower()) == _ANSWER[at]:
                found.append((before + KEEP, cost, _ANSWER[at]))
            found.append((before + ROLE, cost + COSTS[ROLE], _ANSWER[at]))
    return found


#: x stands for any other role.
MOVES = {turn: {state: _moves(turn, state) for state in _ANSWER} for turn in "suaxSUAX-"}


def reach(turns: str, start: int) -> Reach:
    """What the cheapest edits of ``turns`` cost from state ``start`` to each other state.

    Edits that lead to different states differ before either ends, so adding equal letters to both
    never changes which comes first."""
    best = {start: (0, 0)}
    for turn in turns:
        now: dict[int, tuple[int, int, str]] = {}
        for state, (cost, place) in best.items():
            for edits, more, to in MOVES[turn][state]:
                now[to] = min(now.get(to, (1 << 62, 0, "")), (cost + more, place, edits))
        order = sorted(now, key=lambda state: now[state][1:])
        best = {state: (now[state][0], place) for place, state in enumerate(order)}
    return best


def _ahead(turns: str, end: int) -> dict[int, int]:
    """What the edits of ``turns`` cost from each state to ``end``."""
    costs = {end: 0}
    for turn in reversed(turns):
        found = {state: [cost + costs[to] for _, cost, to in moves if to in costs] for state, moves in MOVES[turn].items()}
        costs = {state: min(x) for state, x in found.items() if x}
    return costs


def edits(turns: str, start: int, end: int) -> list[str]:
    """The cheapest edits of each turn from state ``start`` to ``end``, the first in alphabetical order."""
    return list(_remembered(turns, start, end)) if len(turns) <= SHORT else _halved(turns, start, end)


def _halved(turns: str, start: int, end: int) -> list[str]:
    if len(turns) == 1:
        return [min((cost, found) for found, cost, to in MOVES[turns][start] if to == end)[1]]
    middle = len(turns) // 2
    so_far, ahead = reach(turns[:middle], start), _ahead(turns[middle:], end)
    _, _, through = min((cost + ahead[state], place, state) for state, (cost, place) in so_far.items() if state in ahead)
    return edits(turns[:middle], start, through) + edits(turns[middle:], through, end)


@lru_cache(maxsize=200_000)
def _remembered(turns: str, start: int, end: int) -> tuple[str, ...]:
    return tuple(_halved(turns, start, end))


def borders(stretches: list[list[Reach]]) -> list[int]:
    """The states before, between and after ``stretches``, each given by its reach from all four states."""
    best, came = {START: (0, 0)}, []
    for reaches in stretches:
        now: dict[int, tuple[int, int, int, int]] = {}
        for state, (cost, place) in best.items():
            for to, (more, among) in reaches[state].items():
                now[to] = min(now.get(to, (1 << 62, 0, 0, 0)), (cost + more, place, among, state))
        came.append({to: x[3] for to, x in now.items()})
        order = sorted(now, key=lambda to: now[to][1:3])
        best = {to: (now[to][0], place) for place, to in enumerate(order)}
    path = [min((cost + COSTS[INSERT] * _MISSING[state], place, state) for state, (cost, place) in best.items())[2]]
    for before in reversed(came):
        path.append(before[path[-1]])
    return path[::-1]


def _reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    short = lru_cache(maxsize=100_000)(reach)
    for batch in batches:
        found = []
        for turns in batch["turns"].to_pylist():
            of = short if len(turns) <= SHORT else reach
            found.append([x for start in _ANSWER for to in _ANSWER for x in of(turns, start).get(to, (-1, -1))])
        yield pa.record_batch([batch["conversation"], batch["first"], pa.array(found, pa.list_(pa.int64()))], ["conversation", "first", "reaches"])


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for stretches in batch["stretches"].to_pylist():
            tables = []
            for stretch in stretches:
                pairs = list(zip(stretch["reaches"][::2], stretch["reaches"][1::2]))
                tables.append([{to: x for to, x in enumerate(pairs[4 * start : 4 * start + 4]) if x[0] >= 0} for start in _ANSWER])
            path = borders(tables)
            last = len(stretches) - 1
            rows += [(s["first"], path[k], path[k + 1], k == last) for k, s in enumerate(stretches)]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))], ["first", "start", "end", "last"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, step, edit, role = [], [], [], []
        for turns, first, state, end, last in zip(*(batch[c].to_pylist() for c in ("turns", "first", "start", "end", "last"))):
            found = edits(turns, state, end)
            if last:
                found[-1] += INSERT * _MISSING[end]
            for k, letters in enumerate(found):
                for n, letter in enumerate(letters):
                    if letter == KEEP and turns[k].lower() == "s":
                        state = SYSTEM
                    elif letter != DELETE:
                        state = _ANSWER[state]
                    place.append(first + k)
                    step.append(n)
                    edit.append(letter)
                    role.append({USER: "user", ASSISTANT: "assistant"}[state] if letter in (ROLE, INSERT) else None)
        yield pa.record_batch([pa.array(place, pa.int64()), pa.array(step, pa.int32()), pa.array(edit, pa.string()), pa.array(role, pa.string())], ["place", "step", "edit", "new_role"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) with what was done to each, and the inserted ones.

    Columns: ``conv_id``; ``place`` and ``step``, by which a conversation is in order; ``edit`` (K kept,
    R given another role, D deleted, I inserted); ``fault`` (blank, duplicate of an earlier turn,
    truncated, or null); ``turn`` and ``old_role`` as they were, null for inserted turns; ``role`` and
    ``text`` as they are now.

    Turns are ordered by ``turn``, null first, then by role and text. Blank turns and duplicates are
    always deleted. Null texts are blank, a null role is none of the three, and all rows without a
    conv_id are one conversation. Other columns are ignored."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # ranges may part a conversation; a row's number has its range in the upper bits
    order = ["conv_id", "turn", "role"]
    ranges = rows.repartitionByRange(*order, F.substring("text", 1, 40)).sortWithinPartitions(*order, "text")
    rows = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "turn_repair")
    said = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    new = rows.groupBy(said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    solid = F.regexp_replace("text", WHITE, "")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = (
        F.when(solid == "", FAULTS[0]).when(F.col("new").isNull(), FAULTS[1])
        .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), FAULTS[2])
    )
    judged = rows.join(new, "place", "left").select("conv_id", "place", letter.alias("letter"), fault.alias("fault"))
    judged = stored(judged, "turn_repair")
    code = F.when(F.col("fault").isin(*FAULTS[:2]), "-").when(F.col("fault").isNotNull(), F.upper("letter")).otherwise(F.col("letter"))
    stretches = stored(
        judged.groupBy(F.struct("conv_id").alias("conversation"), F.shiftright("place", 33).alias("range"))
        .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("codes"))
        .select("conversation", "first", F.array_join("codes.code", "").alias("turns")),
        "turn_repair",
    )
    conversation = f"conversation {stretches.schema['conversation'].dataType.simpleString()}"
    crossings = (
        stretches.mapInArrow(_reaches, f"{conversation}, first long, reaches array<long>")
        .groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("first", "reaches"))).alias("stretches"))
        .select("stretches").mapInArrow(_cross, "first long, start int, end int, last boolean")
    )
    done = stretches.drop("conversation").join(crossings, "first").mapInArrow(_edit, "place long, step int, edit string, new_role string")
    own = F.col("edit") != INSERT
    return done.join(rows, "place").join(judged.select("place", "fault"), "place").select(
        "conv_id", "place", "step", "edit", F.when(own, F.col("fault")).alias("fault"), F.when(own, F.col("turn")).alias("turn"),
        F.when(own, F.col("role")).alias("old_role"), F.coalesce("new_role", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"),
    )


def repair_summary(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong and what was done, from ``repaired``, a
    result of ``repair_conversations``. A conversation without turns has zeros and an empty audit.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` turns whose
    role may not follow the one before, ``audit`` has the edits in order, and ``repaired_sha256`` digests
    the mended conversation as lines of role:text, which takes its text into one value."""
    struct = F.struct("place", "step", "edit", "fault", "old_role", "role", "text")
    rows = repaired.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    groups = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("edit").isNotNull(), struct))).alias("rows"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
    )

    def count(fault: str) -> Column:
        return F.size(F.filter("rows", lambda r: r["fault"] == fault)).cast("long").alias(fault)

    first = F.transform(F.filter("rows", lambda r: r["edit"] != INSERT), lambda r: F.substring(r["old_role"], 1, 1))
    pairs = F.zip_with("first", F.slice("first", F.lit(2), F.size("first")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")
    costs = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])
    stays = lambda r: (r["edit"] != DELETE) & (F.coalesce(r["fault"], F.lit("")) == FAULTS[2])
    cost = F.aggregate("rows", F.lit(0).cast("long"), lambda total, r: total + F.element_at(costs, r["edit"]) + F.when(stays(r), TRUNCATED_COST).otherwise(0))
    lines = F.transform(F.filter("rows", lambda r: r["edit"] != DELETE), lambda r: F.concat(r["role"], F.lit(":"), r["text"]))
    return groups.withColumn("first", first).select(
        "conv_id", "gaps", *map(count, FAULTS), illegal.alias("illegal"), cost.alias("cost"),
        F.array_join("rows.edit", "").alias("audit"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
