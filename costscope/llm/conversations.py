"""Finds faults in the turns of conversations and repairs their structure at the least cost.

A conversation should hold one optional system turn and then pairs of a user
and an assistant turn. Turns are kept, given another role, deleted or inserted;
every edit has a cost, and an *audit* records the edits by their initials.

The cheapest edits are found by dynamic programming over the turns. Of equally
cheap audits the one that sorts first wins. Audits share their beginnings as
linked nodes, so a step copies nothing; two of them are compared by a search
for their longest common beginning, through hashes of beginnings and ancestors
at powers of two.

A long conversation is cut into stretches of turns. Each is solved for every
role order it may start from, in tasks of its own, and the solutions are then
joined by the same programme over stretches.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.llm.ranking import ranked
from costscope.operators.linked import landed

STRETCH = 4096
#: Characters of a text by which turns with the same number and role are ordered, before its digest decides.
OPENING = 64
SPACES = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED_COST = 3

# What the roles so far allow next: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or renamed turn; it is a user turn unless one has just come.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)

# A turn as one letter: the initial of its role (x for any other), as it is, in upper case if the text is unfinished,
# or the letter after it if the turn must go.
INITIALS, MUST_GO = "suax", "tvby"


class Audit:
    """A sequence of edits: a piece of text after a shared beginning.

    ``ancestors`` are the nodes 1, 2, 4, ... pieces back, ``hash`` is that of
    the whole text. Equal hashes are never trusted: the texts are compared back
    to the node that both share, which for equal texts is usually next to them.
    """

    __slots__ = ("piece", "length", "hash", "ancestors")
    MODULUS = 10 ** 18 + 9

    def __init__(self, before: Audit | None, piece: str):
        self.piece = piece
        self.length = len(piece) + (before.length if before else 0)
        self.hash = self.extended(before, piece)
        self.ancestors = []
        while before:
            self.ancestors.append(before)
            k = len(self.ancestors) - 1
            before = before.ancestors[k] if k < len(before.ancestors) else None

    @classmethod
    def extended(cls, before: Audit | None, piece: str) -> int:
        start = before.hash if before else 0
        return (start * pow(256, len(piece), cls.MODULUS) + int.from_bytes(piece.encode("ascii"))) % cls.MODULUS

    def before(self) -> Audit | None:
        return self.ancestors[0] if self.ancestors else None

    def start(self) -> int:
        return self.length - len(self.piece)

    def holder(self, end: int) -> Audit:
        """The node that holds the character before ``end``, which is 1 at least."""
        at = self
        while at.start() >= end:
            at = next(a for a in reversed(at.ancestors) if a.length >= end)
        return at

    def hash_to(self, end: int) -> int:
        at = self.holder(end)
        return self.extended(at.before(), at.piece[:end - at.start()])

    def text(self) -> str:
        return unshared(self, None, self.length)[0]

    def __lt__(self, other: Audit) -> bool:
        if self.before() is other.before():
            return self.piece < other.piece
        low, high = 0, min(self.length, other.length)
        while low < high:
            middle = (low + high + 1) // 2
            if self.hash_to(middle) == other.hash_to(middle):
                low = middle
            else:
                high = middle - 1
        mine, others = unshared(self.holder(low), other.holder(low), low) if low else ("", "")
        if mine != others:  # different texts with one hash
            return mine < others
        if low == min(self.length, other.length):
            return self.length < other.length
        a, b = self.holder(low + 1), other.holder(low + 1)
        return a.piece[low - a.start()] < b.piece[low - b.start()]


def unshared(a: Audit | None, b: Audit | None, end: int) -> tuple[str, str]:
    """The texts of two audits up to ``end``, without the beginning whose nodes they share."""
    pieces: tuple[list[str], list[str]] = ([], [])
    while a is not b:
        later = b is None or a is not None and a.length >= b.length
        node = a if later else b
        pieces[0 if later else 1].append(node.piece[:max(0, end - node.start())])
        a, b = (node.before(), b) if later else (a, node.before())
    return "".join(reversed(pieces[0])), "".join(reversed(pieces[1]))


# The cost and audit of the best way to each state; tuples compare by cost first.
Cells = dict[int, tuple[int, Audit | None]]


def offer(cells: Cells, state: int, cost: int, before: Audit | None, piece: str) -> bool:
    """Take ``before`` followed by ``piece`` as the way to ``state`` if none so far is better."""
    if state in cells and cells[state][0] < cost:
        return False
    new = (cost, Audit(before, piece))
    if state in cells and not new < cells[state]:
        return False
    cells[state] = new
    return True


def with_inserts(cells: Cells) -> Cells:
    """Allow turns to be inserted; two in a row reach every state that inserting can reach."""
    cells, latest = dict(cells), list(cells)
    for _ in range(2):
        latest = [NEXT[state] for state in latest
                  if offer(cells, NEXT[state], cells[state][0] + COST[INSERT], cells[state][1], INSERT)]
    return cells


def after_turn(cells: Cells, turn: str) -> Cells:
    out: Cells = {}
    for state, (cost, audit) in with_inserts(cells).items():
        offer(out, state, cost + COST[DELETE], audit, DELETE)
        if turn in MUST_GO:
            continue
        stays = cost + (UNFINISHED_COST if turn.isupper() else 0)
        offer(out, NEXT[state], stays + COST[REROLE], audit, REROLE)
        kept = kept_state(state, turn)
        if kept is not None:
            offer(out, kept, stays + COST[KEEP], audit, KEEP)
    return out


def kept_state(state: int, turn: str) -> int | None:
    """The state after a turn that keeps its role, None if its role does not fit."""
    if turn.lower() == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if turn.lower() == ROLE[NEXT[state]][0] else None


@lru_cache(50_000)
def solved(turns: str, first: bool) -> list[dict]:
    """The cheapest audit of a stretch from each state it may start in to each state it may end in."""
    found = []
    for start in (START,) if first else range(4):
        cells: Cells = {start: (0, None)}
        for turn in turns:
            cells = after_turn(cells, turn)
        found += [{"start": start, "end": end, "cost": cost, "audit": unshared(audit, None, audit.length)[0]}
                  for end, (cost, audit) in cells.items()]
    return found


def joined(stretches: list[list[dict]]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of a conversation, and for each stretch the state before it and its edits.

    Turns inserted after the last one belong to the last stretch.
    """
    cells: Cells = {START: (0, None)}
    for stretch in stretches:
        out: Cells = {}
        for s in stretch:
            if s["start"] in cells:
                offer(out, s["end"], cells[s["start"]][0] + s["cost"], cells[s["start"]][1], s["audit"])
        cells = out
    cells = with_inserts(cells)
    cost, audit = min(cells[state] for state in COMPLETE if state in cells)
    pieces = []
    while audit:
        pieces.append(audit.piece)
        audit = audit.before()
    pieces.reverse()
    state, chosen = START, []
    for stretch, piece in zip(stretches, pieces):
        chosen.append((state, piece))
        state = next(s["end"] for s in stretch if s["start"] == state and s["audit"] == piece)
    chosen[-1] = (chosen[-1][0], "".join(pieces[len(chosen) - 1:]))
    return cost, chosen


def steps(audit: str, turns: str, state: int) -> list[dict]:
    """The edits of a stretch one by one: the turn's place there and its new role, where it has them."""
    place, out = 0, []
    for edit in audit:
        new_role = None
        if edit == KEEP:
            state = kept_state(state, turns[place])
        elif edit != DELETE:
            state = NEXT[state]
            new_role = ROLE[state]
        out.append({"edit": edit, "place": None if edit == INSERT else place, "new_role": new_role})
        place += edit != INSERT
    return out


def misplaced(turns: str) -> int:
    """Neighbours whose roles do not follow each other in a sound conversation."""
    roles = turns.lower().translate(str.maketrans(MUST_GO, INITIALS))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


TEXT, NUMBER = pa.string(), pa.int64()
SOLUTIONS = pa.list_(pa.struct([("start", NUMBER), ("end", NUMBER), ("cost", NUMBER), ("audit", TEXT)]))
CHOICE = pa.struct([("cost", NUMBER), ("illegal", NUMBER), ("stretches", pa.list_(pa.struct(
    [("state", NUMBER), ("audit", TEXT), ("first", NUMBER), ("turns", TEXT)])))])
STEPS = pa.list_(pa.struct([("edit", TEXT), ("place", NUMBER), ("new_role", TEXT)]))


def _solved(turns: pa.Array, first: pa.Array) -> pa.Array:
    return pa.array(map(solved, turns.to_pylist(), first.to_pylist()), SOLUTIONS)


def _joined(stretches: pa.Array) -> pa.Array:
    out = []
    for rows in stretches.to_pylist():
        cost, chosen = joined([r["solutions"] for r in rows])
        first, parts = 0, []
        for (state, audit), row in zip(chosen, rows):
            parts.append({"state": state, "audit": audit, "first": first, "turns": row["turns"]})
            first += len(audit)
        out.append({"cost": cost, "illegal": misplaced("".join(r["turns"] for r in rows)), "stretches": parts})
    return pa.array(out, CHOICE)


def _steps(audits: pa.Array, turns: pa.Array, states: pa.Array) -> pa.Array:
    return pa.array(map(steps, audits.to_pylist(), turns.to_pylist(), states.to_pylist()), STEPS)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first fault and its letter, but without its text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    filled = F.rtrim(text, F.lit(SPACES))
    thin = landed(turns.select(
        F.struct("conv_id").alias("conv"), "turn", role.alias("role"), F.left(text, F.lit(OPENING)).alias("opening"),
        F.sha2(text, 256).alias("digest"), (filled == "").alias("blank"),
        (~F.right(filled, F.lit(1)).isin(".", "!", "?")).alias("unfinished")), "conversations")
    placed = landed(ranked(thin, "conv", ["turn", "role", "opening", "digest"]).drop("of", "opening"), "conversations")
    repeated = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate") \
        .when(F.col("unfinished"), "truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, INITIALS, MUST_GO)) \
        .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return landed(placed.join(repeated, ["conv", "role", "digest"], "left").withColumn("fault", fault)
                  .withColumn("letter", letter).drop("blank", "unfinished", "first"), "conversations")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(a report per conversation, the turns of the repaired conversations).

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns go by number, nulls first, then by role and text. A turn's first fault
    counts: *blank* text, *duplicate* of an earlier turn of the conversation, or
    a *truncated* text, which does not end a sentence. Blank and duplicate turns
    are deleted. A null text is blank, a null role fits nowhere, and turns
    without a ``conv_id`` form one conversation.

    The report has ``conv_id``, missing turn numbers as ``gaps``, the number of
    turns with each fault, ``illegal`` neighbours, the ``cost`` and the
    ``audit``. The repaired turns have ``conv_id, position, turn, role, text,
    edit``; inserted ones have no number and an empty text.
    """
    found = with_faults(turns)
    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))
    stretches = found.groupBy("conv", F.expr(f"place div {STRETCH}").alias("stretch")).agg(
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("turns"))
    solve = F.arrow_udf(_solved, "array<struct<start: long, end: long, cost: long, audit: string>>")
    join = F.arrow_udf(_joined, "cost long, illegal long, stretches array<struct<state: long, audit: string, "
                                "first: long, turns: string>>")
    plans = landed(
        stretches.withColumn("solutions", solve("turns", F.col("stretch") == 0)).groupBy("conv").agg(
            F.array_sort(F.collect_list(F.struct("stretch", "turns", "solutions"))).alias("all"))
        .select("conv", join("all").alias("plan")).select("conv", "plan.*"), "conversations")

    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    report = found.groupBy("conv").agg(gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated"))) \
        .join(plans, "conv").select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                    F.array_join("stretches.audit", "").alias("audit"))

    step = F.arrow_udf(_steps, "array<struct<edit: string, place: long, new_role: string>>")
    edits = plans.select("conv", F.posexplode("stretches").alias("stretch", "s")) \
        .select("conv", "stretch", "s.first", F.posexplode(step("s.audit", "s.turns", "s.state")).alias("n", "e")) \
        .where(F.col("e.edit") != DELETE).select(
            "conv", (F.col("first") + F.col("n")).alias("position"), "e.edit", "e.new_role",
            (F.col("e.place") + F.col("stretch") * STRETCH).alias("place"))
    # Turns that stay differ in role or text, so these name one of them; its text is read once more, by its digest.
    name = ["conv", "old_role", "digest"]
    texts = turns.select(F.struct("conv_id").alias("conv"), F.coalesce("role", F.lit("")).alias("old_role"),
                         F.sha2("text", 256).alias("digest"), "text").dropDuplicates(name)
    repaired = edits.join(found.select("conv", "place", "turn", F.col("role").alias("old_role"), "digest"),
                          ["conv", "place"], "left").join(texts, name, "left").select(
        "conv.conv_id", "position", "turn", F.coalesce("new_role", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
    return report, repaired
