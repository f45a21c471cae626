"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from costscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def least_audit(turns: str) -> tuple[int, str]:
    """Cost and audit of the best way through the turns, trying every edit; texts are compared whole."""
    best = None

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        after = roles[-1:]
        if i == len(turns) and after in ("", "a"):
            best = min(best or (cost, audit), (cost, audit))
        new = "a" if after == "u" else "u"
        if inserted < 3:
            go(i, roles + new, cost + 3, audit + "I", inserted + 1)
        if i == len(turns):
            return
        go(i + 1, roles, cost + 4, audit + "D", 0)
        if turns[i] in conversations.MUST_GO:
            return
        cost += 3 * turns[i].isupper()
        role = turns[i].lower()
        go(i + 1, roles + new, cost + 3, audit + "R", 0)
        if role == new or role == "s" and not roles:
            go(i + 1, roles + role, cost, audit + "K", 0)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("modulus", [10 ** 18 + 9, 3])  # with 3, most hashes collide
def test_audits_are_the_cheapest_and_then_the_least(monkeypatch, modulus):
    monkeypatch.setattr(conversations.Audit, "MODULUS", modulus)
    conversations.solved.cache_clear()
    draw = random.Random(5)
    for _ in range(600):
        turns = "".join(draw.choices("suaxSUAXtvby", k=draw.randint(1, 5)))
        size = draw.randint(1, len(turns))
        parts = [turns[i:i + size] for i in range(0, len(turns), size)]
        cost, chosen = conversations.joined([conversations.solved(p, i == 0) for i, p in enumerate(parts)])
        assert (cost, "".join(audit for _, audit in chosen)) == least_audit(turns), (turns, size)
    conversations.solved.cache_clear()


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
            (1, 5, "user", "And then"), (2, None, "tool", "Result."), (2, 7, "assistant", None), (None, 1, None, "Odd."),
            (3, 1, "user", " \t"), (4, 1, "assistant", "Yes! \n")]
    report, repaired = conversations.repair(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4 + 4, "KKKDD"), 2: (0, 1, 0, 0, 1, 4 + 4, "DD"), None: (0, 0, 0, 0, 0, 4, "D"),
                   3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "IK")}
    turns = sorted(tuple(r) for r in repaired.collect() if r.conv_id != 4)
    assert turns == [(1, 0, 0, "system", "Be kind.", "K"), (1, 1, 1, "user", "Hello?", "K"), (1, 2, 2, "assistant", "Hi.", "K")]
    assert [tuple(r) for r in repaired.where("conv_id = 4").orderBy("position").collect()] == [
        (4, 0, None, "user", "", "I"), (4, 1, 1, "assistant", "Yes! \n", "K")]


def test_stretches_change_nothing(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), draw.choice("abcdefgh") * 3 + draw.choice([".", ""]), None)
            for c in range(20) for t in range(draw.randint(1, 40))] + [(99, 1, "user", "long. " * 50_000, None)]
    turns = spark.createDataFrame(rows, SCHEMA)

    def result():
        return [sorted(map(str, df.collect())) for df in conversations.repair(turns)]

    whole = result()
    monkeypatch.setattr(conversations, "STRETCH", 7)
    assert result() == whole


def test_no_turns(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
