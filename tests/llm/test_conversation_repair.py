"""Conversation repair against all possible edits. All turns here are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from slateflow.llm.conversation_repair import Repair, repair_conversations, report_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = re.compile(r"(s?(ua)+)?")


def every_repair(rows, done=("", 0, "")):
    """(cost, edit letters, role initials) of all ways to edit ``(role, fault)`` rows."""
    roles, cost, letters = done
    for n in range(3 if not rows else 2):
        for added in map("".join, itertools.product("ua", repeat=n)):
            so_far, price, edits = roles + added, cost + 2 * n, letters + "I" * n
            if not rows:
                if DIALOGUE.fullmatch(so_far):
                    yield price, edits, so_far
                continue
            (role, fault), *rest = rows
            yield from every_repair(rest, (so_far, price + 3, edits + "D"))
            if fault not in ("blank", "duplicate"):
                price += fault == "truncated"
                yield from every_repair(rest, (so_far + (role[:1] or "?"), price, edits + "K"))
                for new in "ua":
                    yield from every_repair(rest, (so_far + new, price + 2, edits + "R"))


def test_the_cheapest_edits_are_found():
    chance = random.Random(3)
    for _ in range(150):
        rows = [(chance.choice(["system", "user", "user", "assistant", "tool", ""]),
                 chance.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(chance.randrange(5))]
        repair, found = Repair(), []
        for role, fault in rows:
            repair.add(0, role, "text", fault)
            found += repair.decided()
        found += repair.finish()
        letters = "".join(edit for _, edit, *_ in found)
        roles = "".join(role[:1] or "?" for _, edit, _, role, *_ in found if edit != "D")
        best = min(every_repair(rows))
        assert (letters, roles) == best[1:], rows


def test_edits_leave_as_soon_as_they_are_decided():
    repair, undecided = Repair(), 0
    for i in range(10_000):
        repair.add(i, "user" if i % 2 == 0 else "assistant", "text", "")
        undecided += 1 - len(list(repair.decided()))
        assert undecided < 10


def test_odd_conversations(rows):
    turns = rows(SCHEMA, *[dict(zip(("conv_id", "turn", "role", "text"), r, strict=True)) for r in [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Hello."),
        (2, None, None, None), (2, 3, "system", "\t\n"),
        (3, 0, "user", "x" * 300_000), (3, 1, "assistant", "Fine!"),
        (None, 7, "assistant", "Alone?")]]).withColumns({c: F.lit("clash") for c in ("id", "fault", "content", "edit")})
    repaired = repair_conversations(turns).where("conv_id = 1").select("edit", "fault").collect()
    assert [tuple(r) for r in repaired] == [("keep", ""), ("keep", ""), ("delete", "duplicate"), ("delete", "duplicate")]
    report = {r.conv_id: tuple(r)[1:-1] for r in report_repairs(turns).collect()}
    assert report == {1: (2, 0, 2, 0, 1, 6, "KKDD"), 2: (0, 2, 0, 0, 1, 6, "DD"),
                      3: (0, 0, 0, 1, 0, 1, "KK"), None: (0, 0, 0, 0, 0, 2, "IK")}
    assert report_repairs(turns.where("false")).count() == 0
