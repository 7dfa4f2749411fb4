import itertools
import random
import re

from regiostat.llm.conversation_repair import Repair, numbered_turns, plan_repairs, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Try all edits: (cost, letters) of the best for (role, removed, truncated) turns."""
    best = None
    for edits in itertools.product("DKua", repeat=len(turns)):
        if any(e != "D" and removed for e, (_, removed, _) in zip(edits, turns)):
            continue
        cost = sum(3 if e == "D" else (0 if e == "K" else 2) + truncated for e, (_, _, truncated) in zip(edits, turns))
        for extra in itertools.product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
            total = cost + 2 * sum(map(len, extra))
            if best and total > best[0]:
                continue
            roles, letters = "", ""
            for before, edit, (role, _, _) in zip(extra, edits, turns):
                roles += before + ("" if edit == "D" else role if edit == "K" else edit)
                letters += "I" * len(before) + (edit if edit in "DK" else "R")
            if SOUND.fullmatch(roles + extra[-1]):
                best = min(best or (total, "~"), (total, letters + "I" * len(extra[-1])))
    return best


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(11)
    cases = [[(r, False, False) for r in roles] for n in range(4) for roles in itertools.product("sua", repeat=n)]
    cases += [[(rng.choice("suax "), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(1, 4))] for _ in range(150)]
    for turns in cases:
        parser = Repair()
        for role, removed, truncated in turns:
            parser.take(role, removed, removed or truncated)
        cost, edits, last = parser.finish()
        roles = "".join(r for _, r in edits) + last
        assert SOUND.fullmatch(roles)
        assert (cost, "".join(e for e, _ in edits) + "I" * len(last)) == cheapest([(r, x, t and not x) for r, x, t in turns]), turns


def test_long_conversations_stay_linear():
    parser = Repair()
    for i in range(30_000):
        parser.take("u", i % 5 == 0, False)
    cost, edits, last = parser.finish()
    assert len(edits) == 30_000 and SOUND.fullmatch("".join(r for _, r in edits) + last)
    assert len(parser.back) <= 30_000 * 16


def test_conversations_of_any_kind(spark):
    # Conversations made up for the test.
    rows = [(1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hello?", 9), (1, 2, "assistant", "Hi.", 9),
            (2, 0, "user", "Hello?", 9), (2, 0, "user", "Hello?", 9), (2, 4, "assistant", "I was going to", 9),
            (3, None, None, None, None), (3, 3, "assistant", "Yes.", 9), (None, 5, "user", "Who?", 9), (None, 5, "user", " \n", 9)]
    turns = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, nth int").repartition(4))
    repairs = plan_repairs(turns)
    totals = {r.conversation: r for r in repairs.where("cost IS NOT NULL").collect()}
    letters = {c: "".join(r.letters for r in sorted((r for r in repairs.collect() if r.conversation == c), key=lambda r: r.nth)) for c in totals}
    assert letters == {1: "KKK", 2: "KDK", 3: "DIK", None: "DKI"}
    assert {c: (r.cost, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for c, r in totals.items()} == {
        1: (0, 0, 0, 0, 0, 0), 2: (4, 3, 0, 1, 1, 1), 3: (5, 0, 1, 0, 0, 1), None: (5, 0, 1, 0, 0, 1)}
    whole = [(r.conversation, r.edit, r.role, r.text) for r in repaired_turns(turns, repairs).orderBy("conversation", "nth", "part").collect()]
    assert whole == [(None, "K", "user", "Who?"), (None, "I", "assistant", ""), (1, "K", "system", "Be kind."), (1, "K", "user", "Hello?"), (1, "K", "assistant", "Hi."),
                     (2, "K", "user", "Hello?"), (2, "K", "assistant", "I was going to"), (3, "I", "user", ""), (3, "K", "assistant", "Yes.")]


def test_no_rows(spark):
    turns = numbered_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert repaired_turns(turns, plan_repairs(turns)).count() == 0
