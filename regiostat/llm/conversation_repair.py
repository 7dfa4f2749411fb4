"""Repair the structure of conversations with a generalised LR parser over their roles.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn; none at all is sound, too. The parser reads the roles of a
conversation once. Where a turn does not fit, it follows every way to go on:
delete the turn, give it the other role, or insert an empty turn before it.
The ways share their stacks: stacks are linked cells, and of all ways that
arrive at equal stacks only the cheapest stays, by cost and then by the
letters of its edits (D, I, K, R for delete, insert, keep, rerole). So there
are never more than a few stacks, however many faults there are, and a byte
for each of them and each turn is all that is needed to read the edits back.

Only roles and faults go through the parser. The texts are shuffled once to
number the turns and once more to meet their edits, turn by turn, so that
even a conversation with a large part of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.session import stage_table

# Talk = nothing | Pairs | system Pairs;  Pairs = user assistant | Pairs user assistant.
SHIFT = {(0, "u"): 1, (0, "s"): 2, (2, "u"): 1, (3, "u"): 5, (4, "u"): 5, (1, "a"): 6, (5, "a"): 7}
# States that end a rule for Pairs, with the number of its symbols.
REDUCE = {6: 2, 7: 3}
# Where a state goes on after Pairs, and the states a conversation can end in.
GOTO = {0: 3, 2: 4}
ENDS = {0, 3, 4}
START = (0, None)
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# A character that is no white space.
VISIBLE = r"[^\x20\x09-\x0D]"
_NEVER = 1 << 60


@cache
def advance(stack: tuple, symbol: str) -> tuple | None:
    """The stack after one more role, or None if the role can't stand there."""
    to = SHIFT.get((stack[0], symbol))
    if to is None:
        return None
    stack = to, stack
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = GOTO[stack[0]], stack
    return stack


@cache
def inserted(stack: tuple) -> tuple[tuple[int, str, tuple], ...]:
    """Stacks within reach by inserting turns: (how many, their roles, stack), until one comes back."""
    found, roles = [(0, "", stack)], ""
    while True:
        role = next((r for r in ROLES if advance(stack, r)), None)
        stack = advance(stack, role)
        if any(stack == s for _, _, s in found):
            return tuple(found)
        roles += role
        found.append((len(roles), roles, stack))


@lru_cache(maxsize=1 << 16)
def steps(stack: tuple, role: str, removed: bool, truncated: bool) -> tuple[tuple[int, str, str, tuple], ...]:
    """Every way to take one turn: (cost, letters, roles that stand after it, stack)."""
    found = [(DELETE_COST, "D", "", stack)]
    if not removed:
        for n, before, at in inserted(stack):
            for symbol in "sua":
                to = advance(at, symbol)
                if to and (symbol == role or symbol in ROLES):
                    kept = symbol == role
                    found.append((n * INSERT_COST + truncated * TRUNCATED_COST + (0 if kept else REROLE_COST), "I" * n + ("K" if kept else "R"), before + symbol, to))
    return tuple(found)


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        # Per stack: (cost, place among the letters of all ways so far, number in the last turn's list).
        self.front = {START: (0, 0, 0)}
        self.back = bytearray()
        self.widths = bytearray()
        self.moves: dict[tuple[str, str], int] = {}

    def take(self, role: str, removed: bool, truncated: bool) -> None:
        """Read one turn: its role's first letter, whether it must go, and whether its text is cut off."""
        best: dict[tuple, tuple] = {}
        for stack, (cost, place, number) in self.front.items():
            for more, letters, roles, to in steps(stack, role, removed, truncated):
                way = cost + more, place, letters, number, roles
                if to not in best or way < best[to]:
                    best[to] = way
        # Two ways never start alike and then end, as each took the same turns: the earlier order decides.
        order = sorted(best, key=lambda s: best[s][1:3])
        self.front = {s: (best[s][0], i, i) for i, s in enumerate(order)}
        for s in order:
            _, _, letters, number, roles = best[s]
            self.back += bytes((number, self.moves.setdefault((letters, roles), len(self.moves))))
        self.widths.append(len(order))

    def finish(self) -> tuple[int, list[tuple[str, str]], str]:
        """(cost, letters and roles of each turn, roles inserted at the end)."""
        ways = [(cost + n * INSERT_COST, place, "I" * n, number, roles) for stack, (cost, place, number) in self.front.items()
                for n, roles, at in inserted(stack) if at[0] in ENDS]
        cost, _, _, number, last = min(ways)
        known, edits, at = list(self.moves), [], len(self.back)
        for width in reversed(self.widths):
            at -= 2 * width
            number, move = self.back[at + 2 * number], self.back[at + 2 * number + 1]
            edits.append(known[move])
        edits.reverse()
        return cost, edits, last


def numbered_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(conversation, nth, turn, role, text, fault) of every row, written once; null roles and texts are one space.

    Turns are numbered from 0 by turn (nulls first), role and text. A turn's
    first fault is 'blank', 'duplicate' (role and text came earlier in the
    conversation), 'truncated' (no full stop, ``!`` or ``?`` at its end) or null.
    """
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    turns = rows.select(F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = stage_table(turns.withColumn("nth", F.row_number().over(in_order) - 1).withColumn("same", F.md5(F.concat("role", F.lit("\0"), "text"))), "turns")
    first = turns.groupBy("conversation", "same").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(F.col("conversation").alias("c"), F.col("same").alias("s"), "first")
    found = turns.join(first, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")), "left")
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("nth") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return stage_table(found.select("conversation", "nth", "turn", "role", "text", fault.alias("fault")), "numbered-turns")


EDIT = "conversation {kind}, nth int, letters string, roles string, cost long, gaps long, blank long, duplicate long, truncated long, illegal long"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits of :func:`numbered_turns`: a row for each turn, and one for each conversation with its figures.

    ``letters`` are a turn's edits and ``roles`` the first letters of the
    roles that stand there afterwards. The row of the conversation has the
    number after the last turn; it holds what is inserted at the end, the
    whole cost, missing turn numbers, faults by kind, and neighbours whose
    roles don't fit.
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    light = turns.select("conversation", "nth", "turn", F.substring("role", 1, 1).alias("role"), "fault")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun = None, False
        out: list[tuple] = []

        def end() -> None:
            cost, edits, last = parser.finish()
            out.extend((current, i, letters, roles, None, None, None, None, None, None) for i, (letters, roles) in enumerate(edits))
            gaps = high - low + 1 - different if different else 0
            out.append((current, len(edits), "I" * len(last), last, cost, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal))

        def flush() -> pa.RecordBatch:
            types = [source, pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 6]
            names = ["conversation", "nth", "letters", "roles", "cost", "gaps", "blank", "duplicate", "truncated", "illegal"]
            columns = [pa.array(v, t) for v, t in zip(zip(*out), types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            source = batch.schema.field("conversation").type
            for name, turn, role, fault in zip(*[batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "fault")]):
                if not begun or name != current:
                    if begun:
                        end()
                    current, begun, parser, before = name, True, Repair(), None
                    faults, illegal = {"blank": 0, "duplicate": 0, "truncated": 0}, 0
                    low = high = None
                    different = 0
                if turn is not None and turn != high:
                    low, high, different = turn if low is None else low, turn, different + 1
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + role not in ("su", "ua", "au")
                before = role
                parser.take(role, fault in ("blank", "duplicate"), fault == "truncated")
            if len(out) >= 10_000:
                yield flush()
        if begun:
            end()
            yield flush()

    ordered = light.repartition("conversation").sortWithinPartitions("conversation", "nth")
    return stage_table(ordered.mapInArrow(repair, EDIT.format(kind=kind)), "repairs")


def role_name(letter: Column) -> Column:
    """The role that an inserted or changed turn gets."""
    return F.when(letter == "u", "user").when(letter == "a", "assistant")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conversation, nth, part, edit, role, text) of the repaired conversations, in the order of nth and part.

    ``part`` numbers the turns inserted before a turn and the turn itself;
    ``edit`` is K, R or I. Deleted turns are gone.
    """
    plans = repairs.where("roles <> ''").select(F.col("conversation").alias("c"), F.col("nth").alias("n"), "letters", "roles")
    turns = turns.select("conversation", "nth", F.col("role"), "text")
    joined = plans.join(turns, F.col("c").eqNullSafe(F.col("conversation")) & (F.col("n") == F.col("nth")), "left")
    edits = joined.select("c", "n", "role", "text", F.posexplode(F.split("letters", r"(?!^)(?!\z)")).alias("part", "edit"), "roles")
    own = F.substring("roles", F.col("part") + 1, F.lit(1))
    return edits.select(F.col("c").alias("conversation"), F.col("n").alias("nth"), "part", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(role_name(own)).alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
