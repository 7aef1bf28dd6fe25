"""Repair the order of turns in conversations at the least cost.

A conversation should read: perhaps a system turn, then user and assistant in
turn, ending with the assistant.  Blank and repeated turns have to go; others may
stay, change their role or go, and empty turns may be put in between.

Every length that the wanted sequence can have is a target, and the turns are
aligned with each (Wagner and Fischer's edit distance).  All targets end alike,
so one table holds the distance from every turn onward to every length.  A quick
repair gives a first cost; cells that no repair of that cost can reach are left
out (Ukkonen's band).  Among the cheapest repairs of all targets the
alphabetically first list of edits is taken.

Only one letter for each turn's role and fault goes to Python, and equal patterns
are aligned once; texts stay in Spark.  A pattern of n turns that needs a repair
of cost c takes a table of n times c numbers at most.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
IMPOSSIBLE = 1 << 40


def wanted(left: int) -> str:
    """The role that comes when ``left`` turns are left, this one included."""
    return "a" if left % 2 else "u"


def quick_cost(roles: str, faults: str) -> int:
    """The cost of going through the turns once and changing what doesn't fit."""
    cost, due = 0, "u"
    for role, fault in zip(roles, faults):
        if fault in (BLANK, DUPLICATE):
            cost += DELETE_COST
        else:
            cost += REROLE_COST * (role != due) + TRUNCATED_COST * (fault == TRUNCATED)
            due = "a" if due == "u" else "u"
    return cost + INSERT_COST * (due == "a")


class Alignment:
    """Distances from every turn onward to every length of the alternating sequence."""

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults, self.n = roles, faults, len(roles)
        most = quick_cost(roles, faults)
        # A repair of this cost deletes or inserts so many turns at most.
        self.fewer = most // DELETE_COST
        more = (most - DELETE_COST * sum(f in (BLANK, DUPLICATE) for f in faults)) // INSERT_COST
        surplus = np.arange(-self.fewer, more + 1)
        self.table = np.full((self.n + 1, len(surplus) + 1), IMPOSSIBLE)
        for i in range(self.n, -1, -1):
            left = self.n - i + surplus
            if i == self.n:
                row = np.where(left == 0, 0, IMPOSSIBLE)
            else:
                row = self.table[i + 1, 1:] + DELETE_COST
                stay = [self.stay_cost(i, role) for role in "ua"]
                row = np.minimum(row, np.where(left > 0, self.table[i + 1, :-1], IMPOSSIBLE)
                                 + np.where(left % 2, stay[1], stay[0]))
            row[left < 0] = IMPOSSIBLE
            steps = INSERT_COST * np.arange(len(row))
            self.table[i, :-1] = np.minimum.accumulate(row - steps) + steps

    def stay_cost(self, i: int, role: str) -> int:
        if self.faults[i] in (BLANK, DUPLICATE):
            return IMPOSSIBLE
        return REROLE_COST * (self.roles[i] != role) + TRUNCATED_COST * (self.faults[i] == TRUNCATED)

    def cost(self, i: int, left: int) -> int:
        """The least cost of making ``left`` turns of turn i and those after it."""
        column = left - (self.n - i) + self.fewer
        return int(self.table[i, column]) if 0 <= column < self.table.shape[1] - 1 else IMPOSSIBLE

    def lengths(self, i: int) -> range:
        """The even lengths that turn i and those after it can be aligned with."""
        first = max(0, self.n - i - self.fewer)
        return range(first + first % 2, self.n - i - self.fewer + self.table.shape[1] - 1, 2)

    def audit(self, i: int, left: int) -> str:
        """The alphabetically first edits of the least cost."""
        edits = []
        while i < self.n or left:
            cost = self.cost(i, left)
            if i < self.n and self.cost(i + 1, left) + DELETE_COST == cost:
                edits.append(DELETE)
                i += 1
            elif left and self.cost(i, left - 1) + INSERT_COST == cost:
                edits.append(INSERT)
                left -= 1
            else:
                edits.append(KEEP if self.roles[i] == wanted(left) else REROLE)
                i, left = i + 1, left - 1
        return "".join(edits)


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """(cost, edits) for turns given by the first letter of their role and their fault."""
    table = Alignment(roles, faults)
    targets = [(table.cost(0, left), 0, left) for left in table.lengths(0)]
    for i, (role, fault) in enumerate(zip(roles, faults)):
        if DELETE_COST * i > min(targets)[0]:
            break
        if role == "s" and fault in (TRUNCATED, SOUND):
            opening = DELETE_COST * i + TRUNCATED_COST * (fault == TRUNCATED)
            targets += [(opening + table.cost(i + 1, left), i + 1, left) for left in table.lengths(i + 1) if left]
    least = min(targets)[0]
    return least, min((DELETE * (i - 1) + KEEP if i else "") + table.audit(i, left)
                      for cost, i, left in targets if cost == least)


def _edits(audit: str, roles: str) -> list[tuple[int, str | None]]:
    """(turn, new role) for each turn of the repaired conversation; -1 for an empty one."""
    repaired, i, due = [], 0, "user"
    for edit in audit:
        if edit != DELETE:
            opening = edit == KEEP and roles[i] == "s"
            repaired.append((-1 if edit == INSERT else i, None if edit == KEEP else due))
            due = due if opening else "assistant" if due == "user" else "user"
        i += edit != INSERT
    return repaired


REPAIR = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "edits array<struct<turn:int,role:string>>")


def _repair(roles: pd.Series, states: pd.Series, contents: pd.Series) -> pd.DataFrame:
    rows, cheapest = [], lru_cache(maxsize=None)(cheapest_repair)
    for role, state, content in zip(roles, states, contents):
        seen, faults = set(), []
        for s, c in zip(state, content):
            faults.append(s if s == BLANK else DUPLICATE if c in seen else s)
            seen.add(c)
        faults = "".join(faults)
        cost, audit = cheapest(role, faults)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(role, role[1:]))
        rows.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit,
                     [{"turn": t, "role": r} for t, r in _edits(audit, role)]))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def _letter(text: Column) -> Column:
    """How a turn ends: blank, truncated or sound."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and its result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are sorted by number, null first, ties by role and text.  A
    null role or text counts as empty.  Each turn has one fault at most: blank,
    duplicate (role and text as in an earlier turn) or truncated (no full stop,
    exclamation or question mark at the end).

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles
    mustn't follow each other.  ``audit`` has a letter for each edit: K keep, R new
    role, D delete, I insert.  ``repaired`` is an array of ``role`` and ``text``;
    it is empty if no turn was worth keeping.
    """
    fields = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    joined = lambda letter: F.array_join(F.transform("turns", letter), "")
    initial = lambda t: F.when(F.substring(t["role"], 1, 1).isin("s", "u", "a"), F.substring(t["role"], 1, 1)).otherwise("-")
    content = lambda t: F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256)
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    found = F.pandas_udf(_repair, REPAIR)(
        joined(initial), joined(lambda t: _letter(t["text"])), F.transform("turns", content))
    rows = rows.select("conv_id", "turns", found.alias("found"), F.coalesce(
        F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).alias("gaps"))
    turn = lambda e: F.get("turns", e["turn"])
    repaired = F.transform("found.edits", lambda e: F.struct(
        F.coalesce(e["role"], turn(e)["role"]).alias("role"),
        F.when(e["turn"] < 0, "").otherwise(turn(e)["text"]).alias("text")))
    return rows.select("conv_id", F.col("gaps").cast("long").alias("gaps"), "found.blank", "found.duplicate",
                       "found.truncated", "found.illegal", "found.cost", "found.audit", repaired.alias("repaired"))
