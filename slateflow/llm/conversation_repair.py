"""Repair the order of roles in conversations with the cheapest edits.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn. Blank and repeated turns go; others may be kept, given another
role or deleted, and empty turns may be inserted.

The search is a Viterbi pass over a conversation's rows in order. Up to four
candidate repairs survive each row, one for each state of the dialogue. They share
their past in a tree of back pointers with reference counts. As soon as all
survivors descend from one edit, everything up to it is final and leaves the task,
so memory holds only what is undecided, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: A survivor that costs more than this above the cheapest cannot win: two inserted turns and
#: the deletion of a later system row let the cheapest go on like any other.
SPREAD = 2 * INSERT + DELETE
#: What the dialogue so far is: nothing, only a system turn, open after a user turn, or complete.
EMPTY, SYSTEM, OPEN, COMPLETE = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, **{(state, "u"): OPEN for state in (EMPTY, SYSTEM, COMPLETE)}, (OPEN, "a"): COMPLETE}
ROLES = {"u": "user", "a": "assistant"}


def insertions(state: int) -> Iterator[tuple[int, str]]:
    """States within reach by inserting turns, and the initials of these turns' roles."""
    yield state, ""
    added = ""
    for _ in range(2):
        initial = "a" if state == OPEN else "u"
        state, added = NEXT[state, initial], added + initial
        yield state, added


def moves(initial: str, fault: str) -> list[tuple[int, int, int, str, str, str]]:
    """Every way past a row: from state, to state, cost, letters of the edits, inserted roles, new role.

    The new role is "" for a row that stays as it is or is deleted.
    """
    out = []
    for start in range(4):
        for state, added in insertions(start):
            cost, letters = INSERT * len(added), "I" * len(added)
            out.append((start, state, cost + DELETE, letters + "D", added, ""))
            if fault in ("blank", "duplicate"):
                continue
            cost += UNFINISHED * (fault == "truncated")
            if (state, initial) in NEXT:
                out.append((start, NEXT[state, initial], cost, letters + "K", added, ""))
            out += [(start, NEXT[state, r], cost + REROLE, letters + "R", added, r) for r in "ua" if (state, r) in NEXT]
    return out


MOVES = {(i, f): moves(i, f) for i in ("s", "u", "a", "") for f in ("", "blank", "duplicate", "truncated")}


class Edit:
    """A node of the tree: what happens to one row, after the edit ``before``."""

    __slots__ = ("before", "users", "row")

    def __init__(self, before: Edit | None, row: tuple):
        self.before, self.users, self.row = before, 0, row
        if before is not None:
            before.users += 1


class Repair:
    """The survivors of one conversation.

    A survivor is its cost, its rank and its last edit. Ranks order the whole edit
    letters of the survivors alphabetically. Letters of a row end in one that no
    insertion has, so a difference between two survivors stays decided, and the
    rank with the new letters compares complete histories.
    """

    def __init__(self):
        self.settled = Edit(None, ())
        self.settled.users = 1
        self.survivors = {EMPTY: (0, 0, self.settled)}
        self.waiting, self.patience = 0, 16

    def add(self, turn, role: str, text: str, fault: str) -> None:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        best = {}
        for move in MOVES[initial, fault]:
            start, end, cost, letters, _, _ = move
            if start in self.survivors:
                so_far, rank, _ = self.survivors[start]
                found = (so_far + cost, rank, letters)
                if end not in best or found < best[end][0]:
                    best[end] = (found, move)
        limit = min(found[0] for found, _ in best.values()) + SPREAD
        best = {end: way for end, way in best.items() if way[0][0] <= limit}
        ranks = {key: i for i, key in enumerate(sorted({found[1:] for found, _ in best.values()}))}
        survivors = {}
        for end, (found, (start, _, _, letters, added, new)) in best.items():
            edit = self.insert(self.survivors[start][2], added)
            edit = Edit(edit, (turn, letters[-1], role, ROLES.get(new, role), text, fault))
            edit.users += 1
            survivors[end] = (found[0], ranks[found[1:]], edit)
        self.replace(survivors)
        self.waiting += 1

    def insert(self, edit: Edit, added: str) -> Edit:
        for initial in added:
            edit = Edit(edit, (None, "I", None, ROLES[initial], "", ""))
        return edit

    def replace(self, survivors: dict) -> None:
        """Give up the last survivors, and every edit that only they used."""
        for _, _, edit in self.survivors.values():
            edit.users -= 1
            while not edit.users and edit.before is not None:
                edit = edit.before
                edit.users -= 1
        self.survivors = survivors

    def decided(self) -> Iterator[tuple]:
        """Edits that all survivors share and that were not returned before."""
        edit, path = next(iter(self.survivors.values()))[2], []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        while path and self.settled.users == 1:
            self.settled = path.pop()
            self.settled.before = None
            yield self.settled.row
        self.waiting, self.patience = 0, max(16, len(path))  # so that long undecided parts are seldom walked

    def finish(self) -> Iterator[tuple]:
        """The rest of the cheapest repair."""
        ends = [((cost + INSERT * len(added), rank, "I" * len(added)), added, edit)
                for start, (cost, rank, edit) in self.survivors.items()
                for state, added in insertions(start) if state in (EMPTY, COMPLETE)]
        _, added, edit = min(ends, key=lambda end: end[0])
        last = self.insert(edit, added)
        last.users += 1
        self.replace({COMPLETE: (0, 0, last)})
        yield from self.decided()


EDIT_NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
EDIT_COLUMNS = "turn bigint, edit string, old_role string, role string, text string, fault string"


def repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose rows arrive together and in order.

    Before the rows of a turn come the hashes of the contents that occur there
    for the first time. All other rows of the turn are duplicates.
    """
    current, repair, new, new_turn = None, None, set(), None
    ids, rows, kind = [], [], None

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        columns[1] = [EDIT_NAMES[e] for e in columns[1]]
        types = [pa.int64()] + [pa.string()] * 5
        arrays = [pa.array(ids, kind), *map(pa.array, columns, types)]
        ids.clear()
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, ["id", "turn", "edit", "old_role", "role", "text", "fault"])

    def take(edits: Iterator[tuple]) -> None:
        found = list(edits)
        rows.extend(found)
        ids.extend([current] * len(found))

    for batch in batches:
        kind = batch.schema.field("id").type
        for row_id, turn, role, text, fault, content in zip(*(batch[c].to_pylist() for c in (
                "id", "turn", "role", "text", "fault", "content")), strict=True):
            if repair is None or row_id != current:
                if repair is not None:
                    take(repair.finish())
                current, repair, new, new_turn = row_id, Repair(), set(), None
            if turn != new_turn:
                new, new_turn = set(), turn
            if role is None:
                new.add(content)
                continue
            if not fault or fault == "truncated":
                if content in new:
                    new.remove(content)
                else:
                    fault = "duplicate"
            repair.add(turn, role, text, fault)
            if repair.waiting >= repair.patience:
                take(repair.decided())
        if rows:
            yield flush()
    if repair is not None:
        take(repair.finish())
        if rows:
            yield flush()


def fault_of(text: Column) -> Column:
    """What is wrong with a turn's text by itself: "blank", "truncated" or "" for nothing."""
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(last == "", "blank").when(last.isin(".", "!", "?"), "").otherwise("truncated")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row each, in order.

    Returns the id, ``turn``, ``edit`` (keep, rerole, delete or insert),
    ``old_role``, ``role``, ``text`` and ``fault``: blank, duplicate (role and
    text occurred before), truncated (no sentence mark at the end) or "". Without
    the deleted rows these are the repaired conversations.

    The edits of a conversation are those of least total cost: 2 for a new role
    or an inserted turn, 3 for a deletion, 1 for every truncated turn that stays.
    Among equal costs, the alphabetically first sequence of edits counts.

    Only the first letter of a role matters. Rows are read by turn, null first,
    and within one turn by role and text. Null roles and texts count as empty;
    rows with a null id form one conversation. An empty table gives an empty result.

    A conversation streams through one task in order, whatever its length.
    """
    rows = turns.select(turns[id_col].alias("id"), turns[turn_col].cast("bigint").alias("turn"),
                        F.coalesce(turns[role_col], F.lit("")).alias("role"),
                        F.coalesce(turns[text_col], F.lit("")).alias("text"))
    rows = rows.select("*", fault_of(F.col("text")).alias("fault"),
                       F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))).alias("content"))
    # null turns come first, so a content that has one occurs there first
    first = F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("turn")
    firsts = rows.where("fault != 'blank'").groupBy("id", "content").agg(first)
    no_text = F.lit(None).cast("string")
    marks = firsts.select("id", "turn", no_text.alias("role"), no_text.alias("text"), no_text.alias("fault"), "content")
    ordered = rows.union(marks).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    id_type = turns.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(repair_rows, f"id {id_type}, {EDIT_COLUMNS}").withColumnRenamed("id", id_col)


REPORT_COLUMNS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                  "audit string, repaired_sha256 string")


def report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its edits in order."""
    id_type = None

    def edits():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema[0].type
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    for conversation, rows in groupby(edits(), key=lambda row: row[0]):
        count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        digest, audit, cost, illegal, turns = hashlib.sha256(), [], 0, 0, 0
        first_turn = last_turn = last_role = None
        started = False
        for _, turn, edit, old_role, role, text, fault in rows:
            audit.append(edit[0].upper())
            cost += {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
            cost += UNFINISHED * (fault == "truncated" and edit != "delete")
            if edit != "delete":
                digest.update(("\n" * started + role + ":" + text).encode("utf-8", "surrogatepass"))
                started = True
            if edit == "insert":
                continue
            if fault:
                count[fault] += 1
            illegal += last_role is not None and last_role + old_role[:1] not in ("su", "ua", "au")
            last_role = old_role[:1]
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn, turns = turn, turns + 1
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        values = [gaps, *count.values(), illegal, cost, "".join(audit), digest.hexdigest()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation], id_type), *(pa.array([v]) for v in values)],
            ["id", "gaps", *count, "illegal", "cost", "audit", "repaired_sha256"])


def report_repairs(turns: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """Faults, cost and edits of every conversation, and a hash of its repaired form.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring rows whose roles may not follow each other, and
    ``audit`` holds the edits' initials. Conversations without rows are missing.
    """
    edits = repair_conversations(turns, id_col, **columns)
    id_type = turns.schema[id_col].dataType.simpleString()
    return edits.mapInArrow(report_rows, f"id {id_type}, {REPORT_COLUMNS}").withColumnRenamed("id", id_col)
