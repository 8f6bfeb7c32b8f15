"""Cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system message followed by
user and assistant in turns.  A Viterbi search reads the messages in order and keeps, for
each place in that pattern, the cheapest edits that lead there.  These survivors
form a tree of back-pointers with reference counts: paths that lose their last
survivor are freed, and once all survivors share an ancestor, the edits up to it
are final and leave the search.  So a conversation of any length is repaired in
one pass, holding only messages whose fate is still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Places in the pattern: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Who speaks next at each place, and the place it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

#: ``BEHIND[p][q]``: what it costs at most to go on from p like q does, whatever follows.
#: A survivor at q that is dearer by more than this can never win.
BEHIND = ((0, 0, 5, 0), (12, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))

#: A fault that every message is checked for, the first found counts.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

EDITS_SCHEMA = (
    "conversation long, edit string, turn long, role string, new_role string, text string, fault string, cost long"
)
EDITS_COLUMNS = [column.split()[0] for column in EDITS_SCHEMA.split(", ")]

SUMMARY_SCHEMA = (
    "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
SUMMARY_COLUMNS = [column.split()[0] for column in SUMMARY_SCHEMA.split(", ")]

#: Messages between two looks at what has been settled.
SETTLE_EVERY = 64


@dataclass(slots=True, eq=False)
class Step:
    """An edit in the tree; ``uses`` counts the steps and survivors that build on it."""

    parent: "Step | None"
    edit: str = ""
    message: tuple | None = None
    new_role: str | None = None
    cost: int = 0  # of this edit alone
    depth: int = 0
    uses: int = 0


def _first_smaller(a: Step, b: Step) -> bool:
    """Whether the edits up to ``a`` come before those up to ``b``, compared letter by letter.

    Two different paths to one place part with different letters, and neither is the
    beginning of the other, so the letters after their last common step decide.
    """
    while a.depth > b.depth:
        below_a, a = a, a.parent
    while b.depth > a.depth:
        below_b, b = b, b.parent
    while a is not b:
        below_a, below_b, a, b = a, b, a.parent, b.parent
    return below_a.edit < below_b.edit


@dataclass(slots=True)
class Repair:
    """The search over one conversation; :meth:`settled` and :meth:`finish` return steps that are final."""

    root: Step = field(default_factory=lambda: Step(None))
    survivors: dict[int, tuple[int, Step]] = field(default_factory=dict)

    def __post_init__(self):
        self._replace(self._with_inserts({START: (0, self.root)}))

    @staticmethod
    def _offer(found: dict, place: int, total: int, parent: Step, edit: str, message, new_role, cost: int) -> bool:
        """Put a path in ``found`` if it is cheaper, or as cheap and first in letters."""
        if place in found:
            best, step = found[place]
            if total > best or (step.parent is parent and step.edit == edit):
                return False
            offered = Step(parent, edit, message, new_role, cost, parent.depth + 1)
            if total == best and not _first_smaller(offered, step):
                return False
        else:
            offered = Step(parent, edit, message, new_role, cost, parent.depth + 1)
        found[place] = (total, offered)
        return True

    def _with_inserts(self, found: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for place, (total, step) in list(found.items()):
                role, after = NEXT[place]
                changed |= self._offer(found, after, total + INSERT_COST, step, INSERT, None, role, INSERT_COST)
        return found

    def read(self, message: tuple) -> None:
        """Take the next message: (turn, role, text, fault)."""
        _, role, _, fault = message
        found: dict[int, tuple[int, Step]] = {}
        for place, (total, step) in self.survivors.items():
            self._offer(found, place, total + DELETE_COST, step, DELETE, message, None, DELETE_COST)
            if fault in (BLANK, DUPLICATE):
                continue
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            wanted, after = NEXT[place]
            if role[:1] == wanted[0]:
                self._offer(found, after, total + extra, step, KEEP, message, role, extra)
            else:
                self._offer(found, after, total + extra + REROLE_COST, step, REROLE, message, wanted, extra + REROLE_COST)
                if place == START and role[:1] == "s":
                    self._offer(found, SYSTEM, total + extra, step, KEEP, message, role, extra)
        found = self._with_inserts(found)
        self._replace({
            q: (total, step) for q, (total, step) in found.items()
            if all(other + BEHIND[p][q] >= total for p, (other, _) in found.items())
        })

    def finish(self) -> Iterator[Step]:
        """The remaining edits, those of the best path that ends well."""
        best = None
        for place in ENDS:
            if place in self.survivors:
                total, step = self.survivors[place]
                if best is None or total < best[0] or (total == best[0] and _first_smaller(step, best[1])):
                    best = (total, step)
        self._replace({START: best})
        return self.settled()

    def _replace(self, survivors: dict) -> None:
        for _, step in survivors.values():
            step.uses += 1
            while step.uses == 1 and step.parent is not None:  # newly in the tree
                step = step.parent
                step.uses += 1
        old, self.survivors = self.survivors, survivors
        for _, step in old.values():
            step.uses -= 1
            while step.uses == 0 and step.parent is not None:
                step = step.parent
                step.uses -= 1

    def settled(self) -> Iterator[Step]:
        """Steps that all survivors share, from the root on; they leave the tree."""
        survivors = [step for _, step in self.survivors.values()]
        if self.root.uses != 1 or any(step is self.root for step in survivors):
            return
        path, step = [], survivors[0]
        while step is not self.root:
            path.append(step)
            step = step.parent
        while path and self.root.uses == 1 and not any(step is self.root for step in survivors):
            self.root = path.pop()
            self.root.parent = None
            yield self.root


def repair_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row each, in order.

    Messages count in order of ``turn``, nulls first; equal turns go by role and text.
    A message is blank (no visible character), a duplicate (role and text stood earlier
    in the conversation) or truncated (it ends without ``.``, ``!`` or ``?``); the first of these is
    its ``fault``.  Keeping costs 0, giving another role 1, deleting 2, inserting an empty
    message 5; truncated messages that stay cost 5 more.  Blank and duplicate messages
    are deleted.  Of equally cheap repairs, that with the least sequence of edit letters is taken.

    Rows: ``conversation``, ``edit`` (K, R, D or I), ``turn``, ``role``, ``new_role`` (null if deleted), ``text``,
    ``fault`` and ``cost``.  Each conversation's rows stand in order in one partition.
    Null roles and texts count as empty, null conversation ids as one conversation;
    repeated rows are duplicates; other columns are ignored; an empty table gives no rows.
    """
    rows = messages.select(
        F.col(f"`{conversation}`").cast("long").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).repartition("conversation")
    # Equal messages meet within the partition; the hash spares comparing texts that differ.
    same = Window.partitionBy("conversation", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conversation", "turn", "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits: list[tuple] = []
        search, current = None, None

        def write(steps: Iterator[Step]) -> None:
            for step in steps:
                turn, role, text, fault = step.message or (None, None, "", None)
                edits.append((current, step.edit, turn, role, step.new_role, text, fault, step.cost))

        def written() -> pd.DataFrame:
            frame = pd.DataFrame(edits, columns=EDITS_COLUMNS, dtype=object)
            edits.clear()
            return frame

        for batch in batches:
            ids = batch["conversation"].astype("Int64").astype(object).where(batch["conversation"].notna(), None)
            turns = batch["turn"].astype("Int64").astype(object).where(batch["turn"].notna(), None)
            for number, (conversation, *message) in enumerate(zip(ids, turns, batch["role"], batch["text"], batch["fault"])):
                if search is None or conversation != current:
                    if search is not None:
                        write(search.finish())
                    search, current = Repair(), conversation
                search.read(tuple(message))
                if number % SETTLE_EVERY == 0:
                    write(search.settled())
            yield written()
        if search is not None:
            write(search.finish())
            yield written()

    return ordered.mapInPandas(repair, EDITS_SCHEMA)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, and a digest of what it reads after its repair.

    ``edits`` is what :func:`repair_conversations` returns.  ``gaps`` counts missing turns,
    ``illegal`` neighbouring messages whose roles cannot follow each other.
    ``repaired_sha256`` is that of the repaired lines ``role:text``, joined by line breaks.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conversation, edit, turn, role, new_role, text, fault, cost in zip(*(batch[c] for c in EDITS_COLUMNS)):
                conversation = None if pd.isna(conversation) else int(conversation)
                if current is None or conversation != current.conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Summary(conversation)
                current.add(edit, None if pd.isna(turn) else int(turn), role, new_role, text, fault, cost)
            yield pd.DataFrame(done, columns=SUMMARY_COLUMNS, dtype=object)
        if current is not None:
            yield pd.DataFrame([current.row()], columns=SUMMARY_COLUMNS, dtype=object)

    return edits.mapInPandas(summarise, SUMMARY_SCHEMA)


class _Summary:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.before, self.edits, self.digest, self.lines = None, bytearray(), hashlib.sha256(), 0

    def add(self, edit, turn, role, new_role, text, fault, cost) -> None:
        self.edits += edit.encode()
        self.cost += cost
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
        if new_role is not None:
            self.digest.update(("\n" * (self.lines > 0) + f"{new_role}:{text}").encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (
            self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest()
        )
