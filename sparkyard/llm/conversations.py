"""Repairing conversations: the cheapest edits that make user and assistant take turns.

A conversation's structure is sound if its roles are an optional system turn and
then user and assistant in alternation, or nothing at all.  The possible edits form
a lattice: a node is the number of turns dealt with and the role written last, an
edge keeps, deletes or renames the next turn or inserts an empty one.  The cheapest
paths are found from both ends at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
_BLANKS = " \t\n\x0b\x0c\r"

# What is known of a turn while edits are chosen: its role, and whether it must go or ends early.
_SYSTEM, _USER, _ASSISTANT, _OTHER, _MUST_GO, _CUT_SHORT = 0, 1, 2, 3, 4, 8
# The role written last.  A user may follow nothing, a system turn or an assistant; an assistant follows a user.
_NOTHING, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_NEXT = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_LAST = ((), (), (_NOTHING, _AFTER_SYSTEM, _AFTER_ASSISTANT), (_AFTER_USER,))
_ROLES = {_AFTER_USER: "user", _AFTER_ASSISTANT: "assistant"}

DELETE, INSERT, KEEP, RENAME = "DIKR"
_DELETE_COST, _INSERT_COST, _RENAME_COST, _CUT_SHORT_COST = 3, 2, 2, 1

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _kept(last: int, turn: int) -> int | None:
    """The role written last once ``turn`` is kept, or None where its role can't stand."""
    role = turn & _OTHER
    if role == _SYSTEM:
        return _AFTER_SYSTEM if last == _NOTHING else None
    return role + 1 if role != _OTHER and _NEXT[last] == role + 1 else None


def _onwards(turns: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """Edges from a node (4 x turns dealt with + role written last) in the order of their letters."""
    at, last = divmod(node, 4)
    if at < len(turns):
        yield DELETE, _DELETE_COST, node + 4
    yield INSERT, _INSERT_COST, at * 4 + _NEXT[last]
    if at < len(turns) and not turns[at] & _MUST_GO:
        late = _CUT_SHORT_COST if turns[at] & _CUT_SHORT else 0
        if (kept := _kept(last, turns[at])) is not None:
            yield KEEP, late, at * 4 + 4 + kept
        yield RENAME, _RENAME_COST + late, at * 4 + 4 + _NEXT[last]


def _back(turns: bytes, node: int) -> Iterator[tuple[int, int]]:
    """Costs and beginnings of the edges that lead to a node."""
    at, last = divmod(node, 4)
    for before in _LAST[last]:
        yield _INSERT_COST, at * 4 + before
    if not at:
        return
    yield _DELETE_COST, node - 4
    turn = turns[at - 1]
    if not turn & _MUST_GO:
        late = _CUT_SHORT_COST if turn & _CUT_SHORT else 0
        for before in _LAST[last]:
            yield _RENAME_COST + late, at * 4 - 4 + before
        for before in (_NOTHING,) if last == _AFTER_SYSTEM else _LAST[last]:
            if _kept(before, turn) == last:
                yield late, at * 4 - 4 + before


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of making ``turns`` sound, and of all edits at that cost the least sequence of letters."""
    size = 4 * len(turns) + 4
    ends = (size - 4 + _NOTHING, size - 4 + _AFTER_ASSISTANT)
    # Known distances from the start and to the end; -1 is unknown.
    ahead, behind = [-1] * size, [-1] * size
    forward, reverse = [(0, 0)], [(0, end) for end in ends]
    least, crossings = 1 << 62, []

    def cross(cost: int, node: int) -> None:
        nonlocal least
        if cost < least:
            least = cost
            crossings.clear()
        if cost == least:
            crossings.append(node)

    # Every path of the least cost has crossed once the heaps promise only dearer ones.
    while forward and reverse and forward[0][0] + reverse[0][0] <= least:
        if forward[0][0] <= reverse[0][0]:
            cost, node = heappop(forward)
            if ahead[node] >= 0:
                continue
            ahead[node] = cost
            if behind[node] >= 0:
                cross(cost + behind[node], node)
            for _, step, there in _onwards(turns, node):
                if behind[there] >= 0:
                    cross(cost + step + behind[there], node)
                if ahead[there] < 0:
                    heappush(forward, (cost + step, there))
        else:
            cost, node = heappop(reverse)
            if behind[node] >= 0:
                continue
            behind[node] = cost
            if ahead[node] >= 0:
                cross(cost + ahead[node], node)
            for step, there in _back(turns, node):
                if ahead[there] >= 0:
                    cross(cost + step + ahead[there], there)
                if behind[there] < 0:
                    heappush(reverse, (cost + step, there))

    # Nodes of cheapest paths from the start up to the crossings.
    leading = bytearray(size)
    while crossings:
        node = crossings.pop()
        if not leading[node]:
            leading[node] = 1
            crossings += [there for step, there in _back(turns, node) if 0 <= ahead[there] == ahead[node] - step]
    # All cheapest paths are joined there, so the least letter at every node spells the least audit.
    audit, node, cost = [], 0, 0
    while cost < least or node not in ends:
        for letter, step, there in _onwards(turns, node):
            if 0 <= behind[there] == least - cost - step or leading[there] and ahead[there] == cost + step:
                break
        audit.append(letter)
        node, cost = there, cost + step
    return least, "".join(audit)


def _numbers(column: pa.Array) -> np.ndarray:
    """A number for every value, equal where the values are; null is a value."""
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _whole_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by the first column, in batches that end where its value changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and held[-1].column(0)[-1] != batch.column(0)[0]:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
        number = _numbers(batch.column(0))
        if number[0] != number[-1]:
            cut = int(np.flatnonzero(number != number[-1])[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``conv_id, turn, about, content`` in order to a row of ``REPORT`` for every conversation."""
    for batch in _whole_conversations(batches):
        number = _numbers(batch.column(0))
        begins = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        conversation = np.cumsum(np.concatenate([[0], number[1:] != number[:-1]]))
        turn, known = batch.column(1).fill_null(0).to_numpy(), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        about, content = batch.column(2).to_numpy().astype(np.uint8), batch.column(3).to_numpy()

        blank = about & _MUST_GO > 0
        order = np.lexsort((content, conversation))
        again = np.concatenate([[False], (content[order][1:] == content[order][:-1])
                                & (conversation[order][1:] == conversation[order][:-1])])
        duplicate = np.zeros(len(batch), dtype=bool)
        duplicate[order] = again
        duplicate &= ~blank
        truncated = (about & _CUT_SHORT > 0) & ~blank & ~duplicate
        about = (about & _OTHER | np.where(blank | duplicate, _MUST_GO, 0) | np.where(truncated, _CUT_SHORT, 0)).astype(np.uint8)

        role, inside = about & _OTHER, conversation[1:] == conversation[:-1]
        follows = ((role[1:] == _USER) & ((role[:-1] == _SYSTEM) | (role[:-1] == _ASSISTANT))
                   | (role[1:] == _ASSISTANT) & (role[:-1] == _USER))
        # Turns are in order, nulls first, so a gap lies between neighbours.
        missing = np.where(inside & known[:-1], np.maximum(turn[1:] - turn[:-1] - 1, 0), 0)

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values.astype(np.int64), begins))

        text = about.tobytes()
        edits = [cheapest_edits(text[a:b]) for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(text)])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(begins)), total(np.append(missing, 0)), total(blank), total(duplicate), total(truncated),
             total(np.append(inside & ~follows, False)), pa.array([c for c, _ in edits], pa.int64()), pa.array([a for _, a in edits])],
            ["conv_id", *[c.split()[0] for c in REPORT.split(", ")]])


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[str | Column]]:
    """The needed columns without nulls in role and text, and the order of a conversation's rows."""
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumn("content", F.xxhash64("role", "text")), [F.asc_nulls_first("turn"), "role", "content"]


def examine(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation and the cheapest way to repair it: ``conv_id`` and ``REPORT``.

    A conversation is the rows with its ``conv_id`` (null is one too) by ``turn``,
    null turns first; rows with the same turn go by role and then in an order that
    their texts fix.  A null role or text counts as one space.

    ``gaps`` are turn numbers missing between the lowest and the highest.  A row is
    ``blank`` without a visible character, else ``duplicate`` if its role and text
    came earlier, else ``truncated`` if its last visible character isn't one of
    ``.!?``.  ``illegal`` are neighbours whose roles may not follow each other, by
    their first letters.  ``audit`` has a letter for every edit: K keeps a row at no
    cost, R makes it the user's or the assistant's at 2, D deletes it at 3, I inserts
    an empty turn at 2; a truncated row that stays costs 1 more.  Blank and duplicate
    rows are always deleted.  Of edits at the least ``cost``, the first audit in the
    order of the alphabet is chosen.

    A conversation is worked through in one task, which sees some 20 bytes of each of
    its rows and never a text.  Other columns have no effect.
    """
    rows, order = _in_order(turns)
    first = F.substring("role", 1, 1)
    about = (F.when(first == "s", _SYSTEM).when(first == "u", _USER).when(first == "a", _ASSISTANT).otherwise(_OTHER)
             + F.when(F.col("text").rlike(VISIBLE), 0).otherwise(_MUST_GO)
             + F.when(F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1)).isin(".", "!", "?"), 0).otherwise(_CUT_SHORT))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.select("conv_id", "turn", about.alias("about"), "content", "role").repartition("conv_id")
            .sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "about", "content")
            .mapInArrow(_examine, f"conv_id {kind}, {REPORT}"))


def _follow_audits(batches: Iterator[pa.RecordBatch], begin: Callable[[pa.Scalar, pa.Scalar], None],
                   write: Callable[[str, str, int | None, str], None]) -> Iterator[None]:
    """Call ``begin`` for every conversation and ``write`` for every turn that its audit leaves.

    Each conversation's rows come after one that holds its report.  Gives way after every batch.
    """
    letters, last = iter(""), _NOTHING

    def insertions() -> str:
        """Write inserted turns; the letter of the next row."""
        nonlocal last
        for letter in letters:
            if letter != INSERT:
                return letter
            last = _NEXT[last]
            write(_ROLES[last], "", None, INSERT)
        return ""

    for batch in batches:
        for conv_id, report, turn, role, text in zip(batch.column(0), *[batch.column(c).to_pylist() for c in range(1, 5)]):
            if report is not None:
                insertions()
                begin(conv_id, report)
                letters, last = iter(report["audit"]), _NOTHING
                continue
            letter = insertions()
            if letter == RENAME:
                last = _NEXT[last]
                write(_ROLES[last], text, turn, letter)
            elif letter == KEEP:
                last = _AFTER_SYSTEM if role.startswith("s") else _NEXT[last]
                write(role, text, turn, letter)
        yield
    insertions()
    yield


def _with_reports(turns: DataFrame) -> DataFrame:
    """Every conversation's report and, after it, its rows in order."""
    rows, order = _in_order(turns)
    names = [c.split()[0] for c in REPORT.split(", ")]
    reports = examine(turns).select("conv_id", F.struct(*names).alias("report"))
    return (reports.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("report").isNull(), *order)
            .select("conv_id", "report", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their cheapest repair: ``conv_id, position, role, text, turn, edit``.

    ``position`` counts from 0; ``turn`` is the number that the row had, null for
    inserted turns; ``edit`` is K, R or I.  Conversations of which nothing is left
    have no rows.  See :func:`examine` for the rules.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, out = None, 0, []

        def begin(conv_id: pa.Scalar, _: dict) -> None:
            nonlocal conversation, position
            conversation, position = conv_id, 0

        def write(role: str, text: str, turn: int | None, edit: str) -> None:
            nonlocal position
            out.append((conversation.as_py(), position, role, text, turn, edit))
            position += 1

        for _ in _follow_audits(batches, begin, write):
            if out:
                kinds = [conversation.type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["conv_id", "position", "role", "text", "turn", "edit"])
                out.clear()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_reports(turns).mapInArrow(
        repair, f"conv_id {kind}, position long, role string, text string, turn long, edit string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of :func:`examine` with ``repaired_sha256``: lines ``role:text`` of the repaired turns, as one digest.

    The texts pass by one after another, so a conversation may have any length.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, running, started = [], hashlib.sha256(), False

        def begin(conv_id: pa.Scalar, report: dict) -> None:
            nonlocal running, started
            running, started = hashlib.sha256(), False
            found.append((conv_id, report, running))

        def write(role: str, text: str, turn: int | None, edit: str) -> None:
            nonlocal started
            running.update(f"{chr(10) if started else ''}{role}:{text}".encode())
            started = True

        def rows(some: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f[0].as_py() for f in some], some[0][0].type), *[pa.array([f[1][n] for f in some]) for n in names],
                 pa.array([f[2].hexdigest() for f in some])], ["conv_id", *names, "repaired_sha256"])

        for _ in _follow_audits(batches, begin, write):
            # The last conversation may go on in the next batch.
            if len(found) > 1:
                yield rows(found[:-1])
                del found[:-1]
        if found:
            yield rows(found)

    names = [c.split()[0] for c in REPORT.split(", ")]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_reports(turns).mapInArrow(digest, f"conv_id {kind}, {REPORT}, repaired_sha256 string")
