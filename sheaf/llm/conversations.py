"""Repair of chat conversations whose turns are missing, repeated, empty or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn: ``(s?(ua)+)?`` in role initials.  Turns are
aligned to each feasible length of that string with the Wagner-Fischer
recurrence.  Lengths nearest to the number of turns come first; the cheapest
alignment so far bounds how far later ones may stray from the diagonal
(Ukkonen's band), and excludes lengths that must cost more.

Long conversations are aligned in blocks of turns, once for each role that may
stand before a block, so the work grows with the number of turns, not its
square.  Alignment sees roles and faults only.  Texts stream past the finished
audit and are never held together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.staging import stored

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
NEVER = 1 << 60
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 32
LINES_AT_ONCE, TEXT_AT_ONCE = 4096, 1 << 24
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SPACES = " \t\n\v\f\r"
AUDIT_SCHEMA = ("conv_id {0}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                "cost long, audit string")


@lru_cache(maxsize=4096)
def _targets(last: str, length: int) -> tuple[str, ...]:
    """The role strings of a length that may follow the role ``last``."""
    if not length:
        return ("",)
    found = []
    for roles in FOLLOWS[last]:
        while len(roles) < length:
            roles += FOLLOWS[roles[-1]]
        found.append(roles)
    return tuple(found)


def _least(extra: int) -> int:
    """The least cost of ending up with ``extra`` turns fewer (more, if negative)."""
    return DELETE * extra if extra > 0 else -INSERT * extra


def _step(turn: tuple[str, str], role: str) -> int:
    """The cost of keeping a turn in the place of ``role``."""
    initial, fault = turn
    if fault in ("blank", "duplicate") or (role == "s" and initial != "s"):
        return NEVER
    return (initial != role) * REROLE + (fault == "truncated") * UNFINISHED


def align(turns: list[tuple[str, str]], target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` the roles ``target``; none if dearer than ``limit``.

    Turns are pairs of role initial and fault.  Edits are written as D(elete),
    I(nsert), K(eep) and R(erole); of equal ones the smallest text wins.
    """
    n, m = len(turns), len(target)
    stray = (limit - _least(n - m)) // (DELETE + INSERT)
    if stray < 0:
        return None
    left, right = min(0, n - m) - stray, max(0, n - m) + stray
    rest = [[NEVER] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1]
        for j in range(min(m, i - left), max(0, i - right) - 1, -1):
            cost = min(row[j], below[j] + DELETE)
            if j < m:
                if i < n:
                    cost = min(cost, below[j + 1] + _step(turns[i], target[j]))
                if target[j] != "s":
                    cost = min(cost, row[j + 1] + INSERT)
            row[j] = cost
    if rest[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        cost = rest[i][j]
        if i < n and rest[i + 1][j] + DELETE == cost:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and rest[i][j + 1] + INSERT == cost:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def _block(turns: list[tuple[str, str]], last: str, ends: str) -> dict[str, tuple[int, str]]:
    """The best edits of a block after the role ``last``, for each role it may end with."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    for length in sorted(range(2 * n + 3), key=lambda length: _least(n - length)):
        for target in _targets(last, length):
            end = (target or last)[-1:]
            if end not in ends and end:
                continue
            incumbent = best.get(end, (DELETE * n + INSERT * length, ""))[0]
            found = align(turns, target, incumbent)
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def repair(turns: list[tuple[str, str]], block: int = BLOCK) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; the smallest audit of equal ones."""
    best = {"": (0, "")}
    for at in range(0, len(turns), block):
        ends = "a" if at + block >= len(turns) else "sua"
        reached: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in best.items():
            for end, (more, edits) in _block(turns[at:at + block], last, ends).items():
                way = (cost + more, audit + edits)
                if end not in reached or way < reached[end]:
                    reached[end] = way
        best = reached
    return min(way for end, way in best.items() if end in ("", "a"))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for conversation in batch.column("turns"):
            turns, seen, illegal, before = [], set(), 0, None
            for turn in conversation.as_py():
                key, fault = (turn["role"], turn["content"]), turn["fault"]
                if fault != "blank" and key in seen:
                    fault = "duplicate"
                seen.add(key)
                initial = turn["role"][:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                turns.append((initial, fault))
            faults = [fault for _, fault in turns]
            row = [*map(faults.count, ("blank", "duplicate", "truncated")), illegal, *repair(turns)]
            for column, value in zip(columns, row):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *(pa.array(c, pa.int64()) for c in columns[:5]),
             pa.array(columns[5], pa.string())],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _rows(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.xxhash64(text).alias("content"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    taken by number, null ones first, equal ones by role and a hash of the
    text.  A turn's first fault counts: *blank* without a character other than
    white space, *duplicate* if role and text were seen earlier, *truncated* if
    the text doesn't end with ``.``, ``!`` or ``?``.

    Keeping a turn costs 0, giving it another role 1, deleting it 2 and adding
    an empty one 5; each truncated turn that stays costs 5 more, and blank and
    duplicate ones must go.  ``audit`` holds the edits' initials in order.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``.  Null roles
    and texts are one space; rows with a null ``conv_id`` are one conversation.
    Other columns are not read.
    """
    ending = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
             .otherwise("").alias("fault"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    grouped = (_rows(turns).select("conv_id", "turn", "role", "content", fault).groupBy("conv_id")
               .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                    F.array_sort(F.collect_list(F.struct("turn", "role", "content", "fault"))).alias("turns")))
    schema = AUDIT_SCHEMA.format(turns.schema["conv_id"].dataType.simpleString())
    return stored(grouped.mapInArrow(_audit, schema), "conversation-audits")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    """Carry out audits on sorted turns: conversation, role and text of each turn that stays.

    The row before a conversation's turns holds its audit.
    """
    conv_id, edits, roles, place = None, iter(()), "ua", 0
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text")]
        for row_id, audit, role, text in zip(*columns):
            if audit is not None:
                # The audit row takes the turns added before all others, each turn those added after it.
                parts = re.findall("(^|[DKR])(I*)", audit)
                conv_id, edits, place = row_id, iter(parts), 0
                # An odd number of turns starts with the system's.
                roles = "au" if (len(audit) - audit.count("D")) % 2 else "ua"
            edit, added = next(edits)
            if edit in ("K", "R"):
                yield conv_id, role if edit == "K" else ROLES[roles[place % 2]], text
                place += 1
            for _ in added:
                yield conv_id, ROLES[roles[place % 2]], ""
                place += 1


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines, held = [], 0
    place, before = 0, object()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*lines)],
                                          names=["conv_id", "turn", "role", "text"])

    for conv_id, role, text in _replay(batches):
        place = place + 1 if conv_id == before else 0
        before = conv_id
        lines.append((conv_id, place, role, text))
        held += len(text)
        if len(lines) == LINES_AT_ONCE or held > TEXT_AT_ONCE:
            yield batch()
            lines, held = [], 0
    if lines:
        yield batch()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, lines in groupby(_replay(batches), key=lambda line: line[0]):
        digest, mark = hashlib.sha256(), ""
        for _, role, text in lines:
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "sha256": [digest.hexdigest()]})


def _in_order(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit, followed by its turns, in one partition."""
    return (_rows(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "content")
            .select("conv_id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left by ``audits`` of the same ``turns``, numbered from 0.

    Returns ``conv_id``, ``turn``, ``role`` and ``text``; nothing for a
    conversation that loses all its turns.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(turns, audits).mapInArrow(
        _turns, f"conv_id {kind}, turn long, role string, text string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit and checksum of the repaired text for every id in ``conversations``.

    The text has a line ``role:text`` for each turn.  Conversations without
    turns have no faults, an empty audit and an empty text.
    """
    audits = audit_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    texts = _in_order(turns, audits).mapInArrow(_digests, f"conv_id {kind}, sha256 string")
    found = conversations.select("conv_id").distinct()
    for part in (audits, texts):
        part = part.withColumnRenamed("conv_id", "id")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return found.select(
        "conv_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
