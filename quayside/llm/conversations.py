"""Repairing conversations whose turns are missing, repeated, cut or mislabelled.

A conversation should read ``system`` (optional), then ``user`` and
``assistant`` in turn.  Its turns are aligned with every feasible length of that
alternating string, the way texts are aligned by edit distance, and the cheapest
edits over all lengths are the repair:

====== =============================================== ====
letter edit                                            cost
====== =============================================== ====
K      keep a turn                                     0
R      give a turn the role ``user`` or ``assistant``  1
D      delete a turn (the only edit of a faulty one)   2
I      insert an empty turn                            5
====== =============================================== ====

Faulty turns are blank or repeat an earlier role and text.  A turn that ends
without ``.``, ``!`` or ``?`` costs 5 more unless it is deleted.  Of equally
cheap repairs, the one whose letters come first in the alphabet is taken.

Turns are ordered by number (NULL first), then role and text.  NULL role and
text count as one space; a role of no known initial must be changed or deleted.
A conversation is repaired by one task, since its digest runs over its text in
order; only one conversation is held at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DELETE, _INSERT, _CUT, _NEVER = 2, 5, 5, 1 << 60
_INK = re.compile(r"[^\x20\x09-\x0D]")
_CUT_OFF = re.compile(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\Z")
_FULL_ROLE = {"u": "user", "a": "assistant"}
#: Longer conversations are aligned with all lengths at once.
LONG_CONVERSATION = 64

REPAIR_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _match_cost(turn: str, wanted: str) -> int:
    """The cost of using a turn as ``wanted``; upper case marks a turn cut off, ``x`` a faulty one."""
    if turn == "x":
        return _NEVER
    changed = 0 if turn.lower() == wanted else 1 if wanted != "s" else _NEVER
    return changed + (_CUT if turn.isupper() else 0)


def _shift_cost(shift: int) -> int:
    """The least cost of edits that leave ``shift`` more turns used up than target letters."""
    return _DELETE * shift if shift > 0 else -_INSERT * shift


def _align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to ``target``, or None if they cost more than ``limit``.

    ``rest[i][j]`` is the cost of turning ``turns[i:]`` into ``target[j:]``.  Only
    the diagonals that a repair within ``limit`` can touch are filled.
    """
    n, m = len(turns), len(target)
    reach = [d for d in range(-m, n + 1) if _shift_cost(d) + _shift_cost(n - m - d) <= limit]
    if not reach:
        return None
    rest = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    insert = [_INSERT if t != "s" else _NEVER for t in target] + [_NEVER]
    for i in range(n, -1, -1):
        for j in range(min(m, i - reach[0]), max(0, i - reach[-1]) - 1, -1):
            if i == n and j == m:
                rest[i][j] = 0
                continue
            best = min(rest[i + 1][j] + _DELETE, rest[i][j + 1] + insert[j])
            if i < n and j < m:
                best = min(best, rest[i + 1][j + 1] + _match_cost(turns[i], target[j]))
            rest[i][j] = best
    if rest[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        left = rest[i][j]
        if rest[i + 1][j] + _DELETE == left:
            audit.append("D")
            i += 1
        elif rest[i][j + 1] + insert[j] == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def _by_lengths(turns: str) -> tuple[int, str]:
    """The best repair, trying the target lengths nearest to the number of turns first."""
    best = (_DELETE * len(turns), "D" * len(turns))
    targets = ["s" * s + "ua" * k for k in range(1, len(turns) + 2) for s in (0, 1)]
    for target in sorted(targets, key=lambda t: abs(len(t) - len(turns))):
        found = _align(turns, target, best[0])
        best = min(best, found) if found else best
    return best


# What has been said so far, what may follow it, and what has then been said.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _all_lengths(turns: str) -> tuple[int, str]:
    """The same repair in one pass: columns of the alignment that expect the same letter are one."""
    rest = [{"": 0, "s": 2 * _INSERT, "u": _INSERT, "a": 0}]
    for turn in reversed(turns):
        after = rest[-1]
        now = {
            said: min([after[said] + _DELETE, *(after[to] + _match_cost(turn, t) for t, to in follow.items())])
            for said, follow in _NEXT.items()
        }
        u, a = now["u"], now["a"]
        now["u"], now["a"] = min(u, a + _INSERT), min(a, u + _INSERT)
        now["s"], now[""] = min(now["s"], now["u"] + _INSERT), min(now[""], now["u"] + _INSERT)
        rest.append(now)
    rest.reverse()
    said, i, audit = "", 0, []
    while i < len(turns) or rest[i][said]:
        left, inserted = rest[i][said], "a" if said == "u" else "u"
        if i < len(turns) and rest[i + 1][said] + _DELETE == left:
            audit.append("D")
            i += 1
        elif rest[i][inserted] + _INSERT == left:
            audit.append("I")
            said = inserted
        else:
            kept = turns[i].lower()
            uses = [(t != kept, t) for t, to in _NEXT[said].items() if rest[i + 1][to] + _match_cost(turns[i], t) == left]
            changed, said = min(uses)
            audit.append("R" if changed else "K")
            i += 1
    return rest[0][""], "".join(audit)


@lru_cache(100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return _by_lengths(turns)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """``(cost, edits)`` for turns given by their letters.

    ``s``, ``u`` and ``a`` are roles and ``o`` is any other; in upper case the
    turn is cut off, and ``x`` is a turn that must be deleted.
    """
    return _short_repair(turns) if len(turns) <= LONG_CONVERSATION else _all_lengths(turns)


def _report(conv_id: int | None, rows: list[tuple[int | None, str, str]]) -> dict:
    """The faults and the repair of one conversation's ``(turn, role, text)`` rows, in order."""
    seen: set[tuple[str, str]] = set()
    letters = []
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not _INK.search(text):
            count["blank"] += 1
            letter = "x"
        elif (role, text) in seen:
            count["duplicate"] += 1
            letter = "x"
        elif _CUT_OFF.search(text):
            count["truncated"] += 1
            letter = letter.upper()
        seen.add((role, text))
        letters.append(letter)
    cost, audit = cheapest_repair("".join(letters))
    digest, said, left = hashlib.sha256(), "", iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit == "D":
            continue
        begun = bool(said)
        said = role[0] if edit == "K" else "a" if said == "u" else "u"
        line = f"{role if edit == 'K' else _FULL_ROLE[said]}:{text}"
        digest.update((("\n" if begun else "") + line).encode("utf-8", "surrogatepass"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {
        "conv_id": conv_id,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **count,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": digest.hexdigest(),
    }


def _conversations(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Reports of the conversations whose rows follow each other."""
    out, rows, current, begun = [], [], None, False
    for batch in batches:
        for conv_id, turn, role, text, present in zip(*(column.to_pylist() for column in batch.columns)):
            if begun and conv_id != current:
                out.append(_report(current, rows))
                rows = []
            current, begun = conv_id, True
            if present:
                rows.append((turn, role, text))
        if len(out) >= 2_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if begun:
        out.append(_report(current, rows))
    yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    ``turns`` has ``conv_id, turn, role, text``.  ``conversations`` may list more
    ``conv_id`` values; one without turns has zeros, no edits and the digest of
    the empty text.  ``gaps`` counts numbers missing between the first and last
    turn, ``illegal`` neighbours that may not follow each other.  An empty table
    gives no rows, and rows without ``conv_id`` form one conversation.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.lit(True).alias("present"),
    )
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = F.lit(None)
        rows = rows.unionByName(
            listed.select(
                "conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                none.cast("string").alias("text"), F.lit(False).alias("present"),
            )
        )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    fields = [tuple(f.split()) for f in REPAIR_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    return ordered.mapInArrow(partial(_conversations, schema=schema), REPAIR_SCHEMA)
