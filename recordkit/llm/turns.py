"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in strict alternation, ending with the assistant. Turns are told
apart by the first letter of their role. Every turn is kept (free), given the
other speaker's role (3) or deleted (4), and empty turns may be inserted anywhere
(3). Blank turns and copies of earlier turns must go; a turn that breaks off in
mid-sentence may stay at a price of 3.

The edits are the shortest path through the graph of (turn, last speaker). The
length of a path is one integer: its high digits are the cost, the low ones spell
the initials of the edits in order, padded with zeros at the end. The smallest
integer is therefore the cheapest path and, among equals, the one whose initials
come first in the alphabet.

Turns are dealt out by conversation, each twice: first without their texts, to
find the edits, then with them, to write the repaired turns. A task holds one
byte per turn of a conversation, never its texts, so length isn't limited by memory.

Defined cases: turns are ordered by ``turn``, then role and text, NULL first; NULL
roles and texts count as empty, NULL ids are one conversation; repeated rows are
copies. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.common import BLANKS, stored

# Edits in the order of their initials, which are the digits 1 to 4.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
BROKEN_OFF = 3
# Turns whose edits are found at once; longer conversations are joined from such blocks.
BLOCK = 128
# Who spoke last: nobody, system, user, assistant. A conversation may end with the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = range(4)
AFTER = (USER, USER, ASSISTANT, USER)  # who may speak next, apart from a system turn at the start
LEGAL_PAIRS = {"su", "ua", "au"}
NEVER = 1 << 40


def _block_edits(codes: bytes, last: tuple[int, ...]) -> list[tuple[int, bytes]]:
    """Cost and initials of the cheapest edits of some turns from each first speaker on.

    ``codes`` has a letter per turn: the role's initial, ``o`` for other roles, in
    upper case if the turn breaks off, and ``x`` if it must go. The path may end
    with any speaker in ``last``.
    """
    width = 3 * (3 * len(codes) + 2)  # at most two turns are inserted before each one
    digits = (1 << width) - 1

    def before(edit: int, path: int, extra: int = 0) -> int:
        return ((path >> width) + COST[edit] + extra << width) \
            + ((path & digits) >> 3) + (edit << width - 3)

    def inserted(f: list[int]) -> list[int]:
        user = min(f[USER], before(INSERT, f[ASSISTANT]))
        return [min(f[START], before(INSERT, user)), min(f[SYSTEM], before(INSERT, user)), user,
                min(f[ASSISTANT], before(INSERT, f[USER]))]

    paths = inserted([0 if s in last else NEVER << width for s in SPEAKERS])
    for code in reversed(codes.decode()):
        found = [before(DELETE, path) for path in paths]
        if code != "x":
            extra = BROKEN_OFF if code.isupper() else 0
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
            for s in SPEAKERS:
                found[s] = min(found[s], before(REROLE, paths[AFTER[s]], extra))
                if role == AFTER[s] or (role == SYSTEM and s == START):
                    found[s] = min(found[s], before(KEEP, paths[role], extra))
        paths = inserted(found)
    return [(path >> width, _initials(path & digits, width)) for path in paths]


def _initials(digits: int, width: int) -> bytes:
    return f"{digits:0{width // 3}o}".rstrip("0").translate({49 + k: x for k, x in enumerate(EDITS)}).encode()


@lru_cache(maxsize=1 << 16)
def _short(codes: bytes) -> tuple[int, bytes]:
    return _block_edits(codes, (START, ASSISTANT))[START]


def cheapest_edits(codes: bytes, block: int = BLOCK) -> tuple[int, bytes]:
    """Cost and initials of the edits that repair a conversation of ``codes``.

    In a long one, the edits of each block of turns are found for every pair of
    speakers before and after it, and the blocks are joined from the end. Edits of
    the same turns at the same cost are never the beginning of one another, so
    the best way through a block doesn't depend on what follows.
    """
    if len(codes) <= block:
        return _short(codes)
    at = (len(codes) - 1) // block * block
    rest = _block_edits(codes[at:], (START, ASSISTANT))
    while at:
        at -= block
        to = [_block_edits(codes[at:at + block], (s,)) for s in SPEAKERS]
        rest = [min((to[s][first][0] + rest[s][0], to[s][first][1] + rest[s][1]) for s in SPEAKERS)
                for first in SPEAKERS]
    return rest[START]


def repaired(turns: Iterator[tuple[str, str]], edits: bytes) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of the turns that ``edits`` leave, inserted ones included."""
    last = ""
    for edit in edits.decode():
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield edit, role, text


def _marked(conversations: DataFrame) -> DataFrame:
    """All turns twice, without and with their texts, with what is wrong with them."""
    text = F.rtrim("text", F.lit(BLANKS))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("digest"),
        F.when(text == "", "x").when(F.substring(text, -1, 1).isin(*".!?"), "").otherwise("b").alias("fault"))
    # Copies are counted before anything is shuffled; a NULL turn comes before all others.
    first = F.coalesce("turn", F.lit(-2 ** 63))
    copies = stored(turns.groupBy(F.col("conv_id").alias("copy_id"), F.col("digest").alias("copy_digest")).agg(
        F.count("*").alias("n"), F.min(first).alias("first")).where("n > 1").drop("n"), "repeated-turns")
    repeated = F.col("conv_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    return turns.join(copies, repeated, "left").select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("full"), "turn", "role", "text", "fault",
        F.when(F.col("first") < first, "").otherwise(F.col("copy_digest")).alias("copy"))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """What is wrong with each conversation and how to mend it, and its turns."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for (conv_id, full), own in groupby(rows, key=lambda r: r[:2]):
        if full:
            yield found, ((r[3], r[4]) for r in own)
            continue
        codes, seen, last = bytearray(), [], None
        found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        turns, before = 0, None
        for _, _, turn, role, _, fault, copy in own:
            initial = role[:1]
            if last is not None and last[0] + initial not in LEGAL_PAIRS:
                found["illegal"] += 1
            # The first of several copies within one turn number is the original.
            again = copy == "" or (copy is not None and last is not None and copy == last[1])
            if fault == "x":
                found["blank"] += 1
            elif again:
                found["duplicate"] += 1
            elif fault:
                found["truncated"] += 1
            code = "x" if fault == "x" or again else initial if initial in ("s", "u", "a") else "o"
            codes += (code.upper() if fault == "b" and code != "x" else code).encode()
            last = initial, copy
            if turn is not None and turn != before:
                if not turns:
                    seen = [turn]
                turns, before = turns + 1, turn
        cost, edits = cheapest_edits(bytes(codes))
        gaps = before - seen[0] + 1 - turns if turns else 0
        found = {"conv_id": conv_id, "gaps": gaps, **found, "cost": cost, "audit": edits.decode()}


def _dealt(conversations: DataFrame) -> DataFrame:
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _marked(conversations).repartition(parts, "conv_id").sortWithinPartitions(
        "conv_id", "full", "turn", "role", "text").withColumn("text", F.when(F.col("full"), F.col("text")))


ROWS = 5000


def _written(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == ROWS or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                         schema=schema)


_TURN = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                   ("role", pa.string()), ("text", pa.string())])
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("repaired_sha256", pa.string())])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, turn`` (from 0 on), ``edit``, ``role`` and ``text``.

    ``edit`` is K for kept turns, R for those with a new role and I for inserted ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _written(((found["conv_id"], k, *turn) for found, turns in _each(batches)
                             for k, turn in enumerate(repaired(turns, found["audit"].encode()))), _TURN)

    return _dealt(conversations).mapInArrow(
        run, "conv_id bigint, turn bigint, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, what was wrong with it, the edits, and a digest of what they leave.

    ``conv_id, gaps`` (numbers missing between its turns), ``blank, duplicate,
    truncated`` (turns by their first fault), ``illegal`` (neighbours that may not
    follow each other), ``cost, audit`` (initials of the edits) and
    ``repaired_sha256`` (of the repaired turns as ``role:text``, one per line). The
    digest runs over a conversation in order, so one task reads it, turn by turn.
    """
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for found, turns in _each(batches):
            digest, between = hashlib.sha256(), ""
            for _, role, text in repaired(turns, found["audit"].encode()):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield *found.values(), digest.hexdigest()

    return _dealt(conversations).mapInArrow(
        lambda batches: _written(reports(batches), _REPORT),
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string, repaired_sha256 string")
