"""Format conversations as training texts of a limited number of tokens.

A conversation is cut into windows at turn borders: running sums of the turns'
tokens decide how many new turns fit. Every window after the first repeats the
conversation's system turn and some of the latest turns as context. The loss
mask covers the texts of assistant turns that are new, so each of them is
learned from exactly once.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Where one of these marks
occurs inside a role or text, a backslash is put after its first character, and
one more where there are some already, so :func:`read_turns` gives back exactly
what was written.

Defined cases: turns are ordered by ``turn``, then role and text, NULL first;
NULL roles and texts count as empty; repeated rows are turns of their own; a
single turn over the budget gets a window with only the system turn before it
and is never cut.

Conversations may be of any length. The running sums are taken over all turns in
order, spread over all tasks, and cut long conversations into segments that are
formatted apart. A segment gets the system turn and the last turns before it as
context, so its windows are like any others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.common import stored
from recordkit.llm.tokens import encoder, tokenizer_path

MARKS = ("<s>", "</s>", "[INST]", "[/INST]")
BUDGET = 2048
HISTORY = 512
MARK_TOKENS = 8
# Tokens of a conversation that one task formats.
SEGMENT = 64 * BUDGET
_INSIDE = re.compile("|".join(rf"(?<={re.escape(m[0])})\\*(?={re.escape(m[1:])})" for m in MARKS))
_WINDOW = ("conv_id bigint, segment bigint, window bigint, text string, n_repeated bigint, "
           "n_tokens bigint, loss array<struct<start: bigint, end: bigint>>")


class Turn(NamedTuple):
    """A turn; ``is_system`` for a system turn that opens its conversation."""

    role: str
    text: str
    tokens: int
    is_system: bool = False
    is_new: bool = True


def _may_hold_marks(text: str) -> bool:
    return "s>" in text or "INST]" in text


def escape(text: str) -> str:
    """``text`` with its template marks made harmless."""
    return _INSIDE.sub(lambda m: m[0] + "\\", text) if _may_hold_marks(text) else text


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _INSIDE.sub(lambda m: m[0][1:], text) if _may_hold_marks(text) else text


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    turns = (turn.removeprefix("<s>[INST]").split("[/INST]") for turn in text.split("</s>")[:-1])
    return [(unescape(role), unescape(body)) for role, body in turns]


def windows(turns: Iterable[Turn], budget: int = BUDGET, history: int = HISTORY
            ) -> Iterator[tuple[list[Turn], int]]:
    """Windows of turns, each with the number of repeated ones.

    Turns that aren't new come first. They are context, which windows may repeat.
    """
    system: list[Turn] = []
    recent: list[Turn] = []
    old: list[Turn] = []
    new: list[Turn] = []
    size = 0
    for turn in turns:
        if not turn.is_new:
            (system if turn.is_system else recent).append(turn)
            continue
        if new and size + turn.tokens > budget:
            yield [*system, *old, *new], len(system) + len(old)
            recent, new = [*old, *new], []
            if recent[0].is_system:
                system, recent = recent[:1], recent[1:]
        if not new:
            size, old = sum(t.tokens for t in system), []
            room = min(history, budget - turn.tokens - size)
            while recent and recent[-1].tokens <= room:
                old.insert(0, recent.pop())
                room -= old[0].tokens
                size += old[0].tokens
        new.append(turn)
        size += turn.tokens
    if new:
        yield [*system, *old, *new], len(system) + len(old)


def formatted(turns: list[Turn], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and the spans of characters under the loss mask."""
    text, at, loss = [], 0, []
    for k, turn in enumerate(turns):
        head, body = f"<s>[INST]{escape(turn.role)}[/INST]", escape(turn.text)
        if k >= repeated and turn.role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        text += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(text), loss


def measured_turns(conversations: DataFrame, path: str) -> DataFrame:
    """A stored table of all turns in order, with their ``tokens``.

    ``part`` numbers the ranges that the turns were dealt over, and ``before`` is
    the running sum of the conversation's tokens in its range.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = object(), 0
        for batch in batches:
            tokens = encoder(path).encode(batch.column("text").cast(pa.string()))[1] + MARK_TOKENS
            before = []
            for conv_id, n in zip(batch.column("conv_id").to_pylist(), tokens.tolist()):
                if conv_id != last:
                    last, total = conv_id, 0
                before.append(total)
                total += n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "role", "text")), pa.array(tokens, pa.int64()),
                 pa.array(before, pa.int64())], names=["conv_id", "role", "text", "tokens", "before"])

    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text"]
    return stored(conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")
    ).repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        run, "conv_id bigint, role string, text string, tokens bigint, before bigint"
    ).withColumn("part", F.spark_partition_id()), "chat-turns")


def segmented(turns: DataFrame, segment: int, history: int) -> DataFrame:
    """``turns`` with their ``segment``, and once more for each they are context of.

    Only conversations over ``segment`` tokens have more than one.
    """
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Conversations within one range and one segment, nearly all, need no look-up.
    spread = turns.groupBy("conv_id", "part").agg(F.sum("tokens").alias("n")).select(
        F.col("conv_id").alias("spread_id"), F.col("part").alias("spread_part"),
        F.sum("n").over(earlier).alias("shift"), F.sum("n").over(whole).alias("total"),
        F.count("*").over(whole).alias("parts")).where((F.col("total") > segment) | (F.col("parts") > 1))
    joined = turns.join(stored(spread, "spread-conversations"), F.col("conv_id").eqNullSafe(
        F.col("spread_id")) & (F.col("part") == F.col("spread_part")), "left")
    at = F.coalesce("shift", F.lit(0)) + F.col("before")
    own = F.floor(at / segment).cast("bigint")
    last = F.floor((F.coalesce("total", F.lit(1)) - 1) / segment).cast("bigint")
    opens = (at == 0) & (F.col("role") == "system")  # every turn has tokens, so one is at 0
    return joined.withColumn("own", own).withColumn("segment", F.explode(
        F.when(opens, F.sequence(F.lit(0).cast("bigint"), last))
        .when((F.col("own") < last) & ((F.col("own") + 1) * segment - at <= history),
              F.array(F.col("own"), F.col("own") + 1))
        .otherwise(F.array("own")))).select(
        "conv_id", "segment", "part", "before", "role", "text", "tokens",
        opens.alias("is_system"), (F.col("own") == F.col("segment")).alias("is_new"))


def format_conversations(conversations: DataFrame, tokenizer: str | None = None,
                         budget: int = BUDGET, history: int = HISTORY,
                         segment: int = SEGMENT) -> DataFrame:
    """One row per window: ``conv_id, segment, window, text, n_repeated, n_tokens, loss``.

    ``window`` counts within the segment. ``n_repeated`` turns at its start were
    in earlier windows; ``loss`` lists the spans of characters to learn from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        turns = (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns)))
        for (conv_id, part), own in groupby(turns, key=lambda t: t[:2]):
            for k, (window, repeated) in enumerate(windows((Turn(*t[2:]) for t in own), budget, history)):
                text, loss = formatted(window, repeated)
                rows.append({"conv_id": conv_id, "segment": part, "window": k, "text": text,
                             "n_repeated": repeated, "n_tokens": sum(t.tokens for t in window),
                             "loss": loss})
                size += len(text)
                if size > 1 << 22:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = measured_turns(conversations, tokenizer_path(tokenizer))
    return segmented(turns, segment, history).repartition(parts, "conv_id", "segment") \
        .sortWithinPartitions("conv_id", "segment", "part", "before") \
        .select("conv_id", "segment", "role", "text", "tokens", "is_system", "is_new") \
        .mapInArrow(run, _WINDOW)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ARROW = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("window", pa.int64()),
                    ("text", pa.string()), ("n_repeated", pa.int64()), ("n_tokens", pa.int64()),
                    ("loss", pa.list_(_SPAN))])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def conversation_digests(formatted_windows: DataFrame) -> DataFrame:
    """What the formatted windows say, per conversation, to hold against the input.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of every
    turn), ``loss_chars, loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``. A digest runs over its conversation in order, so one task
    reads all windows of a conversation, one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            n = loss_chars = chars = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for _, text, repeated, spans in own:
                for role, body in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n += 1
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            out.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    parts = int(formatted_windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return formatted_windows.repartition(parts, "conv_id").sortWithinPartitions(
        "conv_id", "segment", "window").select("conv_id", "text", "n_repeated", "loss").mapInArrow(
            run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                 "loss_sha256 string, formatted_chars bigint")


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, store the windows, and report on what was stored."""
    return conversation_digests(stored(format_conversations(conversations), "chat-windows"))
