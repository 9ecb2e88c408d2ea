"""Repair of conversations against a search through all edits, on made-up turns."""

from __future__ import annotations

import random
import re

from recordkit.llm import turns


def cheapest(codes: str) -> tuple[int, str]:
    """The cheapest edits, by trying all with up to four insertions."""
    best = None

    def go(at: int, roles: str, cost: int, edits: str) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        if edits.count("I") < 4:
            for role in "ua":
                go(at, roles + role, cost + 3, edits + "I")
        if at < len(codes):
            go(at + 1, roles, cost + 4, edits + "D")
            extra = 3 if codes[at].isupper() else 0
            if codes[at] != "x":
                go(at + 1, roles + codes[at].lower(), cost + extra, edits + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + extra + 3, edits + "R")

    go(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_first_of_equals():
    rng = random.Random(1)
    for _ in range(400):
        codes = "".join(rng.choice("xsuaouaUASO") for _ in range(rng.randint(0, 4)))
        cost, edits = turns.cheapest_edits(codes.encode())
        assert (cost, edits.decode()) == cheapest(codes), codes


def test_long_conversations_are_joined_from_blocks():
    rng = random.Random(2)
    for _ in range(100):
        codes = "".join(rng.choice("xsuaouaUASO") for _ in range(rng.randint(4, 40))).encode()
        assert turns.cheapest_edits(codes, 3) == turns.cheapest_edits(codes, 7) == turns.cheapest_edits(codes)


SCHEMA = "conv_id long, turn long, role string, text string, edit string, copy string, full string"


def test_repaired_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Hi."), (2, 5, "user", "Hi."), (2, 9, "assistant", "Well"),
        (3, 0, None, None), (3, 0, "tool", " \n"),
        (None, 1, "user", "Why?"),
        (4, 7, "user", "Same."), (4, 7, "user", "Same."), (4, 8, "assistant", "Yes!"),
    ]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    report = {r.conv_id: r[1:-1] for r in turns.repair_report(table).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 1, 0, 1, 4, "KDK")}
    left = turns.repair_conversations(table).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in left if r.conv_id in (None, 2)] == [
        (None, 0, "K", "user", "Why?"), (None, 1, "I", "assistant", ""),
        (2, 0, "K", "user", "Hi."), (2, 1, "K", "assistant", "Well")]
    assert turns.repair_report(table.where("false")).count() == 0
