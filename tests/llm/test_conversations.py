"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

from tenderlake.llm.conversations import SYMBOLS, cheapest_edits, repair_digests, repaired_turns, structure_report

SOUND = re.compile("(s?(ua)+)?")


def search(symbols):
    """The best of all edit sequences with up to two insertions in front of each turn and at the end."""
    found = []
    edits = [["D"] if symbol == "x" else ["D", "K", "R"] for symbol in symbols]
    for inserts in product(range(3), repeat=len(symbols) + 1):
        if sum(inserts) > 2:
            continue
        for chosen in product(*edits):
            audit = "".join("I" * n + e for n, e in zip(inserts, chosen)) + "I" * inserts[-1]
            for first in ("", "s"):
                roles, cost, at, legal = first and "", 0, 0, True
                for edit in audit:
                    due = "a" if roles.endswith("u") else "u"
                    if edit == "I":
                        roles, cost = roles + due, cost + 5
                        continue
                    symbol, at = symbols[at], at + 1
                    if edit == "D":
                        cost += 2
                        continue
                    cost += (edit == "R") + 5 * (symbol in "SUA_")
                    roles += due if edit == "R" else symbol.lower()
                legal = SOUND.fullmatch(roles)
                if legal:
                    found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(2)
    cases = ["", "s", "u", "a", "x", "suaua", *("".join(rng.choices(SYMBOLS, k=rng.randint(1, 6))) for _ in range(150))]
    for symbols in cases:
        assert cheapest_edits(symbols) == search(symbols), symbols


def test_long_conversations_are_repaired_block_by_block():
    assert cheapest_edits("s" + "ua" * 100_001) == (0, "K" * 200_003)
    assert cheapest_edits("ua" * 1000 + "x" + "ua" * 1000) == (2, "K" * 2000 + "D" + "K" * 2000)


def test_repair_of_odd_rows(spark):
    turns = [
        (1, 0, "user", "Hello.", "x"),
        (1, 1, "assistant", "Hi.", "x"),
        (2, None, None, None, None),
        (3, 0, "user", "Hello.", None),
        (3, 0, "user", "Hello.", None),
        (3, 4, "user", "And then?", None),
        (3, 5, "assistant", "cut off", None),
        (None, 7, "assistant", "Hello.", None),
        (None, 8, "assistant", "Fine.", None),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, edits string")
    report = structure_report(table)
    got = {row.conv_id: tuple(row)[1:] for row in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (0, 1, 0, 0, 0, 2, "D"),
        3: (3, 0, 1, 1, 2, 5, "KDRD"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    lines = {}
    for row in sorted(repaired_turns(table, report).collect(), key=lambda r: r.place):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines[3] == ["user:Hello.", "assistant:And then?"]
    assert lines[None] == ["user:Hello.", "assistant:Fine."]
    digests = {row.conv_id: row.repaired_sha256 for row in repair_digests(table).collect()}
    assert digests == {k: sha256("\n".join(lines.get(k, [])).encode()).hexdigest() for k in (1, 2, 3, None)}
    assert repair_digests(table.limit(0)).count() == 0
