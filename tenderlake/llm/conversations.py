"""Repair of damaged conversations at the least cost, by tables over blocks of turns.

A sound conversation opens with an optional system turn, then user and assistant alternate and the assistant ends.
Turns can be kept (K), given the role that is due (R), deleted (D) or inserted empty (I). Each turn is one symbol, and
the cost of repairing the rest of a conversation depends only on which role is due: four numbers. Less their minimum, few
such vectors exist, so the step over every block of ``BLOCK`` symbols is a table look-up. Blocks are looked up from the
last to the first; then each is expanded from its end, which shows every cheapest edit, and the alphabetically first is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tenderlake.llm.frames import stage

# Initials of sound turns, of truncated ones, and a turn that has to go. '-' and '_' stand for any other role.
SYMBOLS = "sua-SUA_x"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)  # the state after the user or assistant turn due in each state
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
END = (0, 2 * INSERT, INSERT, 0)
BLOCK = 4
PIECE = 1 << 16  # turns whose symbols are joined at once

SPACE = r"[ \t-\r]"


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: letter, cost and next state."""
    yield "D", DELETE, state
    if symbol == "x":
        return
    extra = TRUNCATED if symbol in "SUA_" else 0
    role = symbol.lower()
    if role == "s" and state == START:
        yield "K", extra, AFTER_SYSTEM
    elif role == "ua"[DUE[state] == AFTER_ASSISTANT]:
        yield "K", extra, DUE[state]
    yield "R", REROLE + extra, DUE[state]


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end in front of a turn, from those behind it."""
    costs = [min(cost + after[state] for _, cost, state in _edits(symbol, s)) for s in range(4)]
    for _ in range(2):  # up to two turns may be inserted in a row
        costs = [min(costs[s], INSERT + costs[DUE[s]]) for s in range(4)]
    return tuple(costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All normalised cost vectors, and for each vector and block the vector in front of the block and the cost it adds."""
    vectors, known, step = [END], {END: 0}, []
    for vector in vectors:  # grows while it is read
        row = []
        for symbol in SYMBOLS:
            costs = _before(symbol, vector)
            least = min(costs)
            normal = tuple(c - least for c in costs)
            if normal not in known:
                known[normal] = len(vectors)
                vectors.append(normal)
            row.append((known[normal], least))
        step.append(row)
    single = np.array(step)
    following, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # each pass puts one more symbol in front
        added = (added[:, None, :] + single[following, :, 1].transpose(0, 2, 1)).reshape(len(vectors), -1)
        following = single[following, :, 0].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, following, added


@cache
def _block_codes() -> dict[str, int]:
    return {"".join(block): code for code, block in enumerate(product(SYMBOLS, repeat=BLOCK))}


@cache
def _expand(block: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits of a block from ``state``, alphabetically first, and the state they lead to."""
    costs = [after]
    for symbol in reversed(block):
        costs.append(_before(symbol, costs[-1]))
    edits = ""
    for symbol in block:
        here, behind = costs.pop(), costs[-1]
        while True:
            choices = [(letter, s) for letter, cost, s in _edits(symbol, state) if cost + behind[s] == here[state]]
            if INSERT + here[DUE[state]] == here[state] and (not choices or choices[0][0] > "I"):
                edits, state = edits + "I", DUE[state]
                continue
            edits, state = edits + choices[0][0], choices[0][1]
            break
    return edits, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation given as ``SYMBOLS``, and the alphabetically first edits that reach it."""
    vectors, following, added = block_tables()
    codes = _block_codes()
    head = len(symbols) % BLOCK
    at, cost, behind = 0, 0, []
    for start in range(len(symbols) - BLOCK, head - 1, -BLOCK):
        behind.append(at)
        code = codes[symbols[start : start + BLOCK]]
        at, cost = int(following[at, code]), cost + int(added[at, code])
    first = vectors[at]
    for symbol in reversed(symbols[:head]):
        first = _before(symbol, first)
    edits, state = _expand(symbols[:head], vectors[at], START)
    parts = [edits]
    for start in range(head, len(symbols), BLOCK):
        edits, state = _expand(symbols[start : start + BLOCK], vectors[behind.pop()], state)
        parts.append(edits)
    return cost + first[START], "".join(parts) + "I" * (END[state] // INSERT)


@F.pandas_udf(StructType().add("cost", LongType()).add("edits", StringType()))
def _repair(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(text) for text in symbols], columns=["cost", "edits"])


def _in_order() -> list:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _filled(turns: DataFrame) -> DataFrame:
    """The four columns of a conversation; a missing role or text reads as one space."""
    return turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def structure_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault (no visible
    character; role and text as in an earlier turn; no closing punctuation); ``illegal`` counts neighbours whose roles cannot
    follow each other. ``cost`` and ``edits`` describe the repair.
    Turns are taken by number, those without one first; equal numbers by role, then text. Null ids are one conversation.
    """
    whole, same = Window.partitionBy("conv_id").orderBy(*_in_order()), Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    read = _filled(turns).repartition("conv_id").select(
        "conv_id",
        "turn",
        initial.alias("initial"),
        F.row_number().over(whole).alias("place"),
        F.lag("turn").over(whole).alias("turn_before"),
        (F.lag(initial).over(whole)).alias("initial_before"),
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated").alias("fault"),
    )
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial"))
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.coalesce(F.upper(known), F.lit("_")))
        .otherwise(F.coalesce(known, F.lit("-")))
    )
    pair = F.concat("initial_before", "initial")
    counts = ("turns", "blank", "duplicate", "truncated", "illegal")
    pieces = read.withColumn("symbol", symbol).groupBy("conv_id", F.expr(f"(place - 1) div {PIECE}").alias("piece")).agg(
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(symbol) within group (order by place)").alias("symbols"),
    )
    joined = pieces.groupBy("conv_id").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(name).alias(name) for name in counts],
        F.expr("listagg(symbols) within group (order by piece)").alias("symbols"),
    )
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).cast("long")
    return joined.withColumn("repair", _repair("symbols")).select("conv_id", gaps.alias("gaps"), *counts[1:], "repair.cost", "repair.edits")


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted turns; the edits of a conversation come first, so its texts are never held together."""
    owner, edits, at, place, role = None, "", 0, 0, ""

    def emit(edit: str, given: str, text: str) -> tuple:
        nonlocal place, role
        role = given if edit == "K" else "assistant" if role.startswith("u") else "user"
        place += 1
        return owner, place, edit, role, text

    for batch in batches:
        out = []
        for conv_id, header, given, text in zip(*(column.to_pylist() for column in batch.columns)):
            if header is not None:
                out += [emit("I", "", "") for _ in edits[at:]]
                owner, edits, at, place, role = conv_id, header, 0, 0, ""
                continue
            while edits[at] == "I":
                out.append(emit("I", "", ""))
                at += 1
            if edits[at] != "D":
                out.append(emit(edits[at], given, text))
            at += 1
        yield pa.RecordBatch.from_pylist([dict(zip(REPAIRED.names, row)) for row in out], REPAIRED)
    yield pa.RecordBatch.from_pylist([dict(zip(REPAIRED.names, emit("I", "", ""))) for _ in edits[at:]], REPAIRED)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns left after the edits of ``report``: ``conv_id, place, edit, role, text``, in order within each task."""
    headers = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "edits")
    rows = headers.unionByName(_filled(turns), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("edits").isNull(), *_in_order())
    return ordered.select("conv_id", "edits", "role", "text").mapInArrow(_apply, "conv_id long, place long, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner, digest = None, None
    names = ["conv_id", "sha256"]
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if digest:
                    done.append((owner, digest.hexdigest()))
                owner, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([owner], pa.int64()), pa.array([digest.hexdigest()])], names=names)


def repair_digests(turns: DataFrame) -> DataFrame:
    """``structure_report`` with ``repaired_sha256``, the digest of each repaired conversation (``role:text`` lines)."""
    report = stage(structure_report(turns), "conversation-report")
    digests = repaired_turns(turns, report).mapInArrow(_digests, "_id long, sha256 string")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("_id", "sha256")
