"""Removal of word runs that occur more than once, found through anchors at the positions of a difference cover.

A difference cover of a period holds two positions at every distance. So wherever two texts share a run of
``words`` words, at most ``period`` words into it both stand at a covered position, and the shorter window that starts
there is the same in both. Only windows at covered positions are hashed and grouped; each that occurs again is extended to
both sides. Where all that a run could cover is the same elsewhere, it is settled at once, else each run around the
anchor is looked up by itself.

Words are compared by two hashes of 64 bits each, which have to agree together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.frames import stage, utf8_values
from tenderlake.llm.passages import gram_hashes, true_runs
from tenderlake.sources.tables import read_table

# Difference covers by period: the differences of their members give every distance.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
BATCH_BYTES = 1 << 22
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SECOND = np.uint64(0xD6E8FEB86659FD93)
LETTERS = np.random.default_rng(29).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def cover_of(words: int) -> tuple[int, tuple[int, ...]]:
    """The largest period that leaves anchors of over half of ``words``, and its cover."""
    period = max(p for p in COVERS if p == 1 or 2 * (words - p + 1) > words)
    return period, COVERS[period]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie behind one another in ``data``, and how many words precede each text.

    White space (ASCII) and the ``begins`` of texts part words. A word's hash is a sum over its bytes, so words of any
    length are read piece by piece.
    """
    hashes, starts = [np.zeros(1, np.uint64)], [np.zeros(1, np.int64)]
    powers, inverses = _powers(BASE, BATCH_BYTES), _powers(INVERSE, BATCH_BYTES)
    for at in range(0, len(data), BATCH_BYTES):
        piece = data[at : at + BATCH_BYTES]
        solid = ~SPACE[piece]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        first[0] &= at == 0 or SPACE[data[at - 1]]
        here = begins[(begins >= at) & (begins < at + len(piece))] - at
        first[here] = solid[here]
        begun = np.flatnonzero(first)
        edges = np.concatenate([[0], begun]) if len(begun) == 0 or begun[0] else begun
        # What stands before the first start still belongs to the last word of the piece before.
        sums = np.add.reduceat(np.where(solid, LETTERS[piece] * powers[: len(piece)], np.uint64(0)), edges)
        if len(edges) > len(begun):
            gone = pow(BASE, at - int(starts[-1][-1]), 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + int(sums[0]) * gone) % (1 << 64)
            sums = sums[1:]
        if len(begun):
            hashes.append(sums * inverses[begun])
            starts.append(begun + at)
    codes, places = np.concatenate(hashes)[1:], np.concatenate(starts)[1:]
    codes ^= codes >> np.uint64(32)
    codes *= SECOND
    return codes ^ (codes >> np.uint64(29)), np.searchsorted(places, begins)


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow text column; null reads as empty."""
    column = column.fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return ends, np.frombuffer(column.buffers()[2] or b"", np.uint8)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of ``doc_id, version, text`` with about ``BATCH_BYTES`` of text: word hashes, and each text's first word and the end."""
    for batch in batches:
        if not len(batch):
            continue
        ends, data = _texts(batch.column("text"))
        cuts = np.flatnonzero(np.diff((ends - ends[0]) // BATCH_BYTES, prepend=-1)[:-1]).tolist()
        for low, high in zip(cuts, [*cuts[1:], len(batch)]):
            codes, firsts = word_hashes(data[ends[low] : ends[high]], ends[low:high] - ends[low])
            yield batch.slice(low, high - low), codes, np.append(firsts, len(codes))


def _find_anchors(words: int, keys_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period, cover = cover_of(words)
    width, reach = words - period + 1, period - 1
    covered = np.isin(np.arange(period), cover)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, edges in _portions(batches):
            counts = np.diff(edges)
            owner = np.repeat(np.arange(len(rows)), counts)
            at = np.arange(len(codes)) - edges[owner]
            chosen = np.flatnonzero(covered[at % period] & (at + width <= counts[owner]) & (counts[owner] >= words))
            if not len(chosen):
                continue
            # Blank words between texts keep the surroundings of an anchor within its own text.
            padded = np.zeros(len(codes) + reach * (len(rows) + 1), np.uint64)
            spread = np.arange(len(codes)) + reach * (owner + 1)
            padded[spread] = codes
            columns = {"key": gram_hashes(padded, width)[spread[chosen]].view(np.int64)}
            if not keys_only:
                columns["context"] = gram_hashes(padded * SECOND, width + 2 * reach)[spread[chosen] - reach].view(np.int64)
                columns["doc_id"] = rows.column("doc_id").take(pa.array(owner[chosen]))
                version = rows.column("version").to_numpy().astype(np.int64)
                columns["place"] = (version[owner[chosen]] << 32) | at[chosen]
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _find_windows(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every run of ``words`` words around the given anchors, with its hash."""
    period, _ = cover_of(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, edges in _portions(batches):
            anchors = rows.column("anchors")
            keys, at, single = (anchors.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("key", "at", "single"))
            owner = np.repeat(np.arange(len(rows)), anchors.value_lengths().to_numpy())
            step = np.tile(np.arange(period), len(at))
            owner, keys, single, start = (np.repeat(v, period) for v in (owner, keys, single, at))
            start = start - step
            inside = (start >= 0) & (start + words <= np.diff(edges)[owner])
            owner, keys, single, start, step = (v[inside] for v in (owner, keys, single, start, step))
            if len(start):
                found = gram_hashes(codes * SECOND, words)[edges[owner] + start] + step.astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "key": keys, "window": found.view(np.int64), "single": single, "doc_id": rows.column("doc_id").take(pa.array(owner)),
                    "version": rows.column("version").take(pa.array(owner)), "low": start,
                })

    return run


def _versions(docs: DataFrame) -> DataFrame:
    """Texts with a hash that tells apart different texts under one id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")


def _same_text(other: DataFrame) -> list:
    return [F.col("doc_id").eqNullSafe(other["_id"]), F.col("version") == other["_version"]]


def repeated_windows(docs: DataFrame, words: int = 35) -> DataFrame:
    """``_id, _version, spans``: for each text of ``docs`` (``doc_id, version, text``), the words covered by repeated runs.

    Groups are counted before their members are looked up, so a run that much of the table shares is never
    gathered in one task.
    """
    period, _ = cover_of(words)
    width, reach = words - period + 1, period - 1
    keys = docs.mapInArrow(_find_anchors(words, True), "key long").groupBy("key").count().filter("count > 1").select("key")
    anchors = docs.mapInArrow(_find_anchors(words, False), "key long, context long, doc_id long, place long")
    repeated = stage(anchors.join(stage(keys, "anchor-keys"), "key"), "anchors")
    place = [F.shiftright("place", 32).cast("int").alias("version"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("at")]

    contexts = stage(
        repeated.groupBy("key", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "place")).alias("first")), "contexts"
    )
    low, high = F.greatest(F.col("at") - reach, F.lit(0)), F.col("at") + width + reach
    alike = repeated.join(contexts.filter("copies > 1").select("key", "context"), ["key", "context"]).select("doc_id", *place)
    whole = alike.select("doc_id", "version", low.alias("low"), high.alias("high"))

    # An anchor with surroundings of its own still shares runs with others of its key; one copy of each surrounding stands for all.
    varied = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 and fewest = 1")
    chosen = contexts.join(stage(varied.select("key"), "varied-keys"), "key").select("key", (F.col("copies") == 1).alias("single"), "first.*")
    by_text = chosen.select("key", "single", "doc_id", *place).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("key", "at", "single")).alias("anchors")
    )
    windows = stage(
        docs.join(by_text, _same_text(by_text)).select("doc_id", "version", "text", "anchors")
        .mapInArrow(_find_windows(words), "key long, window long, single boolean, doc_id long, version int, low long"),
        "windows",
    )
    # Equal rows of one text stand at the same place; only different places repeat a run.
    spot = F.xxhash64("doc_id", "version", "low")
    again = windows.groupBy("key", "window").agg(F.min(spot).alias("one"), F.max(spot).alias("other")).filter("one <> other")
    again = stage(again.select("key", "window"), "repeated-windows")
    apart = windows.filter("single").join(again, ["key", "window"]).select("doc_id", "version", "low", (F.col("low") + words).alias("high"))
    return whole.union(apart).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("low", "high")).alias("spans")
    )


REMOVED = "doc_id long, n_words long, n_removed long, n_spans long, kept string"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(utf8_values(batch.column("text")), batch.column("spans")):
            found = text.split()
            marks = np.zeros(len(found) + 1, np.int64)
            if spans.is_valid:
                low, high = (spans.values.field(name).to_numpy() for name in ("low", "high"))
                np.add.at(marks, low, 1)
                np.add.at(marks, np.minimum(high, len(found)), -1)
            runs = true_runs(np.cumsum(marks[:-1]) > 0)
            edges = [0, *(edge for run in runs for edge in run), len(found)]
            kept = [word for a, b in zip(edges[::2], edges[1::2]) for word in found[a:b]]
            rows.append((len(found), len(found) - len(kept), len(runs), b" ".join(kept).decode()))
        counts = [pa.array(column, pa.int64()) for column in (list(zip(*rows)) or [[]] * 4)[:3]]
        kept = pa.array([row[3] for row in rows], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, kept], names=[c.split()[0] for c in REMOVED.split(", ")])


def remove_repeated_windows(docs: DataFrame, words: int = 35) -> DataFrame:
    """Every document without the words that belong to a run of ``words`` words found more than once, joined by spaces.

    Words are parted by ASCII white space and compared as they are. A run counts wherever its words start again, in the same text
    too; all copies go. Returns one row for each of ``docs``, with the number of words, removed words and removed runs, and
    the ``kept`` text. Null texts read as empty. Rows may share an id or have none: texts are told apart by their content.
    """
    texts = _versions(docs)
    spans = repeated_windows(texts, words)
    return texts.join(spans, _same_text(spans), "left").select("doc_id", "text", "spans").mapInArrow(_remove, REMOVED)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` without any run of 35 words that occurs twice, as digests."""
    result = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans", "kept")
