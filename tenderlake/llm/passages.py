"""Removal of long passages that occur more than once, compared by bytes or by words.

Equal strings of ``length`` bytes contain the same anchor: the shorter gram with the smallest
hash within them. So the places of a string meet under its anchor, and only texts around anchors
that occur repeatedly are compared. There, suffixes are sorted, and the previous smaller position in
suffix order tells whether a string has occurred before (its longest previous factor).

Strings are runs of bytes, or runs of words, each given as a 64-bit code. ``unit`` is the NumPy type of
one element; lengths and places count elements.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.frames import ROW, stage, utf8_values, with_row_ids
from tenderlake.llm.jaccard_join import WordHashes
from tenderlake.sources.tables import read_table

RUNS = "key long, context long, doc_id long, start long, starts long"
SLICE = 1 << 22  # longer texts are searched in overlapping slices of this size
PLACE_BITS = np.uint64(24)
BYTES, WORDS = "u1", "u8"


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` elements, joined from hashes of powers of two."""
    table = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    power, width, done, result = table[data] if data.dtype == BYTES else data, 1, 0, None
    while True:
        if length & width:
            if result is None:
                result = power
            else:
                n = len(data) - done - width + 1
                result = _join(result[:n], power[done : done + n], width)
            done += width
        if done == length:
            return result
        power = _join(power[:-width], power[width:], width)
        width *= 2


def _join(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + right
    return mixed ^ (mixed >> np.uint64(31))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(text: bytes, length: int, unit: str = BYTES) -> np.ndarray:
    """Rows (key, context, start, starts): neighbouring starts of strings that share an anchor.

    ``key`` is the hash of the anchor, ``context`` that of the text which the run's strings cover.
    """
    found, whole = [], np.frombuffer(text, unit)
    for begin in range(0, max(1, len(whole) - length + 1), SLICE):
        data = whole[begin : begin + SLICE + length - 1]
        if len(data) < length:
            continue
        grams, strings = gram_hashes(data, length // 2), gram_hashes(data, length)
        order = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_minimum(order, length - length // 2 + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        context = _join(strings[first], strings[last], 3) + (last - first).astype(np.uint64)
        found.append(np.stack([grams[anchors[first]].view(np.int64), context.view(np.int64), begin + first, last - first + 1]))
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def _run_rows(doc_ids: list, runs: list[np.ndarray]) -> pa.RecordBatch:
    key, context, start, starts = np.concatenate([*runs, np.zeros((4, 0), np.int64)], axis=1)
    owners = pa.array(doc_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(runs)), [r.shape[1] for r in runs])))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(context), owners, pa.array(start), pa.array(starts)], names=["key", "context", "doc_id", "start", "starts"])


def elements(unit: str) -> Callable[[bytes], bytes]:
    """What turns a text into the elements that strings are made of: its bytes, or a code for each word."""
    hashes = WordHashes()
    return bytes if unit == BYTES else lambda text: np.fromiter(map(hashes.__getitem__, text.split()), WORDS).tobytes()


def _find_runs(length: int, unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = elements(unit)
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                yield _run_rows(part.column(0).to_pylist(), [anchor_runs(encode(text), length, unit) for text in utf8_values(part.column(1))])

    return run


def repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs whose key occurs again, with ``alike`` (all contexts of the key are equal) and ``first`` (its first place).

    The totals are written before they return to the runs, so the join is one whose hot keys
    Spark splits at run time.
    """
    totals = runs.groupBy("key").agg(
        F.count(F.lit(1)).alias("holders"),
        (F.min("context") == F.max("context")).alias("alike"),
        F.min(F.struct("doc_id", "start")).alias("first"),
    )
    return runs.join(stage(totals.filter("holders > 1").drop("holders"), "repeated-anchors"), "key")


CONTEXTS = "key long, context long, doc_id long, start long, starts long, text binary"


def _cut_contexts(length: int, unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = np.dtype(unit).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = elements(unit)
        for batch in batches:
            for at, text in enumerate(map(encode, utf8_values(batch.column(1)))):
                rows = batch.column(2)[at].as_py()
                for row in rows:
                    row |= {"doc_id": batch.column(0)[at].as_py(), "text": text[size * row["start"] : size * (row["start"] + row["starts"] + length - 1)]}
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in CONTEXTS.split(", ")]))

    return run


def _split_runs(length: int, unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every string of a run as a run of its own, keyed by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for at, text in enumerate(batch.column(5).to_pylist()):
                strings = gram_hashes(np.frombuffer(text, unit), length).view(np.int64)
                runs.append(np.stack([strings, strings, batch.column(3)[at].as_py() + np.arange(len(strings)), np.ones(len(strings), np.int64)]))
            yield _run_rows(batch.column(2).to_pylist(), runs)

    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` elements; suffixes that agree on them tie.

    Ranks by 8 bytes (one word) are doubled; two overlapping ranks then cover the length.
    """
    padded = np.concatenate([data, np.zeros(length, data.dtype)])
    n, width = len(padded), 8 // data.itemsize
    ranks = np.zeros(n, np.uint64)
    for k in range(width):
        ranks[: n - k] |= padded[k:].astype(np.uint64) << np.uint64(8 * (width - 1 - k))
    ranks = np.unique(ranks, return_inverse=True)[1]
    while width < length:
        step = min(width, length - width)
        pairs = ranks.astype(np.int64) * n
        pairs[: n - step] += ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
    return ranks


def repeated_starts(texts: list[bytes], starts: list[int], length: int, keep_first: bool, unit: str = BYTES) -> list[np.ndarray]:
    """For each text, which of its first ``starts`` strings have occurred before (or occur anywhere else).

    In suffix order, strings that agree on ``length`` elements are neighbours and stand by place. So the previous smaller
    position of a string is the neighbour before it, and its longest previous factor reaches
    ``length`` if that neighbour agrees; the next position shows the later copy.
    """
    begins = np.cumsum([0, *map(len, texts)])[:-1] // np.dtype(unit).itemsize
    places = np.concatenate([begin + np.arange(n) for begin, n in zip(begins, starts)])
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), unit), length)[places]
    order = np.argsort(ranks, kind="stable")
    agree = ranks[order][1:] == ranks[order][:-1]
    hit = np.zeros(len(places), bool)
    hit[order[1:][agree]] = True
    if not keep_first:
        hit[order[:-1][agree]] = True
    return np.split(hit, np.cumsum(starts)[:-1])


def true_runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _compare(length: int, keep_first: bool, unit: str, most_bytes: int = 1_000_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(rows: list[tuple]) -> pa.RecordBatch:
        hits = repeated_starts([row[5] for row in rows], [row[4] for row in rows], length, keep_first, unit)
        spans = [(row[0], row[1], a, b) for row, flags in zip(rows, hits) for a, b in true_runs(flags)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else [[]] * 4)], names=["key", "context", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            if size >= most_bytes and row[0] != held[-1][0]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
        if held:
            yield found(held)

    return run


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True, most_contexts: int = 2000, unit: str = BYTES) -> DataFrame:
    """``doc_id``, ``low``, ``high``: ranges of ``docs`` (``doc_id, text``) covered by repeated strings of ``length`` elements.

    With ``keep_first`` the first occurrence (by id, then place) is not listed. Anchors with more than
    ``most_contexts`` different surroundings are not compared in one task: their strings are
    grouped by hash, one by one.
    """
    runs = stage(docs.mapInArrow(_find_runs(length, unit), RUNS), "anchor-runs")
    repeated = stage(repeated_runs(runs), "repeated-runs")
    first = F.struct("doc_id", "start").eqNullSafe(F.col("first"))
    later = ~first if keep_first else F.lit(True)
    whole = ["doc_id", F.col("start").alias("low"), (F.col("start") + F.col("starts") + length - 1).alias("high")]
    alike = repeated.filter("alike").filter(later).select(*whole)

    mixed = repeated.filter("not alike").select("key", "context", "doc_id", "start", "starts")
    contexts = stage(
        mixed.groupBy("key", "context").agg(F.min(F.struct("doc_id", "start", "starts")).alias("at"), F.count(F.lit(1)).alias("copies")), "contexts"
    )
    crowded = contexts.groupBy("key").count().filter(F.col("count") > most_contexts).select("key")
    # One copy of each context is compared; a crowded anchor sends all, as their strings are counted.
    chosen = contexts.join(crowded, "key", "left_anti").select("key", "context", "at.*").withColumn("crowded", F.lit(False))
    chosen = chosen.union(mixed.join(crowded, "key").withColumn("crowded", F.lit(True)))
    by_doc = chosen.groupBy("doc_id", "crowded").agg(F.collect_list(F.struct("key", "context", "start", "starts")).alias("rows"))
    cut = stage(
        docs.join(by_doc.groupBy("doc_id").agg(F.flatten(F.collect_list("rows")).alias("rows")), "doc_id").select("doc_id", "text", "rows").mapInArrow(_cut_contexts(length, unit), CONTEXTS),
        "context-texts",
    )
    compared = (
        cut.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_compare(length, keep_first, unit), "key long, context long, low long, high long")
    )
    copies = contexts.filter("copies > 1").select("key", "context", F.col("at").alias("first"))
    members = mixed.join(crowded, "key", "left_anti")
    again = members.join(copies, ["key", "context"]).filter(
        ~F.struct("doc_id", "start", "starts").eqNullSafe(F.col("first")) if keep_first else F.lit(True)
    ).select(*whole)
    # What was found in a compared copy holds for that copy; the others are repeated as a whole.
    own = contexts.select("key", "context", "at.doc_id", "at.start").join(compared, ["key", "context"]).select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high")
    )
    strings = stage(cut.join(crowded, "key").select(*[c.split()[0] for c in CONTEXTS.split(", ")]).mapInArrow(_split_runs(length, unit), RUNS), "single-strings")
    single = repeated_runs(strings).filter(later).select(*whole)
    return alike.union(again).union(own).union(single)


def _byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), batch.column(2).to_pylist()):
            words = [word.span() for word in re.finditer(rb"\S+", text)]
            rows += [(doc_id, words[span["low"]][0], words[span["high"] - 1][1]) for span in spans]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], names=["doc_id", "low", "high"])


def repeated_word_spans(docs: DataFrame, words: int, keep_first: bool = True) -> DataFrame:
    """As ``repeated_spans``, the byte ranges covered by repeated runs of ``words`` words, whatever white space parts them."""
    found = repeated_spans(docs, words, keep_first, unit=WORDS)
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return docs.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(_byte_ranges, "doc_id long, low long, high long")


REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without its ``spans``, which may overlap, and how many pieces went."""
    merged: list[list[int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    edges = [0, *(edge for span in merged for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(merged)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(utf8_values(batch.column(1)), batch.column(2)):
            kept, pieces = cut_spans(text, spans.as_py() or [])
            rows.append((len(text), len(text) - len(kept), pieces, kept))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=[c.split()[0] for c in REMOVED.split(", ")]
        )


def _shorten(text_at: int, n_chars_at: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the spans in the last column from the text of each row; the other columns pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, spans = batch.columns[:-1], batch.columns[-1]
            changed = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist()
            if changed:
                texts = columns[text_at].to_pylist()
                sizes = columns[n_chars_at].to_pylist() if n_chars_at is not None else []
                for at in changed:
                    texts[at] = cut_spans(texts[at].encode(), spans[at].as_py())[0].decode("utf-8", "ignore")
                    if sizes:
                        sizes[at] = len(texts[at])
                columns[text_at] = pa.array(texts, columns[text_at].type)
                if sizes:
                    columns[n_chars_at] = pa.array(sizes, columns[n_chars_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return run


def passage_spans(texts: DataFrame, length: int, keep_first: bool, words: int | None) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges to remove, of every document that repeats a passage."""
    found = repeated_spans(texts, length, keep_first)
    if words:
        found = found.union(repeated_word_spans(texts, words, keep_first))
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = 400, keep_first: bool = True, words: int | None = None) -> DataFrame:
    """Every document without its repeated passages, as ``kept`` bytes, with what was removed.

    A passage is repeated where a string of ``length`` bytes starts more than once in all texts together; each
    byte that such a string covers goes, except at the first occurrence with ``keep_first``. With ``words``, runs
    of that many words count as well, however short they are.
    Null texts read as empty. Ids should be unique and not null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = passage_spans(texts, length, keep_first, words)
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_remove, REMOVED)


def drop_repeated_passages(docs: DataFrame, length: int = 400, words: int = 51) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``; columns and rows stay.

    Passages count from ``length`` bytes or ``words`` words on, whichever they reach first.
    A character that loses some of its bytes goes whole, and ``n_chars``, if there, is counted anew. A text with nothing
    to cut stays as it is, null included. Ids may repeat or be null.
    """
    rows, names = with_row_ids(docs), docs.columns
    spans = stage(passage_spans(rows.select(F.col(ROW).alias("doc_id"), "text"), length, True, words).toDF(ROW, "_passage_spans"), "passage-spans")
    marked = rows.join(spans, ROW, "left").select(*[f"`{name}`" for name in names], "_passage_spans")
    return marked.mapInArrow(_shorten(names.index("text"), names.index("n_chars") if "n_chars" in names else None), docs.schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` without any string of 400 bytes that occurs twice: counts, a digest and the ``text`` that remains.

    The digest is of the exact bytes. In ``text``, U+FFFD stands for a character that lost some of its bytes.
    """
    result = remove_repeated_passages(read_table(spark, data_dir, "documents"), keep_first=False)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))
