"""Packing tokenised documents into training sequences that follow a mixture of sources."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.frames import stage
from tenderlake.llm.word_tokens import default_tokenizer_file, tokenized
from tenderlake.sources.tables import read_table

PIECES = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
PIECE_NAMES = [column.split()[0] for column in PIECES.split(", ")]


class Lane:
    """The source queues of one lane, served by deficit round-robin.

    Each window credits every source with its share of the window. A source is served once its
    credit covers the rest of its first document, or ``least`` tokens of it; what it lacks or
    has too much of is carried to the next window.
    """

    def __init__(self, lane: int, window: int, least: int):
        self.lane, self.window, self.least = lane, window, least
        self.queues: dict[str | None, deque] = {}
        self.credit: dict[str | None, float] = {}
        self.share: dict[str | None, float] = {}
        self.tokens = 0

    def open(self, source: str | None, share: float, carried: float) -> None:
        self.queues[source], self.share[source], self.credit[source] = deque(), share, carried

    def add(self, doc_id: int | None, source: str | None, ids: bytes) -> None:
        self.queues[source].append([doc_id, ids, 0])
        self.tokens += len(ids) // 4

    def _needed(self, source: str | None) -> int:
        _, ids, start = self.queues[source][0]
        return min(len(ids) // 4 - start, self.least)

    def served(self) -> Iterator[tuple]:
        """Pieces of documents in the order in which the queues are served."""
        while self.tokens:
            waiting = [source for source, queue in self.queues.items() if queue]
            total = sum(self.share[source] for source in waiting)
            gains = {s: self.window * (self.share[s] / total if total else 1 / len(waiting)) for s in waiting}
            # Windows in which no source could be served pass at once.
            passed = max(1, min(math.ceil((self._needed(s) - self.credit[s]) / gain) for s, gain in gains.items() if gain))
            for source, gain in gains.items():
                self.credit[source] += gain * passed
            for source in waiting:
                queue = self.queues[source]
                while queue:
                    doc_id, ids, start = queue[0]
                    rest = len(ids) // 4 - start
                    if self.credit[source] < self._needed(source):
                        break
                    length = min(rest, int(max(self.credit[source], self.least)))
                    yield doc_id, source, start, length, ids
                    self.credit[source] -= length
                    self.tokens -= length
                    if length == rest:
                        queue.popleft()
                    else:
                        queue[0][2] += length
                if not queue:
                    self.credit[source] = 0.0

    def pieces(self) -> Iterator[tuple]:
        """Rows of :data:`PIECES`; the last tokens fill sequences of falling powers of two."""
        left, sequence, offset = self.tokens, 0, 0
        size = self._size(left)
        for doc_id, source, start, length, ids in self.served():
            while length:
                taken = min(length, size - offset)
                row = ids[4 * start : 4 * (start + taken)]
                yield doc_id, source, start, taken, len(ids) // 4, (self.lane << 32) + sequence, offset, row
                start, length, offset, left = start + taken, length - taken, offset + taken, left - taken
                if offset == size:
                    sequence, offset, size = sequence + 1, 0, self._size(left)

    def _size(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(0, left.bit_length() - 1)


def _pack(window: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(lane: Lane | None) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        for piece in lane.pieces() if lane else ():
            pending.append(piece)
            if len(pending) == 4096:
                yield batch_of(pending)
                pending = []
        if pending:
            yield batch_of(pending)

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=PIECE_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = None
        for batch in batches:
            for number, is_doc, source, doc_id, ids, share, carried in zip(*(column.to_pylist() for column in batch.columns)):
                if lane is None or lane.lane != number:
                    yield from rows(lane)
                    lane = Lane(number, window, least)
                if is_doc:
                    lane.add(doc_id, source, ids)
                else:
                    lane.open(source, share, carried)
        yield from rows(lane)

    return run


def pack_sequences(
    tokens: DataFrame,
    window: int = 2048,
    mixture: dict[str, float] | None = None,
    least_piece: int = 256,
    lane_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack ``tokens`` (``doc_id, source, n_tokens, ids``) into sequences; one row per piece.

    Documents are dealt by hash to lanes of about ``lane_tokens`` tokens, which one task each packs in
    memory. Every window is filled in the proportions of ``mixture`` (weights by source; a
    source that it does not name weighs its share of all tokens, which is also the default). What a
    source got too little or too much of in the lanes before is known from their token counts,
    so a lane starts with the deficits that packing them in order would have left. When a source
    runs out, the others share its part.

    Each id lies in exactly one piece. Sequences hold ``window`` tokens; the tail of a lane makes
    sequences of smaller powers of two, so nothing is padded. ``offset`` counts from 0 within
    a sequence. Null sources form one source; an empty table gives no rows.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    lanes = max(1, math.ceil(total / lane_tokens))
    dealt = tokens.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)))
    counts = dealt.groupBy("lane", "source").agg(F.sum("n_tokens").alias("held"))
    natural = counts.groupBy("source").agg((F.sum("held") / F.lit(float(max(total, 1)))).alias("share"))
    if mixture:
        weights = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        natural = natural.withColumn("share", F.coalesce(F.try_element_at(weights, "source"), "share"))
        natural = natural.withColumn("share", F.col("share") / F.lit(natural.agg(F.sum("share")).first()[0] or 1.0))
    # Running totals over lanes, not rows: one row per lane, and per lane and source.
    earlier = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy("lane").agg(F.sum("held").alias("lane_held")).select(
        "lane", F.coalesce(F.sum("lane_held").over(earlier), F.lit(0)).alias("all_before")
    )
    own = F.coalesce(F.sum("held").over(earlier.partitionBy("source")), F.lit(0))
    openings = (
        counts.select("lane", "source", own.alias("own_before"))
        .join(before, "lane")
        .join(natural.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "lane",
            F.lit(False).alias("is_doc"),
            "source",
            F.lit(None).cast("long").alias("doc_id"),
            F.lit(None).cast("binary").alias("ids"),
            F.col("share"),
            (F.col("share") * F.col("all_before") - F.col("own_before")).alias("carried"),
        )
    )
    nothing = F.lit(None).cast("double")
    documents = dealt.select("lane", F.lit(True).alias("is_doc"), "source", "doc_id", "ids", nothing.alias("share"), nothing.alias("carried"))
    return (
        openings.unionByName(documents)
        .repartition(lanes, "lane")
        .sortWithinPartitions("lane", "is_doc", "source", "doc_id")
        .mapInArrow(_pack(window, least_piece), PIECES)
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048) -> DataFrame:
    """Tokenise documents and pack them; see :func:`pack_sequences`."""
    return pack_sequences(stage(tokenized(docs, tokenizer_file or default_tokenizer_file()), "document-tokens"), window)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of the stored ``documents`` lies in the packed sequences, with a checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
