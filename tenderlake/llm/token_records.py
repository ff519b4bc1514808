"""Token ids as length-delimited binary records with masked checksums, and their offset index.

A record is framed as in the TFRecord format: the length of its data (unsigned 64-bit), the
masked CRC-32C of that length, the data, and the masked CRC-32C of the data, all
little-endian. The data are the document id (signed 64-bit), the number of its token ids (unsigned 32-bit) and the ids:
of 16 bits each, filled up to whole 32-bit words, if all fit, else of 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.files import new_file, open_file
from tenderlake.llm.frames import stage
from tenderlake.llm.word_tokens import default_tokenizer_file, tokenized
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table

BLOCK = 256  # 32-bit words that the checksum of a long record is cut into


def _crc_tables() -> np.ndarray:
    """Row k: the CRC-32C register after a byte value and k zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = (first >> 1) ^ (np.uint32(0x82F63B78) * (first & 1))
    rows = [first]
    for _ in range(3):
        rows.append((rows[-1] >> 8) ^ first[rows[-1] & 0xFF])
    return np.array(rows)


CRC = _crc_tables()


def _step(register: np.ndarray) -> np.ndarray:
    """The register after four more bytes, which the caller has already combined into it."""
    return (
        CRC[3][register & 0xFF] ^ CRC[2][(register >> 8) & 0xFF] ^ CRC[1][(register >> 16) & 0xFF] ^ CRC[0][register >> 24]
    )


def _skip_tables() -> np.ndarray:
    """Row k: what byte k of a register becomes after one block of zeros."""
    register = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    for _ in range(BLOCK):
        register = _step(register)
    return register.reshape(4, 256)


SKIP = _skip_tables()


def masked_crcs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of records that lie one after another in ``words`` (each of at least one).

    All blocks of all records advance together, a word at a time. Zeros in front of a record
    leave an empty register unchanged, so they fill its first block up.
    """
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint32)
    first = ends * BLOCK - lengths
    starts = np.cumsum(lengths) - lengths
    padded[np.repeat(first - starts, lengths) + np.arange(len(words))] = words
    padded[first] ^= np.uint32(0xFFFFFFFF)
    register = np.zeros(int(ends[-1]), np.uint32)
    for column in np.ascontiguousarray(padded.reshape(-1, BLOCK).T):
        register = _step(register ^ column)
    result = np.zeros(len(lengths), np.uint32)
    for k in range(int(blocks.max())):
        at = np.flatnonzero(blocks > k)
        r = result[at]
        moved = SKIP[0][r & 0xFF] ^ SKIP[1][(r >> 8) & 0xFF] ^ SKIP[2][(r >> 16) & 0xFF] ^ SKIP[3][r >> 24]
        result[at] = moved ^ register[ends[at] - blocks[at] + k]
    result = ~result
    return ((result >> 15) | (result << 17)) + np.uint32(0xA282EAD8)


def pack_ids(ids: bytes) -> bytes:
    """Number and ids of a document, from 32-bit ids."""
    numbers = np.frombuffer(ids, "<u4")
    if len(numbers) > 1 and numbers.max() < 1 << 16:
        ids = numbers.astype("<u2").tobytes() + bytes(len(numbers) % 2 * 2)
    return len(numbers).to_bytes(4, "little") + ids


def unpack_ids(packed: bytes) -> bytes:
    """The 32-bit ids of ``pack_ids``."""
    count = int.from_bytes(packed[:4], "little")
    if len(packed) == 4 + 4 * count:
        return packed[4:]
    return np.frombuffer(packed, "<u2", count, 4).astype("<u4").tobytes()


def frame_records(doc_ids: np.ndarray, ids: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The framed records of some documents, and the size of each in bytes."""
    data = [doc_id.tobytes() + pack_ids(x) for doc_id, x in zip(doc_ids.astype("<i8"), ids)]
    sizes = np.array([len(x) for x in data], "<u8")
    of_data = masked_crcs(np.frombuffer(b"".join(data), "<u4"), sizes.astype(np.int64) // 4).astype("<u4")
    of_size = masked_crcs(sizes.view("<u4"), np.full(len(sizes), 2)).astype("<u4")
    parts = (part for row in zip(sizes, of_size, data, of_data) for part in (row[0].tobytes(), row[1].tobytes(), row[2], row[3].tobytes()))
    return b"".join(parts), sizes.astype(np.int64) + 16


def parse_records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Document id and token ids of framed records; a damaged frame raises ``ValueError``."""
    records, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at : at + 8], "little")
        if size < 12 or size % 4 or at + 16 + size > len(data):
            raise ValueError(f"damaged record length at byte {at}")
        records.append((at, size))
        at += size + 16
    if not records:
        return
    words = np.frombuffer(data, "<u4")
    starts, sizes = np.array(records).T // 4
    body = np.concatenate([words[s + 3 : s + 3 + n] for s, n in zip(starts, sizes)])
    lengths = np.stack([words[starts], words[starts + 1]], axis=1).ravel()
    if (masked_crcs(body, sizes) != words[starts + 3 + sizes]).any() or (
        masked_crcs(lengths, np.full(len(starts), 2)) != words[starts + 2]
    ).any():
        raise ValueError("damaged record: a checksum does not match")
    for start, size in records:
        yield int.from_bytes(data[start + 12 : start + 20], "little", signed=True), unpack_ids(data[start + 20 : start + 12 + size])


INDEX = "file string, file_order long, doc_id long, byte_offset long, byte_size long, n_tokens long"


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        batch = next(batches, None)
        if batch is None:
            return
        order, offset = batch.column(0)[0].as_py(), 0
        with new_file(folder, ".tfrecord") as (name, stream):
            while batch is not None:
                for part in (batch.slice(at, 512) for at in range(0, len(batch), 512)):
                    ids = part.column(2).to_pylist()
                    framed, sizes = frame_records(part.column(0).to_numpy(), ids)
                    stream.write(framed)
                    n = len(part)
                    offsets = offset + np.cumsum(sizes) - sizes
                    offset += len(framed)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array([order] * n, pa.int64()), part.column(0), pa.array(offsets), pa.array(sizes), part.column(1)],
                        names=[column.split()[0] for column in INDEX.split(", ")],
                    )
                batch = next(batches, None)

    return run


def write_token_records(tokens: DataFrame, folder: str) -> DataFrame:
    """Write ``tokens`` (``doc_id, n_tokens, ids``) in ascending ``doc_id`` order; return the offset index.

    Each task writes one file that holds a range of ids. The index, itself stored below the
    shared work folder, names for every record its file, the first id of that file, and its place there, so that a
    shuffled reader can seek. Documents need an id: a null one raises an error. An empty table
    writes no file.
    """
    return _write_in_order(_by_id(tokens), folder)


def write_documents(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """As ``write_token_records`` for the tokenised ``docs`` (``doc_id, text``).

    Texts are put in order before they are tokenised, and each task writes what it has tokenised: the ids, larger than the texts,
    are neither shuffled nor stored twice.
    """
    return _write_in_order(tokenized(_by_id(docs.select("doc_id", "text")), tokenizer_file), folder)


def _by_id(rows: DataFrame) -> DataFrame:
    doc_id = F.coalesce("doc_id", F.raise_error(F.lit("a record needs a doc_id")).cast("long"))
    return rows.withColumn("doc_id", doc_id).repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def _write_in_order(tokens: DataFrame, folder: str) -> DataFrame:
    return stage(tokens.select("doc_id", "n_tokens", "ids").mapInArrow(_write(folder), INDEX), "token-record-index")


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, size, before in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(folder, name) as stream:
                    stream.seek(offset)
                    rows = list(parse_records(stream.read(size)))
                lengths = np.array([len(ids) // 4 for _, ids in rows], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows]), pa.array(before + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array([r[1] for r in rows])],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_token_records(index: DataFrame, folder: str, slice_bytes: int = 4_000_000) -> DataFrame:
    """Read all records back through their index: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. Files are read in slices of whole
    records of about ``slice_bytes``, each by one task at a time; every checksum is verified.
    """
    in_file = Window.partitionBy("file").orderBy("byte_offset")
    files = index.groupBy("file", "file_order").agg(F.sum("n_tokens").alias("held"))
    # One row per file, so this running total stays small.
    earlier = Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("file_start"))
    slices = (
        index.withColumn("before", F.sum("n_tokens").over(in_file) - F.col("n_tokens"))
        .groupBy("file", F.floor(F.col("byte_offset") / slice_bytes).alias("slice"))
        .agg(F.min("byte_offset").alias("offset"), F.sum("byte_size").alias("size"), F.min("before").alias("before"))
        .join(files, "file")
    )
    return (
        slices.select("file", "offset", "size", (F.col("file_start") + F.col("before")).alias("before"))
        .repartition("file", "offset")
        .mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")
    )


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised ``documents`` as binary records and return what the files hold."""
    folder = new_run_folder(spark, "token-records")
    index = write_documents(read_table(spark, data_dir, "documents"), folder, default_tokenizer_file())
    records = read_token_records(index, folder)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
