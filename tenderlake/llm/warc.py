"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; every record after it is a
frame of its own. Pages whose payload is already archived become ``revisit`` records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.files import new_file, open_file
from tenderlake.llm.frames import sample_by_hash, stage, with_group_totals
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table

SKIPPABLE = 0x184D2A5D  # the magic number that marks a frame with a dictionary
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit refers to the page with the same payload and leaves it out."""
    body = HTTP_HEAD + payload if refers_to is None else HTTP_HEAD
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, most_records: int = 1000, most_characters: int = 16_000, size: int = 112_640) -> bytes:
    """A Zstandard dictionary from the first ``most_characters`` of up to ``most_records`` pages.

    The bounds keep what the driver trains on below 64 MB, however large the table. Too few
    or too uniform pages to train on serve as the dictionary themselves.
    """
    cut = pages.select("page_id", F.substring("url", 1, most_characters).alias("url"), F.substring("html", 1, most_characters).alias("html"))
    rows = sample_by_hash(cut, "page_id", most_records).collect()
    texts = [(row.html or "").encode() for row in rows]
    samples = [warc_record(r.page_id, r.url, t, sha256(t).hexdigest(), None, "2000-01-01T00:00:00Z") for r, t in zip(rows, texts)]
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:]


def _write(folder: str, dictionary: bytes, date: str, level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        batch = next(batches, None)
        if batch is None:
            return
        compressor, records = zstd.ZstdCompressor(level=level, dict_data=zstd.ZstdCompressionDict(dictionary)), 0
        with new_file(folder, ".warc.zst") as (name, stream):
            stream.write(SKIPPABLE.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
            while batch is not None:
                for page_id, url, html, digest, refers_to in zip(*batch.columns):
                    payload = (html.as_py() or "").encode()
                    record = warc_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date)
                    stream.write(compressor.compress(record))
                records += len(batch)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, level: int = 3) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) in ``folder``; return the written files and their record counts.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is stored;
    the others refer to it. Null html reads as empty; a null url is left out.
    An empty table writes no archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = with_group_totals(digests.filter(F.col("size") >= least_bytes), "digest", "page_id", {"refers_to": ("min", "page_id")})
    revisits = first.filter("page_id > refers_to").select("page_id", "refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = (
        pages.join(revisits, "page_id", "left")
        .select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), "refers_to")
        .mapInArrow(_write(folder, build_dictionary(pages), date, level), "file string, records long")
    )
    return stage(written, "archive-files")


def read_archive(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive as rows of :data:`RECORDS`; a payload that contradicts its digest raises."""
    magic, size = (int.from_bytes(stream.read(4), "little") for _ in range(2))
    if magic != SKIPPABLE:
        raise ValueError("the archive does not start with its dictionary")
    decompressor = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(stream.read(size)))
    with decompressor.stream_reader(stream, read_across_frames=True) as plain:
        held = b""
        while True:
            while b"\r\n\r\n" not in held and (more := plain.read(1 << 16)):
                held += more
            if not held:
                return
            head, _, held = held.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"]) + 4
            parts = [held]
            missing = length - len(held)
            while missing > 0:
                if not (more := plain.read(max(missing, 1 << 16))):
                    raise ValueError("the archive ends within a record")
                parts.append(more)
                missing -= len(more)
            held = b"".join(parts)
            payload, held = held[: length - 4].partition(b"\r\n\r\n")[2], held[length:]
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            if fields["WARC-Type"] == "response" and sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
            yield {
                "page_id": page_of(fields["WARC-Record-ID"]),
                "url": fields.get("WARC-Target-URI"),
                "payload_bytes": int(fields["WARC-Payload-Length"]),
                "payload_digest": digest,
                "record_type": fields["WARC-Type"],
                "refers_to": page_of(fields.get("WARC-Refers-To")),
                "payload": payload if fields["WARC-Type"] == "response" else None,
            }


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema([(column.split()[0], kind) for column, kind in zip(RECORDS.split(", "), types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with open_file(folder, name) as stream:
                rows = []
                for row in read_archive(stream):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of the archives named in ``files``, one task per archive at a time."""
    return files.select("file").repartition("file").mapInArrow(_read(folder), RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored ``pages`` and return what the archives hold, without the payloads."""
    folder = new_run_folder(spark, "archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder).drop("payload", "url")
