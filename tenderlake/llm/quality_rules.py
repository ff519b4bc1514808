"""Quality rules for documents, and verdicts on hosts whose documents keep failing them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.frames import ROW, explode_salts, salt_of, stage, utf8_values, with_row_ids, without_rows
from tenderlake.sources.tables import read_table

MEASURES = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
#: Each rule rejects a document by its own measures; hosts are judged by their rate of failing it.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines >= 10",
}
BASE_RULES = ("short", "repetitive")


def window_codes(ids: np.ndarray, width: int) -> np.ndarray:
    """One integer per window of ``width`` ids; equal windows, and only they, get equal codes."""
    base = size = int(ids.max()) + 1
    codes = ids
    for step in range(1, width):
        if size * base >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
            size = int(codes.max()) + 1
        codes = codes[:-1] * base + ids[step:]
        size *= base
    return codes


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = window_codes(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), width)
    ordered = np.sort(codes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    hit = np.isin(codes, repeated)
    covered = np.zeros(len(words), bool)
    for step in range(width):
        covered[step : step + len(hit)] |= hit
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    solid = text.translate(None, SPACES)
    continuation = len(solid) - len(solid.decode("utf-8", "replace")) if not solid.isascii() else 0
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(solid) - continuation,
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(*map(measure_text, utf8_values(batch.column(2)))) if len(batch) else [[]] * 5
        arrays = [pa.array(values, pa.int64()) for values in columns]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=[f.split()[0] for f in MEASURES.split(", ")])


def beta_prior(failed: float, failed_squares: float, documents: int, document_squares: int, hosts: int, most: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the beta distribution that the hosts' failure rates follow.

    ``failed_squares`` sums failed² / documents over the hosts. The variance between hosts is what
    exceeds the chance variation of binomial counts (one-way analysis of variance); ``most``
    bounds the strength where hosts hardly differ.
    """
    if not documents:
        return 0.0, most
    mean = failed / documents
    noise = mean * (1 - mean)
    between = failed_squares - documents * mean**2 - (hosts - 1) * noise
    weight = documents - document_squares / documents - (hosts - 1)
    if between <= 0 or weight <= 0:
        return mean, most
    return mean, min(most, max(1.0, noise * weight / between - 1))


def host_failure_rates(measured: DataFrame, max_prior_documents: float = 1000.0) -> DataFrame:
    """Per host, the failure rate of every rule, drawn towards that of all hosts, as ``rate_<rule>``."""
    hosts = measured.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.sum(F.expr(test).cast("int")).alias(f"failed_{rule}") for rule, test in RULES.items()],
    )
    sums = hosts.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.sum(F.expr("double(documents) * documents")).alias("document_squares"),
        F.count(F.lit(1)).alias("hosts"),
        *[F.sum(f"failed_{rule}").alias(f"failed_{rule}") for rule in RULES],
        *[F.sum(F.expr(f"double(failed_{rule}) * failed_{rule} / documents")).alias(f"squares_{rule}") for rule in RULES],
    ).first()
    rates = []
    for rule in RULES:
        mean, strength = beta_prior(
            sums[f"failed_{rule}"], sums[f"squares_{rule}"], sums.documents, sums.document_squares, sums.hosts, max_prior_documents
        )
        shrunk = (F.col(f"failed_{rule}") + mean * strength) / (F.col("documents") + strength)
        rates.append(shrunk.alias(f"rate_{rule}"))
    return hosts.select("host", "documents", *rates)


def quality_verdicts(docs: DataFrame, host_column: str = "source", max_host_rate: float = 0.75) -> DataFrame:
    """One row per document: its measures, whether it fails a base rule, and whether it is kept.

    Words are runs without ASCII white space. A document goes if it fails any rule itself,
    or if its host's shrunk failure rate of any rule exceeds ``max_host_rate``. Null texts count as empty and
    fail; documents without a host are judged alone; an empty table gives no rows.
    """
    measured = stage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host_column).cast("string").alias("host"), "text")
        .mapInArrow(_measure, MEASURES),
        "quality-measures",
    ).withColumn("_salt", salt_of("doc_id"))
    rejected = host_failure_rates(measured).filter(
        F.greatest(*[F.col(f"rate_{rule}") for rule in RULES], F.lit(0.0)) > max_host_rate
    )
    # Only rejected hosts are copied to every salt, so the documents of a large host stay spread out.
    rejected = explode_salts(rejected.select("host", F.lit(-1).cast("long").alias("_salts")))
    fails = lambda rules: F.expr(" or ".join(f"({RULES[rule]})" for rule in rules))
    return measured.join(rejected.withColumn("host_rejected", F.lit(True)), ["host", "_salt"], "left").select(
        *[f.split()[0] for f in MEASURES.split(", ")],
        fails(BASE_RULES).alias("base_failed"),
        (~fails(RULES) & F.col("host_rejected").isNull()).alias("kept"),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, columns unchanged."""
    rows = with_row_ids(docs)
    return without_rows(rows, quality_verdicts(rows.withColumn("doc_id", F.col(ROW))).filter("not kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts over the stored ``documents`` table."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
