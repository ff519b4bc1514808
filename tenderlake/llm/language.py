"""Language identification that weighs text, declared language, address and host together."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.frames import sample_by_hash, stage, utf8_values, with_group_totals
from tenderlake.sources.tables import read_table

BUCKETS = 1 << 15
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789\n\t\r", b"abcdefghijklmnopqrstuvwxyz             ")
#: What a reader does not see as running text: scripts, styles, menus, comments and tags.
TAG = re.compile(rb"<!--|-->|<(/?)(script|style|nav|header|footer)\b[^<>]*>|<[^<>]*>", re.I)
EVIDENCE = ("declared", "suffix")


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams by language; ``table`` has a column for each of ``languages``."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, text: bytes, most: int = 100) -> np.ndarray:
        """Log-likelihood of a text by language. Neighbouring trigrams say much the same, so a text counts as ``most`` at most."""
        codes = trigram_codes(text)
        if not len(codes):
            return np.zeros(len(self.languages))
        counts = np.bincount(codes, minlength=BUCKETS) if len(codes) > BUCKETS else None
        total = counts @ self.table if counts is not None else self.table[codes].sum(axis=0)
        return total * (min(len(codes), most) / len(codes))


def trigram_codes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.translate(UPPER_TO_LOWER), np.uint8).astype(np.int64)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 0x9E3779B1 >> 12) % BUCKETS


def visible_text(html: bytes) -> bytes:
    """The running text of a page. Tags are read once from left to right; a part that never ends counts as text."""
    tags = list(TAG.finditer(html))
    closes = lambda tag: b"-->" if tag[0] == b"-->" else tag[2].lower() if tag[1] else None
    last = {closes(tag): at for at, tag in enumerate(tags)}
    parts, start, until = [], 0, None
    for at, tag in enumerate(tags):
        if until is None:
            parts.append(html[start : tag.start()])
            start = tag.end()
            end = b"-->" if tag[0] == b"<!--" else tag[2].lower() if tag[2] and not tag[1] else None
            if end and last.get(end, -1) > at:
                until = end
        elif closes(tag) == until:
            start, until = tag.end(), None
    return b" ".join([*parts, html[start:]])


def fit_text_model(docs: DataFrame, most_documents: int = 2000, most_characters: int = 100_000) -> TextModel:
    """Fit trigram probabilities to documents with a known ``lang``.

    The driver holds at most ``most_documents`` (chosen by a hash of their id), each cut at ``most_characters``.
    """
    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang", F.substring("text", 1, most_characters).alias("text"))
    rows = sample_by_hash(known, "doc_id", most_documents).collect()
    languages = sorted({row.lang for row in rows}) or ["und"]
    counts = np.full((len(languages), BUCKETS), 0.1)
    for row in rows:
        counts[languages.index(row.lang)] += np.bincount(trigram_codes(row.text.encode()), minlength=BUCKETS)
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.copy())


def _score(model: TextModel, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (visible_text(text) if html else text for text, html in zip(utf8_values(batch.column(1)), batch.column(2).to_pylist()))
            scores = [model.log_likelihoods(text).tolist() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(scores, pa.list_(pa.float64()))], names=["id", "is_html", *names, "text_evidence"]
            )

    return run


def web_evidence(pages: DataFrame) -> DataFrame:
    """``id, text, is_html, declared, suffix, domain, host`` of pages (``page_id, url, html``)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1))
    filled = lambda column: F.when(column != "", column)
    return pages.select(
        F.col("page_id").cast("long").alias("id"),
        F.col("html").alias("text"),
        F.lit(True).alias("is_html"),
        filled(declared).alias("declared"),
        filled(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"),
        filled(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"),
        filled(host).alias("host"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same columns for plain documents (``doc_id, text, source``), whose source is their host."""
    nothing = F.lit(None).cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("id"), "text", F.lit(False).alias("is_html"),
        nothing.alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host"),
    )


def identify_languages(evidence: DataFrame, model: TextModel, pull: float = 5.0) -> DataFrame:
    """``id``, ``is_html``, ``language`` and its ``probability`` for every row of :func:`web_evidence` or :func:`document_evidence`.

    Texts alone give each row a first distribution over languages. Sums of these by declared
    language and address suffix say how likely each is under a language. Sums by host and domain give
    priors: a host is drawn to its domain, and that to the whole table, by the weight of ``pull``
    rows; a row's own share is left out. Bayes' rule then combines all four. Missing
    evidence says nothing, and a row without any gets the priors of the whole table.
    """
    names = ["declared", "suffix", "domain", "host"]
    scored = stage(
        evidence.select("id", "text", "is_html", *names).mapInArrow(
            _score(model, names), "id long, is_html boolean, declared string, suffix string, domain string, host string, text_evidence array<double>"
        ),
        "language-evidence",
    )
    ks = range(len(model.languages))
    odds = F.transform("text_evidence", lambda x: F.exp(x - F.array_max("text_evidence")))
    rows = scored.withColumn("_odds", odds)
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    rows = rows.select("id", "is_html", *names, "text_evidence", *[(F.col("_odds")[k] / total).alias(f"own_{k}") for k in ks])
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(f"own_{k}"), F.lit(0.0)).alias(f"all_{k}") for k in ks]).first()
    overall = [(sums[f"all_{k}"] + 1) / (sums.n + len(ks)) for k in ks]
    for name in names:
        rows = with_group_totals(rows, name, "id", {f"{name}_{k}": ("sum", f"own_{k}") for k in ks})

    # What the other rows of each group say, by language; columns of their own keep the plan small.
    for name in names:
        rest = [F.greatest(F.col(f"{name}_{k}") - F.col(f"own_{k}"), F.lit(0.0)) for k in ks]
        rows = rows.withColumn(name, F.when(F.col(name).isNull(), F.array_repeat(F.lit(0.0), len(ks))).otherwise(F.array(*rest)))
    rows = rows.select("id", "is_html", "text_evidence", *names, *[F.aggregate(n, F.lit(0.0), lambda a, b: a + b).alias(f"{n}_size") for n in names])
    scores = []
    for k in ks:
        domain = (F.col("domain")[k] + pull * overall[k]) / (F.col("domain_size") + pull)
        score = F.col("text_evidence")[k] + F.log((F.col("host")[k] + pull * domain) / (F.col("host_size") + pull))
        for name in EVIDENCE:
            # How much likelier this value is under the language than in general.
            score += F.log((F.col(name)[k] + pull * overall[k]) / (F.col(f"{name}_size") + pull) / overall[k])
        scores.append(F.struct(score.alias("score"), F.lit(model.languages[k]).alias("language")))
    ranked = rows.select("id", "is_html", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    weight = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    return ranked.select("id", "is_html", "best.language", (1 / weight).alias("probability"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all stored ``pages`` and ``documents``; the text model learns from labelled documents."""
    docs, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    found = identify_languages(document_evidence(docs).union(web_evidence(pages)), fit_text_model(docs))
    page = F.col("is_html")
    return found.select(F.when(~page, F.col("id")).alias("doc_id"), F.when(page, F.col("id")).alias("page_id"), "language", "probability")
