"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.frames import utf8_values
from tenderlake.sources.tables import read_table

#: Lower-cases A-Z and turns ASCII characters that belong to no word into spaces, byte for byte.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 or b == 39 else 32 for b in range(256)
)
SCORES = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Tagger:
    """A two-state chain (0 clean, 1 toxic) and the scale that turns its marginals into a score.

    ``weights`` are the log-odds of state 1 for telling words, ``other`` those of any other word;
    ``steps`` the log weights of moving between the states.
    """

    weights: dict[bytes, float]
    other: float
    steps: np.ndarray
    scale: tuple[float, float]

    def marginals(self, words: list[bytes]) -> tuple[list[int], np.ndarray]:
        """Places of the telling words and their probabilities of being toxic.

        Runs of other words between them all have the same factor, so the forward and backward passes
        cross each run with one matrix power and are still exact.
        """
        weights = self.weights
        places = [at for at, word in enumerate(words) if word in weights]
        if not places:
            return places, np.zeros(0)
        step = np.exp(self.steps)
        plain = step * np.array([1.0, np.exp(self.other)])
        gaps = np.diff([-1, *places, len(words)]) - 1
        crossing = matrix_powers(plain, gaps)
        factors = np.exp(np.array([[0.0, weights[words[at]]] for at in places]))
        n = len(places)
        forward, backward = np.empty((n, 2)), np.empty((n, 2))
        ahead = np.array([1.0, 0.0])  # a text starts clean
        for k in range(n):
            ahead = (ahead @ crossing[k] @ step) * factors[k]
            forward[k] = ahead = ahead / ahead.sum()
        behind = crossing[n].sum(axis=1)
        for k in range(n - 1, -1, -1):
            backward[k] = behind = behind / behind.sum()
            behind = crossing[k] @ step @ (factors[k] * behind)
        both = forward * backward
        return places, both[:, 1] / both.sum(axis=1)

    def score(self, marginals: np.ndarray) -> float:
        slope, offset = self.scale
        return float(1 / (1 + np.exp(-(slope * np.log1p(marginals.sum()) + offset))))


def matrix_powers(matrix: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """``matrix`` to each of the powers, scaled to a largest entry of 1 so that long runs stay finite."""
    results = np.broadcast_to(np.eye(2), (len(powers), 2, 2)).copy()
    left, square = powers.copy(), matrix / matrix.max()
    while left.any():
        odd = left % 2 == 1
        results[odd] = results[odd] @ square
        results[odd] /= results[odd].max(axis=(1, 2), keepdims=True)
        square = square @ square
        square /= square.max()
        left //= 2
    return results


def telling_words(texts: list[list[bytes]], toxic: np.ndarray, most: int = 2000, least_score: float = 4.0) -> list[bytes]:
    """Words whose documents are toxic significantly more often than others, by a z-score of proportions."""
    found = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        found[int(label)].update(set(words))
    documents, rate = len(texts), toxic.mean()
    scores = {}
    for word, hits in found[1].items():
        n = hits + found[0][word]
        scores[word] = (hits - n * rate) / np.sqrt(n * rate * (1 - rate) * (1 - n / (documents + 1)) + 1e-9)
    return sorted((word for word, z in scores.items() if z >= least_score and found[1][word] >= 5), key=lambda w: (-scores[w], w))[:most]


def fit_chain(windows: np.ndarray, labels: np.ndarray, size: int, rounds: int = 100, rate: float = 0.2, decay: float = 1e-4):
    """Fit word weights and steps by gradient ascent on the likelihood of labelled token windows.

    ``windows`` holds word numbers (0 for any other word, at most ``size``), ``labels`` their states.
    """
    n, length = windows.shape
    weights, steps = np.zeros(size + 1), np.zeros((2, 2))
    seen = np.bincount(windows.ravel(), labels.ravel(), size + 1)
    pairs = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    momentum = [np.zeros_like(weights), np.zeros_like(steps)]
    squares = [np.zeros_like(weights), np.zeros_like(steps)]
    for turn in range(1, rounds + 1):
        step = np.exp(steps)
        factor = np.stack([np.ones((n, length)), np.exp(weights[windows])], axis=2)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = factor[:, 0]
        for t in range(1, length):
            ahead = (forward[t - 1] @ step) * factor[:, t]
            forward[t] = ahead / ahead.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(length - 1, 0, -1):
            behind = factor[:, t] * backward[t]
            joint = forward[t - 1][:, :, None] * step * behind[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind = behind @ step.T
            backward[t - 1] = behind / behind.sum(axis=1, keepdims=True)
        both = forward * backward
        toxic = (both[:, :, 1] / both.sum(axis=2)).T
        slopes = (
            (seen - np.bincount(windows.ravel(), toxic.ravel(), size + 1)) / n - decay * weights,
            (pairs - expected) / n - decay * steps,
        )
        for values, slope, m, s in zip((weights, steps), slopes, momentum, squares):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            values += rate * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-8)
    return weights, steps


def fit_scale(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression by Newton's method, lightly regularised."""
    x, beta = np.stack([features, np.ones(len(features))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def fit_tagger(texts: list[bytes], toxic: list[int], width: int = 32) -> Tagger:
    """Learn a tagger from labelled documents.

    Tokens get their labels from the documents: telling words in toxic documents are toxic, all
    other tokens are clean. Windows around telling words, and one window of each document, train the
    chain. Without examples of both kinds, or without telling words, every text scores the base rate.
    """
    labels = np.array(toxic, float)
    words = [text.translate(TO_WORDS).split() for text in texts]
    telling = telling_words(words, labels) if 0 < labels.sum() < len(labels) else []
    number = {word: k for k, word in enumerate(telling, 1)}
    if not number:
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return Tagger({}, 0.0, np.zeros((2, 2)), (0.0, float(np.log(rate / (1 - rate)))))
    rows, states = [], []
    for text, label in zip(words, labels):
        coded = np.array([number.get(word, 0) for word in text])
        if len(coded) < width:
            coded = np.pad(coded, (0, width - len(coded)))
        hits = np.flatnonzero(coded)
        for start in {0, *np.clip(hits - width // 2, 0, len(coded) - width).tolist()}:
            rows.append(coded[start : start + width])
            states.append((rows[-1] > 0) * label)
    weights, steps = fit_chain(np.array(rows), np.array(states), len(telling))
    tagger = Tagger(dict(zip(telling, weights[1:].tolist())), float(weights[0]), steps, (1.0, 0.0))
    features = np.array([np.log1p(tagger.marginals(text)[1].sum()) for text in words])
    return Tagger(tagger.weights, tagger.other, tagger.steps, fit_scale(features, labels))


def _tag(tagger: Tagger) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in utf8_values(batch.column(1)):
                plain = text.translate(TO_WORDS)
                places, marginals = tagger.marginals(plain.split())
                scores.append(tagger.score(marginals))
                spans.append(toxic_spans(plain, places, marginals))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, spans_type)], names=["doc_id", "score", "spans"]
            )

    return run


def toxic_spans(plain: bytes, places: list[int], marginals: np.ndarray) -> list[dict[str, int]]:
    """Byte offsets of words that are more likely toxic than not; neighbours make one span."""
    wanted = {at for at, p in zip(places, marginals) if p >= 0.5}
    spans: list[dict[str, int]] = []
    if wanted:
        for at, word in enumerate(re.finditer(rb"\S+", plain)):
            if at in wanted:
                if spans and at - 1 in wanted:
                    spans[-1]["end"] = word.end()
                else:
                    spans.append({"start": word.start(), "end": word.end()})
    return spans


def train_tagger(docs: DataFrame, labels: DataFrame, most_documents: int = 1000, most_chars: int = 1_000_000) -> Tagger:
    """Fit a tagger on up to ``most_documents`` toxic and as many clean labelled documents.

    The bound limits what the driver holds, as does ``most_chars``: of a longer text, only so many characters
    are learned from. Rows are chosen by a hash of their id. The offset of the score is then corrected for the
    share of toxic documents among all labels.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents) for kind in (0, 1)]
    rows = docs.select("doc_id", F.substring("text", 1, most_chars).alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id"
    )
    sample = rows.select("text", "toxic").toPandas()
    tagger = fit_tagger([(text or "").encode() for text in sample.text], sample.toxic.tolist())
    labelled = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    sampled = sample.toxic.value_counts()
    if len(sampled) < 2:
        return tagger
    slope, offset = tagger.scale
    return replace(tagger, scale=(slope, offset + float(np.log(labelled[1] / labelled[0]) - np.log(sampled[1] / sampled[0]))))


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, the toxicity ``score`` from 0 to 1, and the byte offsets of toxic ``spans`` of every text.

    Null and empty texts score as texts without telling words.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tag(tagger), SCORES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the stored ``documents``; a fifth of the ids is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    tagger = train_tagger(docs, labels.filter(~held_out))
    return score_documents(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
