"""Removal of repeated word runs against plain Python. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from tenderlake.llm import word_windows
from tenderlake.llm.word_windows import COVERS, remove_repeated_windows, word_hashes

SCHEMA = "doc_id long, text string, key long, spans string"


def expected(texts, words):
    found = [(text or "").encode().split() for text in texts]
    runs = Counter(tuple(w[at : at + words]) for w in found for at in range(len(w) - words + 1))
    for w in found:
        gone = [False] * len(w)
        for at in range(len(w) - words + 1):
            if runs[tuple(w[at : at + words])] > 1:
                gone[at : at + words] = [True] * words
        starts = sum(now and not before for now, before in zip(gone, [False, *gone]))
        yield len(w), sum(gone), starts, b" ".join(v for v, g in zip(w, gone) if not g).decode()


def texts_with_passages():
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 47, 60, 200)]
    texts = [None, "", " \n\t", "é", " ".join(fresh(35)), "a b " * 60, " ".join(passages[5]), "  " + "\n".join(passages[5]) + "\t"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += fresh(rng.randrange(30)) + rng.choice(passages)[rng.choice([0, 0, 3]) :]
        texts.append(" ".join(parts + fresh(rng.randrange(12))))
    return texts


@pytest.mark.parametrize("words", [35, 8, 1])
def test_repeated_runs_go_everywhere(spark, words):
    texts = texts_with_passages()
    rows = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], SCHEMA).repartition(5)
    got = [tuple(row)[1:] for row in sorted(remove_repeated_windows(rows, words).collect())]
    assert got == list(expected(texts, words))


def test_repeated_and_missing_ids(spark):
    shared = " ".join(f"v{k}" for k in range(40))
    texts = ["own text " + shared, shared + " other", "clean text", "clean text", shared]
    rows = spark.createDataFrame([(k, text, 1, "x") for k, text in zip([7, 7, 7, 7, None], texts)], SCHEMA)
    got = sorted(row.kept for row in remove_repeated_windows(rows).collect())
    assert got == sorted(["own text", "other", "clean text", "clean text", ""])
    assert remove_repeated_windows(rows.limit(0)).count() == 0


def test_words_hash_alike_wherever_they_are_cut(monkeypatch):
    texts = [b"one two  three", b"two", b"", b"three\tone ", b"x" * 50]
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    data = np.frombuffer(b"".join(texts), np.uint8)
    whole, firsts = word_hashes(data, begins)
    assert firsts.tolist() == [0, 3, 4, 4, 6]
    assert whole[1] == whole[3] and whole[2] == whole[4] and len(set(whole.tolist())) == 4
    monkeypatch.setattr(word_windows, "BATCH_BYTES", 7)
    assert (word_hashes(data, begins)[0] == whole).all()


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_distance(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))
