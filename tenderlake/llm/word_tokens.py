"""Token ids of whole texts from a ``tokenizers`` file, with a cache of encoded words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from struct import pack
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.llm.frames import utf8_values

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


def byte_symbols() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 as itself, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip((b for b in range(256) if b not in printable), count(0x100)))


class WordEncoder(dict):
    """Maps a run without ASCII white space to its ids, as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, drop white space and merge the bytes of each word. Plain
    words go straight to the tokenizer's model, without its normaliser and splitter; anything
    else takes the whole way. At ``max_words`` entries the cache starts anew, which bounds its
    memory.
    """

    def __init__(self, definition: str, max_words: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.symbols = byte_symbols()
        self.max_words = max_words

    def __missing__(self, run: bytes) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        word = run.decode("utf-8", "replace")
        stem = word.rstrip(PUNCTUATION)
        if stem != word and stem.isalpha() and stem.lower().isalpha():
            # Letters and the marks behind them are split in any case.
            cut = len(run) - len(word) + len(stem)
            packed = self[run[:cut]] + self[run[cut:]]
        elif stem.isalpha() and word == word.lower() and is_normalized("NFC", word):
            if not word.isascii():
                word = run.decode("latin-1").translate(self.symbols)
            ids = [token.id for token in self.merge(word)]
            packed = pack(f"<{len(ids)}I", *ids)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            packed = pack(f"<{len(ids)}I", *ids)
        self[run] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # names of special tokens are told apart by case
            text = text.translate(UPPER_TO_LOWER)
        return b"".join(map(self.__getitem__, text.split()))


def _encode_rows(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        end = pack("<I", end_id)
        for batch in batches:
            ids = [encoder.encode(text) + end for text in utf8_values(batch.column(2))]
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), lengths, pa.array(ids, pa.binary())],
                names=["doc_id", "source", "n_tokens", "ids"],
            )

    return run


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` of every document, each closed by ``end_id``.

    The tokenizer file (a few megabytes) is read here and travels with the task.
    A null or empty text becomes the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    source = F.col("source") if "source" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.cast("string").alias("source"), "text").mapInArrow(
        _encode_rows(definition, end_id), "doc_id long, source string, n_tokens long, ids binary"
    )


def default_tokenizer_file() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
