"""Byte-level BPE encoding and decoding with a vectorised splitter.

Texts are split as this pattern does, but without a regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\\\\p{L}+| ?\\\\p{N}+| ?[^\\\\s\\\\p{L}\\\\p{N}]+|\\\\s+(?!\\\\S)|\\\\s+

Each code point belongs to a class, each class is a transition function of a small automaton,
and composing functions is associative. So the state before every character of a whole
batch follows from a scan over arrays.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache
from struct import pack
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from tenderlake.sources.tables import read_table

# Classes of characters. An apostrophe is SHORT_1 or SHORT_2 where the one or two letters of a
# contraction follow it.
LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT_1, SHORT_2 = range(7)
# States after a character. In TWO_LEFT and ONE_LEFT, letters of a contraction are still to come.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, FREE, TWO_LEFT, ONE_LEFT = range(7)
STATES = 7
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: FREE}.get(state, IN_LETTERS)
    if kind in (SHORT_1, SHORT_2) and state not in (IN_OTHERS, AFTER_BLANK):
        return ONE_LEFT if kind == SHORT_1 else TWO_LEFT
    return {NUMBER: IN_NUMBERS, BLANK: AFTER_BLANK, SPACE: FREE}.get(kind, IN_OTHERS)


def _starts_piece(state: int, kind: int) -> bool:
    """Whether a character other than white space starts a piece in this state."""
    if kind == LETTER:
        return state not in (IN_LETTERS, AFTER_BLANK, TWO_LEFT, ONE_LEFT)
    if kind == NUMBER:
        return state not in (IN_NUMBERS, AFTER_BLANK)
    return state not in (IN_OTHERS, AFTER_BLANK)


@cache
def transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition of transition functions by number, their states from FREE, resets, and piece starts.

    The functions are those of the classes, those that a text's first character has (they
    forget the text before), and all their compositions.
    """
    by_class = [tuple(_next_state(state, kind) for state in range(STATES)) for kind in range(7)]
    functions = list(dict.fromkeys(by_class + [(f[FREE],) * STATES for f in by_class]))
    for f in functions:  # the list grows until every composition is in it
        for g in tuple(functions):
            functions += {tuple(g[state] for state in f), tuple(f[state] for state in g)} - {*functions}
    number = {f: k for k, f in enumerate(functions)}
    size = len(functions)
    composed = np.array([number[tuple(g[state] for state in f)] for f in functions for g in functions], np.uint8)
    after = np.array([f[FREE] for f in functions], np.uint8)
    resets = np.array([number[(f[FREE],) * STATES] for f in by_class], np.uint8)
    starts = np.array([_starts_piece(state, kind) for state in range(STATES) for kind in range(7)])
    return composed.reshape(size, size), after, resets, starts


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point, from its Unicode category."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(category(chr(point))[0], OTHER) for point in range(0x110000)], np.uint8)
    classes[WHITE_SPACE] = SPACE
    classes[0x20] = BLANK
    return classes


def scan(functions: np.ndarray, composed: np.ndarray, width: int = 64) -> np.ndarray:
    """For each place, the composition of all functions up to it (an inclusive prefix scan).

    Rows of ``width`` are scanned side by side, then the rows' totals in the same way.
    """
    n, size = len(functions), composed.shape[0]
    if n <= width:
        rows = functions[None, :].copy()
    else:
        rows = np.zeros(-(-n // width) * width, np.uint8)
        rows[:n] = functions
        rows = rows.reshape(-1, width)
    table, columns = composed.ravel(), np.ascontiguousarray(rows.T)
    for k in range(1, len(columns)):
        columns[k] = table[columns[k - 1].astype(np.intp) * size + columns[k]]
    if n > width:
        before = scan(columns[-1], composed, width)[:-1]
        columns[:, 1:] = table[before.astype(np.intp)[None, :] * size + columns[:, 1:]]
    return columns.T.ravel()[:n]


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of texts that lie one after another."""
    n = len(points)
    composed, after, resets, starts = transition_tables()
    classes = code_point_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        follow = np.zeros((2, len(marks)), np.uint32)
        for k in (1, 2):
            at = np.minimum(marks + k, n)
            inside = ~first[at] & (follow[0] > 0 if k == 2 else True)
            follow[k - 1][inside] = points[at[inside]]
        one = np.isin(follow[0], [ord(c) for c in "stmd"])
        two = np.isin(follow[0] << 8 | follow[1] % 256, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (follow[1] < 256)
        classes[marks[one]], classes[marks[two]] = SHORT_1, SHORT_2
    functions = classes.copy()
    functions[text_starts] = resets[classes[text_starts]]
    state = np.empty(n, np.uint8)
    state[1:] = after[scan(functions, composed)[:-1]]
    state[text_starts] = FREE
    found = starts[state.astype(np.intp) * 7 + classes]
    # White space: a run starts a piece, and so does its last character if text follows it.
    white = (classes == BLANK) | (classes == SPACE)
    next_solid = np.zeros(n, bool)
    next_solid[:-1] = ~white[1:]
    next_solid &= ~first[1:]
    run_start = np.ones(n, bool)
    run_start[1:] = ~white[:-1]
    found = np.where(white, run_start | next_solid, found)
    found |= first[:n]
    return np.flatnonzero(found)


class PieceEncoder(dict):
    """Maps a piece of text to its ids, as little-endian unsigned 32-bit integers.

    Pieces are merged once and kept; at ``max_pieces`` entries the cache starts anew, which
    bounds its memory.
    """

    def __init__(self, ranks: dict[bytes, int], max_pieces: int = 700_000):
        # The pattern takes any text as one piece: the splitting is done here.
        self.merge = Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.max_pieces = max_pieces

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.max_pieces:
            self.clear()
        ids = self.merge(piece)
        self[piece] = packed = pack(f"<{len(ids)}I", *ids)
        return packed


def encode_texts(texts: list[str], encoder: PieceEncoder, most: int = 1_000_000) -> Iterator[tuple[bytes, np.ndarray]]:
    """Ids of each text, and the offsets (in characters) at which its pieces start.

    Texts are split together, up to ``most`` characters at a time or one longer text.
    """
    at = 0
    while at < len(texts):
        end, held = at + 1, len(texts[at])
        while end < len(texts) and held + len(texts[end]) <= most:
            held += len(texts[end])
            end += 1
        lengths = np.array([len(text) for text in texts[at:end]])
        begins = np.cumsum(lengths) - lengths
        whole = "".join(texts[at:end])
        cuts = np.zeros(0, np.int64)
        if whole:
            points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
            cuts = piece_starts(points, begins[lengths > 0])
        places = np.searchsorted(cuts, np.append(begins, len(whole))).tolist()
        limits = [*cuts.tolist(), len(whole)]
        pieces = map(whole.__getitem__, map(slice, limits, limits[1:]))
        ids = list(map(encoder.__getitem__, pieces))
        for k, (first, last) in enumerate(zip(places, places[1:])):
            yield b"".join(ids[first:last]), cuts[first:last] - begins[k]
        at = end


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _encode(lines: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(read_ranks(lines))
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                texts = ["" if text is None else text for text in part.column(1).to_pylist()]
                ids, offsets = zip(*encode_texts(texts, encoder))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(offsets, pa.list_(pa.int32()))],
                    names=["doc_id", "ids", "piece_offsets"],
                )

    return run


def _decode(lines: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(lines)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                decoded = [decode_ids(ids, tokens) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"]
                )

    return run


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed unsigned 32-bit) and ``piece_offsets`` of every whole text.

    The ids are those of a byte-level BPE with these ranks and no special tokens. Null texts
    read as empty and have no ids. The rank file (under a megabyte) travels with the task.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    return docs.select("doc_id", "text").mapInArrow(_encode(lines), "doc_id long, ids binary, piece_offsets array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of encoded documents."""
    with open(ranks_file, "rb") as file:
        lines = file.read()
    return encoded.select("doc_id", "ids").mapInArrow(_decode(lines), "doc_id long, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored ``documents``, decode the ids, and return digests of both."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks_file)
    return decode_documents(encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
