"""Tokens, packing, binary records, archives and models. All texts here are made up for the tests."""

import io
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.llm import byte_bpe, language, packing, token_records, toxicity, warc
from tenderlake.llm.word_tokens import WordEncoder, default_tokenizer_file, tokenized

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "B", "'s", "'S", "'", "'re", "l", "<|endoftext|>", "<|EndOfText|>", ".", " ", ",", "\n", "\t", "é", "é", "İ", "1", "٣", "\xa0", "\x1c", "日本", "😀", "%"]
DOCS = "doc_id long, text string, source string, ids string, lane string"


def odd_texts(n=2000):
    rng = random.Random(5)
    return ["", "x" * 3000, " " * 500, "don't we'll they're", *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(n))]


def documents(spark):
    texts = [None, *odd_texts(80), "many words " * 4000]
    return spark.createDataFrame([(k, t, ["a", "b", None][k % 3], "", "") for k, t in enumerate(texts)], DOCS)


def test_word_encoder_equals_the_tokenizer():
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer = WordEncoder(definition, max_words=50), Tokenizer.from_str(definition)
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_byte_bpe_equals_tiktoken_and_decodes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    texts = odd_texts()
    for text, (ids, offsets) in zip(texts, byte_bpe.encode_texts(texts, byte_bpe.PieceEncoder(ranks), most=900), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert byte_bpe.decode_ids(ids, tokens) == text.encode()
        assert list(offsets[:1]) == ([0] if text else [])


@pytest.mark.parametrize("mixture", [None, {"a": 9.0, "b": 1.0}])
def test_packing_places_every_token_once(spark, mixture):
    tokens = tokenized(documents(spark), default_tokenizer_file()).cache()
    pieces = packing.pack_sequences(tokens, window=128, mixture=mixture, least_piece=16, lane_tokens=3000).toPandas()
    whole = {r.doc_id: r.ids for r in tokens.collect()}
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(rows.ids) == whole.pop(doc_id)
        assert (rows.start == rows.length.cumsum() - rows.length).all()
    assert not whole
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        size = rows.length.sum()
        assert size <= 128 and size & (size - 1) == 0


def test_packing_follows_the_mixture():
    lane = packing.Lane(0, 100, 10)
    for source, share in (("a", 0.75), ("b", 0.25)):
        lane.open(source, share, 0.0)
        for k in range(40):
            lane.add(k, source, bytes(4 * 50))
    early = [p for p in lane.pieces() if p[5] < 20]
    assert abs(sum(p[3] for p in early if p[1] == "a") / 2000 - 0.75) < 0.03


def crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = (register >> 1) ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_masked_checksums():
    assert crc32c(b"123456789") == 0xE3069283
    lengths = np.array([1, 2, 255, 256, 257, 700])
    words = np.random.default_rng(1).integers(0, 2**32, lengths.sum(), dtype=np.uint32)
    for part, got in zip(np.split(words, np.cumsum(lengths)[:-1]), token_records.masked_crcs(words, lengths)):
        plain = crc32c(part.tobytes())
        assert got == ((plain >> 15 | plain << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_records_round_trip_and_damage(spark, tmp_path):
    tokens = tokenized(documents(spark), default_tokenizer_file()).cache()
    index = token_records.write_token_records(tokens, str(tmp_path))
    rows = sorted(token_records.read_token_records(index, str(tmp_path), slice_bytes=2000).collect())
    assert [(r.doc_id, r.ids) for r in rows] == sorted((r.doc_id, r.ids) for r in tokens.collect())
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    framed, _ = token_records.frame_records(np.array([7, 8]), [b"\1\0\0\0", b"\2\0\0\0\3\0\0\0"])
    assert list(token_records.parse_records(framed)) == [(7, b"\1\0\0\0"), (8, b"\2\0\0\0\3\0\0\0")]
    with pytest.raises(ValueError):
        list(token_records.parse_records(framed[:21] + b"\xff" + framed[22:]))


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a/1 x\r\n", long), (2, None, long), (3, "http://a/3", None), (4, "http://a/4", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", long + "\r\n\r\n" * 9)]
    rows = spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(rows, str(tmp_path)), str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {k: ("response", None) for k in (1, 3, 4, 5, 6, 7)} | {2: ("revisit", 1)}
    assert all(r.payload is None or r.payload.decode() == (pages[k - 1][2] or "") for k, r in got.items())
    assert got[2].payload_bytes == len(long.encode()) and got[2].payload_digest == got[1].payload_digest
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(b"no dictionary here")))
    empty = warc.write_archives(rows.limit(0), str(tmp_path))
    assert warc.read_archives(empty, str(tmp_path)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    """Invented mild insults mark the toxic documents."""
    rng = random.Random(3)
    rows = []
    for k in range(600):
        words = rng.choices([f"w{i}" for i in range(300)], k=60)
        if k % 4 == 0:
            words[10:12] = ["You", "Nitwit,"]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train_tagger(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_documents(table, tagger).collect()}
    held_out = [(got[k].score >= 0.5) == bool(label) for k, _, label in rows[400:600]]
    assert sum(held_out) >= 198 and got[1000].score == got[1001].score < 0.5
    text = rows[400][1]
    assert "Nitwit" in [text[s.start : s.end] for s in got[400].spans][-1]


def test_toxicity_scores_follow_the_share_of_all_labels(spark):
    """Texts that tell nothing score the share of toxic labels, also where the sample holds as many of both kinds."""
    docs = spark.range(220).selectExpr("id doc_id", "'the same words' text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 20) toxic")
    tagger = toxicity.train_tagger(docs, labels, most_documents=20)
    assert tagger.score(np.zeros(0)) == pytest.approx(20 / 220)


def test_marginals_equal_enumeration():
    tagger = toxicity.Tagger({b"x": 1.5, b"y": -0.5}, -0.7, np.array([[0.3, -1.0], [0.2, 0.9]]), (1.0, 0.0))
    words = [b"a", b"x", b"b", b"c", b"y", b"x", b"d"]
    weight, toxic = 0.0, np.zeros(len(words))
    for path in np.ndindex(*[2] * len(words)):
        score = sum(tagger.steps[a, b] for a, b in zip((0, *path), path)) + sum(
            state * tagger.weights.get(word, tagger.other) for state, word in zip(path, words)
        )
        weight, toxic = weight + np.exp(score), toxic + np.exp(score) * np.array(path)
    places, marginals = tagger.marginals(words)
    assert places == [1, 4, 5] and np.allclose(marginals, (toxic / weight)[places])


@pytest.mark.parametrize("ids", [[], [5], [65536], [1, 2], [1, 2, 65535], [1, 65536], [7] * 9], ids=str)
def test_ids_keep_their_values_in_records(ids):
    whole = np.array(ids, "<u4").tobytes()
    packed = token_records.pack_ids(whole)
    assert token_records.unpack_ids(packed) == whole and len(packed) % 4 == 0


def test_visible_text_of_pages():
    read = lambda html: language.visible_text(html).split()
    assert read(b"<html><nav>menu <b>x</b></nav>seen<!-- <p>no --><SCRIPT>a<b</script> too</html>") == [b"seen", b"too"]
    assert read(b"<nav>open <script>x</script> end") == [b"open", b"end"]
    assert len(read(b"<nav>x" * 100_000)) == 100_000


def test_language_evidence_settles_short_texts(spark):
    """Two invented languages with different letters."""
    docs = spark.createDataFrame(
        [(k, "kalo mako loka " * 9 if k % 2 else "wusi tuwi siwu " * 9, "aa" if k % 2 else "bb", "s") for k in range(60)], "doc_id long, text string, lang string, source string"
    )
    model = language.fit_text_model(docs)
    pages = [(k, f"https://h{k % 4}.site.{'aa' if k % 2 else 'bb'}/", f"<html lang='{'aa' if k % 2 else 'bb'}'><nav>x</nav>{'kalo mako' if k % 2 else 'wusi tuwi'}") for k in range(40)]
    pages += [(100, "https://h1.site.aa/", "<html lang=aa>"), (101, None, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.id: r for r in language.identify_languages(language.web_evidence(rows), model).collect()}
    assert all(got[k].language == ("aa" if k % 2 else "bb") for k in range(40))
    assert got[100].language == "aa" and got[100].probability > 0.9 and got[101].probability < 0.7
    assert language.identify_languages(language.document_evidence(docs.limit(0)), model).count() == 0


@pytest.mark.parametrize("job", [token_records.write_token_records, lambda t, _: packing.pack_sequences(t)])
def test_empty_tables(spark, tmp_path, job):
    assert job(tokenized(documents(spark).filter(F.lit(False)), default_tokenizer_file()), str(tmp_path)).count() == 0
