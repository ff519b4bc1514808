"""Corpus operators against plain Python over small tables with odd rows.

All texts here are made up for the tests.
"""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tenderlake.llm import jaccard_join
from tenderlake.llm.exact_dedup import drop_exact_duplicates, duplicate_verdicts
from tenderlake.llm.jaccard_join import drop_near_duplicates, similar_groups
from tenderlake.llm.passages import document_passages, drop_repeated_passages, remove_repeated_passages
from tenderlake.llm.quality_rules import RULES, beta_prior, drop_low_quality, quality_verdicts

SCHEMA = "doc_id long, text string, source string, keep_id string, n string, kept string"
WORDS = [f"word{k}" for k in range(400)]
LONG = " ".join(WORDS)
TEXTS = [
    None,
    "",
    " \n\t",
    "One two",
    "ONE TWO",
    "É one",
    "é one",
    LONG,
    LONG.upper(),
    LONG.replace("word7 ", "other "),
    LONG.replace("word7 ", "x ").replace("word90 ", "y "),
    " ".join(WORDS[:200] + ["apart"] * 40 + WORDS[200:]),
    "start é " + LONG[:1200] + " end",
    "a b c " * 300,
    "ééé" * 400,
    "%%% *** " * 60,
    LONG,
]


def table(spark, texts=TEXTS):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, f"s{k % 2}" if k % 5 else None, "a", "b", "c") for k, t in enumerate(texts)], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[lowered(text)].append(k)
    expected = {
        (k, max(ids), len(ids), k == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids
    }
    assert {tuple(r) for r in duplicate_verdicts(table(spark)).collect()} == expected


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    rows = table(spark, ["same text"])
    kept = drop_exact_duplicates(rows.union(rows)).collect()
    assert len(kept) == 1


def reference_groups(texts, width, percent):
    sets = []
    for text in texts:
        w = words(lowered(text))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups(spark, width, percent):
    chain = [" ".join(WORDS[k * 12 : k * 12 + 200]) for k in range(8)]  # neighbours link, the ends do not
    texts = TEXTS + chain
    assert {tuple(r) for r in similar_groups(table(spark, texts), width, percent).collect()} == reference_groups(texts, width, percent)


def test_variants_of_one_template(spark):
    """Variants differ from the template in zero to nine words; only some pairs are similar enough."""
    rng = random.Random(5)
    texts = []
    for k in range(90):
        words = WORDS[:150]
        for place in rng.sample(range(150), k % 10):
            words[place] = rng.choice(["left", "right"])
        texts.append(" ".join(words))
    assert {tuple(r) for r in similar_groups(table(spark, texts), 4, 85).collect()} == reference_groups(texts, 4, 85)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_copies_with_appended_text(spark, width, percent):
    """The longer copy holds the shorter one's rarest n-grams behind its own added ones."""
    texts = []
    for k, share in enumerate(range(5, 25)):
        copied = [f"text{k}word{i}" for i in range(150)]
        texts += [" ".join(copied), " ".join(copied + [f"added{k}word{i}" for i in range(150 * share // 100)])]
    expected = reference_groups(texts, width, percent)
    assert sum(k != group for k, _, group in expected) >= 10
    assert {tuple(r) for r in similar_groups(table(spark, texts), width, percent).collect()} == expected


def test_long_texts_that_only_share_a_passage_are_never_read_in_pairs(spark, monkeypatch):
    """Thirty long texts hold one passage and three of them are near copies: only these are worth reading."""
    shared = [f"shared{i}" for i in range(300)]
    texts = [" ".join(shared + [f"text{k}word{i}" for i in range(1200)]) for k in range(28)]
    texts += [texts[0].replace("word50 ", "x "), texts[0].replace("word90 ", "y ")]
    compared, verify = set(), jaccard_join.verified_links

    def verified_links(pairs, *settings):
        compared.update(map(tuple, pairs.collect()))
        return verify(pairs, *settings)

    monkeypatch.setattr(jaccard_join, "verified_links", verified_links)
    groups = {r.doc_id: r.component_id for r in similar_groups(table(spark, texts)).collect()}
    assert groups == {k: 0 if k > 27 else k for k in range(30)}
    assert compared <= {(0, 28), (0, 29), (28, 29)}


def test_a_large_group_is_not_listed_for_each_text_near_it(spark, monkeypatch):
    """Two hundred copies with one to three changed words form a group; most of the forty with five stay near it, but outside."""
    rng = random.Random(7)
    texts = []
    for k in range(240):
        words = WORDS[:150]
        for place in rng.sample(range(4, 146, 6), 5 if k >= 200 else 1 + k % 3):
            words[place] = rng.choice(["left", "right"])
        texts.append(" ".join(words))
    compared, differences = [], jaccard_join.bitmap_differences

    def bitmap_differences(pairs, *outlines):
        compared.append(pairs.count())
        return differences(pairs, *outlines)

    monkeypatch.setattr(jaccard_join, "bitmap_differences", bitmap_differences)
    assert {tuple(r) for r in similar_groups(table(spark, texts), 4, 85).collect()} == reference_groups(texts, 4, 85)
    assert max(compared) < 10 * len(texts)


def reference_passages(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for k, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((k, at))
    covered = [bytearray(len(t)) for t in data]
    for found in places.values():
        for k, at in found[1:] if keep_first else found if len(found) > 1 else ():
            covered[k][at : at + length] = b"\1" * length
    return {
        (k, len(t), sum(c), len(re.findall(b"\1+", bytes(c))), bytes(x for x, gone in zip(t, c) if not gone))
        for k, (t, c) in enumerate(zip(data, covered))
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages(spark, keep_first):
    got = remove_repeated_passages(table(spark), 400, keep_first).collect()
    assert {(*r[:4], bytes(r.kept)) for r in got} == reference_passages(TEXTS, 400, keep_first)


def test_the_remaining_text_comes_with_its_digest(spark, tmp_path):
    table(spark).write.parquet(f"{tmp_path}/documents.parquet")
    want = {(k, n_bytes, removed, kept.decode("utf-8", "replace")) for k, n_bytes, removed, _, kept in reference_passages(TEXTS, 400, False)}
    got = document_passages(spark, str(tmp_path)).select("doc_id", "n_bytes", "n_removed", "text").collect()
    assert {tuple(row) for row in got} == want


def test_passages_of_over_fifty_words_are_cut_however_short(spark):
    shared = [f"w{k}" for k in range(60)]
    texts = [f"a b {' '.join(shared)} c", f"d {' '.join(shared[:51])} e", f"f {' '.join(shared[5:55])} g", f"h i {'  '.join(shared[9:])} j", None]
    got = {r.doc_id: r.text for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert got == dict(enumerate([texts[0], "d  e", texts[2], "h i  j", None]))


def test_quality_measures(spark):
    got = {r.doc_id: r for r in quality_verdicts(table(spark)).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        repeated = {i + step for i, x in enumerate(windows) if windows.count(x) > 1 for step in range(3)}
        assert got[k].n_words == len(w)
        assert got[k].word_chars == sum(map(len, w))
        assert got[k].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[k].n_dup_lines == len(lines) - len(set(lines))
        assert got[k].n_repeat_words == len(repeated)
        assert got[k].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (got[k].kept and got[k].base_failed)


def test_every_rule_rejects_a_document_by_itself(spark):
    good = " ".join(WORDS[:60])
    lines = "\n".join([*WORDS[:200], *[f"{word}\n{word}" for word in WORDS[200:210]]])
    texts = [good, good + " " + "#" * 60, lines, "short"]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_verdicts(table(spark, texts)).collect()}
    assert got == {0: (False, True), 1: (False, False), 2: (False, False), 3: (True, False)}


def test_host_verdicts_reject_only_failing_hosts(spark):
    good = " ".join(WORDS[:60])
    rows = [(k, "short", "bad", "", "", "") for k in range(60)] + [(60, good, "bad", "", "", "")]
    rows += [(100 + k, good, f"good{k % 5}", "", "", "") for k in range(100)] + [(300, "short", "small", "", "", ""), (301, good, "small", "", "", "")]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {*range(100, 200), 301}


def test_beta_prior():
    assert beta_prior(0, 0, 0, 0, 0, 50) == (0.0, 50)
    assert beta_prior(10, 1.0, 100, 1000, 10, 50) == (0.1, 50)  # hosts differ by chance at most
    assert beta_prior(50, 50.0, 100, 1000, 10, 50)[1] == 1.0  # half of the hosts always fail


@pytest.mark.parametrize("stage", [drop_low_quality, drop_exact_duplicates, drop_near_duplicates, drop_repeated_passages])
def test_stages_keep_columns_and_take_empty_tables(spark, stage):
    rows = table(spark)
    assert stage(rows).columns == rows.columns
    assert stage(rows.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [drop_low_quality, drop_exact_duplicates, drop_near_duplicates, drop_repeated_passages])
def test_stages_tell_rows_apart_where_ids_repeat_or_are_missing(spark, stage):
    """Sixty words each, no two texts alike: every row is clean and must stay as it is."""
    ids = [1, 1, 1, None, None, 2]
    texts = [" ".join(f"t{k}w{i}" for i in range(60)) for k in range(len(ids))]
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    assert {(r.doc_id, r.text) for r in stage(rows).collect()} == set(zip(ids, texts))
    assert stage(rows).count() == len(ids)


def test_copies_under_one_id_are_removed(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "another text")], "doc_id long, text string")
    for stage in (drop_exact_duplicates, drop_near_duplicates):
        assert sorted(r.text for r in stage(rows).collect()) == ["another text", text]
    assert sorted(r.text for r in drop_repeated_passages(rows).collect()) == ["", "", "another text", text]


def test_rules_are_boolean_expressions(spark):
    row = "select 10L n_words, 100L word_chars, 0L n_symbols, 0L n_dup_lines, 0L n_repeat_words"
    assert [spark.sql(f"select {test} from ({row})").first()[0] for test in RULES.values()] == [True, False, False, False]
