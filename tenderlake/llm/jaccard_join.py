"""Similarity join on word n-grams: prefix filtering over rare n-grams, exact verification.

Two documents whose n-gram sets have a Jaccard similarity of at least t share an n-gram among the first
n - ceil(t n) + 1 of each set, in any order common to all documents. With rare n-grams first,
few other documents share them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.components import connected_components
from tenderlake.llm.frames import ROW, stage, utf8_values, with_group_totals, with_row_ids, without_rows
from tenderlake.sources.tables import read_table

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLOTS = 1 << 19
BIT_WORDS = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words; starts anew at a million words, which bounds its memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes; a shorter text is one n-gram."""
    words = text.translate(UPPER_TO_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for step in range(min(width, len(words))):
        mixed = (mixed ^ codes[step : step + count]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _count_slots(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = np.zeros(SLOTS, np.int64), WordHashes()
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                grams = np.concatenate([shingles(text, width, hashes) for text in utf8_values(part.column(0))])
                counts += np.bincount((grams >> np.uint64(45)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_pydict({"counts": [zlib.compress(counts.tobytes(), 1)]})

    return run


def gram_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold n-grams of each hash slot, over the whole table.

    The slots are fixed in number (4 MB), whatever the table, and tasks' counts are summed in a tree.
    N-grams that share a slot with frequent ones only lose their place in the order, no match.
    """
    packed = texts.mapInArrow(_count_slots(width), "counts binary").rdd.map(lambda row: row.counts)
    add = lambda total, counts: total + np.frombuffer(zlib.decompress(counts), np.int64)
    return packed.treeAggregate(np.zeros(SLOTS, np.int64), add, np.add, 3)


BITS = [f"bits{i}" for i in range(BIT_WORDS)]
PROFILE = "doc_id long, n_shingles long, fingerprint binary, bitmap binary, prefix array<long>, " + ", ".join(f"{name} long" for name in BITS)


def parity_bitmap(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's n-grams hash to each bit, in longs; at least four bits for each n-gram.

    The bitmaps of two sets differ in no more bits than the sets in n-grams.
    """
    size = max(64 * BIT_WORDS, 1 << (4 * len(grams)).bit_length())
    odd = np.bincount(((grams >> np.uint64(8)) % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """The bitmap in ``words`` longs that a longer one, or the symmetric difference of several in a row, amounts to."""
    return np.bitwise_xor.reduce(bitmaps.reshape(-1, words), axis=0)


def _profile(width: int, percent: int, frequencies: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, bitmaps, prefixes, bits = [], [], [], [], []
            for text in utf8_values(batch.column(1)):
                grams = shingles(text, width, hashes)
                n = len(grams)
                sizes.append(n)
                prints.append(blake2b(grams.tobytes(), digest_size=16).digest() if n else None)
                first = n + 1 - -(-percent * n // 100) if n else 0
                order = np.lexsort((grams, frequencies[(grams >> np.uint64(45)).astype(np.int64)]))[:first]
                prefixes.append(grams[order].view(np.int64))
                bitmap = parity_bitmap(grams)
                bitmaps.append(bitmap.tobytes())
                bits.append(folded(bitmap, BIT_WORDS))
            words = np.array(bits, np.int64).reshape(-1, BIT_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bitmaps, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())), *map(pa.array, words.T.copy())],
                names=[column.split()[0] for column in PROFILE.split(", ")],
            )

    return run


def _count_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = (np.frombuffer(a + b, np.uint64) for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        apart = [int(np.bitwise_count(folded(both, size // 8)).sum()) for both, size in zip(words, batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(apart, pa.int64())], names=[*batch.schema.names[2:], "apart"])


def bitmap_differences(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """In how many bits (``apart``) the bitmaps of each pair (``a``, ``b``) differ, with the sizes and radii of both.

    ``left`` and ``right`` are outlines of documents or groups: ``id``, ``bitmap``, ``size`` (the bytes to fold it to),
    ``radius`` (how many bits a member may differ in from it) and ``n`` (the largest set).
    """
    for side, outlines in (("a", left), ("b", right)):
        pairs = pairs.join(outlines.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("bitmap", "size", "radius", "n")]), side)
    return pairs.select("bitmap_a", "bitmap_b", F.least("size_a", "size_b").alias("size"), "a", "b", "n_a", "n_b", "radius_a", "radius_b").mapInArrow(
        _count_differences, "size long, a long, b long, n_a long, n_b long, radius_a long, radius_b long, apart long"
    )


def within_reach(pairs: DataFrame, left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of documents or groups whose bitmaps leave room for a similar pair (outlines as above)."""
    room = f"(apart - radius_a - radius_b) * {100 + percent} <= {100 - percent} * (n_a + n_b)"
    return bitmap_differences(pairs, left, right).filter(room).select("a", "b")


def group_outlines(groups: DataFrame, outlines: DataFrame) -> DataFrame:
    """``outlines`` (of documents) where the smallest id of each group stands for all its members (``node``, ``component``)."""
    # Written first: Spark knows that the centres are few and need not gather a large group in one task.
    centres = stage(outlines.join(groups.filter("node = component").select(F.col("node").alias("id")), "id"), "group-centres")
    reach = bitmap_differences(groups.select(F.col("node").alias("a"), F.col("component").alias("b")), outlines, centres).groupBy(F.col("b").alias("id")).agg(
        F.min("size").alias("least_size"), F.max("apart").alias("reach"), F.max("n_a").alias("largest")
    )
    return outlines.join(stage(reach, "group-reach"), "id", "left").select(
        "id", "bitmap", F.coalesce("least_size", "size").alias("size"), F.coalesce("reach", "radius").alias("radius"), F.coalesce("largest", "n").alias("n")
    )


def _verify(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, grams = WordHashes(), None, None
        for batch in batches:
            linked = []
            for text_a, text_b in zip(utf8_values(batch.column(2)), utf8_values(batch.column(3))):
                if text_a != last:
                    last, grams = text_a, shingles(text_a, width, hashes)
                other = shingles(text_b, width, hashes)
                both = len(np.intersect1d(grams, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(grams) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return run


def verified_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``), each once, and whether their whole texts are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return stage(
        pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_verify(width, percent), "a long, b long, linked boolean"),
        "verified-links",
    )


def most_shared(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """How many n-grams two sets can share at most, seen from one n-gram that both prefixes hold.

    Each side names its columns ``before`` and ``rest``. Whatever one set shares in front of that n-gram stands in
    front of it in the other prefix too, so only the ``before`` n-grams that several prefixes hold count there.
    Of the ``rest``, from that n-gram to the end of the set, all may be shared, also behind the other prefix.
    """
    return F.least(a[0], b[0]) + F.least(a[1], b[1])


def possible_pairs(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Filter candidate ``pairs`` (``a, b``, their sizes and the ``shared`` n-grams they have at most) by length, place and bitmap."""
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    pairs = stage(
        pairs.filter((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (F.col("shared") >= needed)).select("a", "b"), "possible-pairs"
    )
    return within_reach(pairs, outlines, outlines, percent)


def few_differences(a: tuple[str, str, str], b: tuple[str, str, str], percent: int) -> Column:
    """Whether the bitmaps of two groups leave room for a similar pair.

    A group is named by the prefixes of its columns of bits that all members have and that any has, and
    by the column with its largest set size. For a document, the first two are the same.
    """
    (all_a, any_a, n_a), (all_b, any_b, n_b) = a, b
    least = " + ".join(f"bit_count(({all_a}{i} & ~{any_b}{i}) | ({all_b}{i} & ~{any_a}{i}))" for i in range(BIT_WORDS))
    return F.expr(f"({least}) * {100 + percent} <= {100 - percent} * ({n_a} + {n_b})")


def ascending(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the smaller id as ``a``."""
    swapped = {"a": "b", "n_a": "n_b"}
    swapped |= {y: x for x, y in swapped.items()}
    others = [name for name in pairs.columns if name not in swapped]
    return pairs.select(*[F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)).alias(x) for x, y in swapped.items()], *others)


def members_of(near: DataFrame, groups: DataFrame, profiles: DataFrame) -> DataFrame:
    """The members of all groups in ``near`` (``party``, ``node``) with their set sizes and small bitmaps; a document without a group is its own."""
    parties = near.select(F.explode(F.array("a", "b")).alias("party")).distinct()
    members = parties.join(groups.select(F.col("component").alias("party"), "node"), "party", "left").withColumn("node", F.coalesce("node", "party"))
    return stage(members.join(profiles.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), *BITS), "node"), "near-members")


def smaller_first(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` of groups that both have ``members``, with the one that has fewer as ``a``."""
    sizes = stage(members.groupBy("party").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("party").alias(side), F.col("size").alias(f"size_{side}")), side)
    ordered = F.col("size_a") <= F.col("size_b")
    return pairs.select(F.when(ordered, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(ordered, F.col("b")).otherwise(F.col("a")).alias("b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, star_rounds: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document.

    Documents link when their sets of ``width``-word n-grams have a Jaccard similarity of at least
    ``percent`` hundredths. Words are runs without ASCII white space, A-Z lower-cased. Null
    and empty texts have no n-grams and link with nothing. Ids should be unique and not null.

    Documents with equal sets are joined by fingerprint and go on as one. In ``star_rounds`` rounds, each
    rare prefix n-gram proposes links to one of its documents only, which joins large groups of near copies
    without listing their pairs; then all pairs that are still in different groups are tried.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequencies = gram_frequencies(texts.select("text"), width)
    profiles = stage(texts.mapInArrow(_profile(width, percent, frequencies), PROFILE), "shingle-profiles")
    same = stage(
        with_group_totals(profiles.filter("n_shingles > 0").select("doc_id", "fingerprint"), "fingerprint", "doc_id", {"first": ("min", "doc_id")})
        .select("doc_id", "first"), "equal-sets"
    )
    only = profiles.join(same.filter("doc_id = first").select("doc_id"), "doc_id")
    outlines = only.select(
        F.col("doc_id").alias("id"), "bitmap", F.octet_length("bitmap").cast("long").alias("size"), F.lit(0).cast("long").alias("radius"), F.col("n_shingles").alias("n")
    )
    places = only.select("doc_id", "n_shingles", *BITS, F.posexplode("prefix").alias("place", "gram"))
    held_twice = places.groupBy("gram").count().filter("count > 1").select("gram")
    # Places count from 0.
    before = F.row_number().over(Window.partitionBy("doc_id").orderBy("place")) - 1
    held = stage(
        places.join(held_twice, "gram").withColumn("before", before).withColumn("rest", F.col("n_shingles") - F.col("place")).withColumn("party", F.col("doc_id")),
        "shared-grams",
    )
    tried = None
    for seed in range(star_rounds):
        # Another document of each n-gram is the centre each time; the first time, it is the smallest id.
        order = F.xxhash64("gram", "doc_id", F.lit(seed)) if seed else F.col("doc_id")
        # Written first, so that Spark can split the rows of a very common n-gram when it joins them.
        centres = stage(
            held.groupBy("gram").agg(
                F.min(F.struct(order.alias("order"), "doc_id", "n_shingles", "before", "rest", "party")).alias("centre"), (F.min("party") < F.max("party")).alias("mixed")
            ).filter("mixed").drop("mixed"),
            "centres",
        )
        stars = held.join(centres, "gram").filter("party <> centre.party").select(
            F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("centre.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b"),
            most_shared(("centre.before", "centre.rest"), ("before", "rest")).alias("shared"),
        )
        # A star shows only some of a pair's shared n-grams; the bound holds at each of them.
        candidates = possible_pairs(ascending(stars).groupBy("a", "b", "n_a", "n_b").agg(F.min("shared").alias("shared")), outlines, percent)
        if tried is not None:
            candidates = candidates.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        found = verified_links(candidates, texts, width, percent)
        tried = found if tried is None else tried.union(found)
        groups = connected_components(tried.filter("linked"))
        held = stage(
            held.drop("party").join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("party", F.coalesce("component", "doc_id")).drop("node", "component"),
            "grams-by-group",
        )
    # Pairs across groups: groups that share an n-gram meet first, each two of them once, so a large group never meets itself.
    # Small bitmaps are compared within the join, which drops most groups that are only somewhat alike.
    parties = stage(held.groupBy("gram", "party").agg(
        F.min("n_shingles").alias("n"), F.max("n_shingles").alias("largest"), F.max("before").alias("before"), F.max("rest").alias("rest"),
        *[F.bit_and(name).alias(f"all_{name}") for name in BITS], *[F.bit_or(name).alias(f"any_{name}") for name in BITS],
    ), "grams-of-groups")
    others = parties.select("gram", *[F.col(name).alias(f"other_{name}") for name in parties.columns if name != "gram"])
    group, other = ("all_bits", "any_bits", "largest"), ("other_all_bits", "other_any_bits", "other_largest")
    needed = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    meetings = stage(parties.join(others, "gram").filter(
        (F.col("party") < F.col("other_party")) & (most_shared(("before", "rest"), ("other_before", "other_rest")) >= needed) & few_differences(group, other, percent)
    ).select(F.col("party").alias("a"), F.col("other_party").alias("b")).distinct(), "meetings")
    # The whole bitmaps then decide which groups, which members of one and which members of both can be similar.
    groups = stage(groups, "groups")
    wholes = group_outlines(groups, outlines)
    near = stage(within_reach(meetings, wholes, wholes, percent), "near-groups")
    # Of two groups the smaller is listed first, so a large one is never listed for each document near it without a look at both bitmaps.
    members = members_of(near, groups, only)
    near = smaller_first(near, members).join(members.select(F.col("party").alias("a"), "node"), "a").select(F.col("node").alias("a"), "b")
    near = stage(within_reach(near, outlines, wholes, percent), "near-groups")
    others = members.select([F.col(name).alias("b" if name == "party" else f"other_{name}") for name in members.columns])
    alike = few_differences(("bits", "bits", "n"), ("other_bits", "other_bits", "other_n"), percent)
    pairs = near.join(members.drop("party").withColumnRenamed("node", "a"), "a").join(others, (near["b"] == others["b"]) & alike)
    pairs = within_reach(pairs.select("a", F.col("other_node").alias("b")), outlines, outlines, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stage(pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti"), "possible-pairs")
    found = verified_links(rest, texts, width, percent).filter("linked").select("a", "b")
    links = found.union(groups.select("component", "node")).union(same.filter("doc_id <> first").select("first", "doc_id"))
    final = connected_components(links)
    return profiles.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates (the smallest id), columns unchanged."""
    rows = with_row_ids(docs)
    return without_rows(rows, similar_groups(rows.withColumn("doc_id", F.col(ROW))).filter("doc_id <> component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the stored ``documents`` linked by a similarity of 0.85 on four-word n-grams."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
