"""Finds passages of benchmark items in documents, with DataFrame functions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import WHITE_SPACE, once
from orderlens.session import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints of windows with the least similarity differ in about 10 of 64 bits; more than 23
#: happen less than once in a hundred thousand.
MAX_DISTANCE = 23
#: Eight blocks of eight bits: of 23 differing bits, some block has at most two.
BLOCK_BITS = 8
BLOCK_FLIPS = MAX_DISTANCE // (64 // BLOCK_BITS)
#: A benchmark of up to so many shingles (16 bytes each, and ids) is sent to every executor; a
#: larger one is joined by shuffle.
MAX_BROADCAST_SHINGLES = 2_000_000
#: The same for windows of documents that share a shingle with the benchmark (about 50 bytes each).
MAX_BROADCAST_WINDOWS = 1_000_000


def word_list(text: Column) -> Column:
    """The words of a text in lower case, parted by ASCII white space; empty for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE), "")


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words, in order; empty for fewer words."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.when(
            F.size(w) >= SHINGLE_WORDS,
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])),
        ).otherwise(F.array().cast("array<bigint>"))

    return once(words, hashes)


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in more than half of the hashes."""
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def bits_of(h: Column) -> Column:
        def with_bit(bits: Column, at: Column) -> Column:
            ones = F.size(F.filter(h, lambda x: F.getbit(x, at) == 1))
            bit = F.call_function("shiftleft", one, at)
            return bits.bitwiseOR(F.when(2 * ones > F.size(h), bit).otherwise(none))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, with_bit)

    return once(hashes, bits_of)


def _blocks(fingerprint: Column, flips: int) -> Column:
    """Rows (block, value) for the blocks of a fingerprint with up to ``flips`` bits changed."""
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(flips + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    ]
    values = [
        F.struct(
            F.lit(block).alias("block"),
            F.shiftrightunsigned(fingerprint, block * BLOCK_BITS)
            .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
            .alias("value"),
        )
        for block in range(64 // BLOCK_BITS)
    ]
    changed = F.transform(
        F.array(*values),
        lambda v: F.transform(
            F.array(*[F.lit(m).cast("bigint") for m in masks]),
            lambda mask: F.struct(
                v["block"].alias("block"), v["value"].bitwiseXOR(mask).alias("value")
            ),
        ),
    )
    return F.inline(F.flatten(changed))


def shared_weight(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of hashes, each weighing as often as it occurs."""

    def times(hashes: Column, value: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == value))

    def total(pick) -> Column:
        return F.aggregate(
            F.array_union(a, b), F.lit(0), lambda s, v: s + pick(times(a, v), times(b, v))
        )

    return total(F.least) / total(F.greatest)


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, n_words, hashes): windows of ``docs`` as long as an item.

    Similar windows share a shingle with their item, so a window is laid wherever a document has
    a shingle of the benchmark, such that both shingles are in the same place. Nothing similar is
    missed. The places are stored first; while they are few, they are sent to the documents
    instead of the documents to them.
    """
    anchors = saved(
        items.select("n_words", F.posexplode("hashes").alias("at", "hash")).distinct()
    )
    if anchors.count() <= MAX_BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    text_hash = F.xxhash64("text").alias("text_hash")
    hits = saved(
        docs.select("doc_id", text_hash, shingle_hashes(word_list(F.col("text"))).alias("hashes"))
        .select("doc_id", "text_hash", F.posexplode("hashes").alias("place", "hash"))
        .join(anchors, "hash")
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_hash").alias("hit_hash"),
            F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "n_words")
            .alias("window"),
        )
        .groupBy("hit_id", "hit_hash")
        .agg(F.collect_set("window").alias("windows"))
    )
    if (hits.agg(F.sum(F.size("windows"))).first()[0] or 0) <= MAX_BROADCAST_WINDOWS:
        hits = F.broadcast(hits)

    def cut(hashes: Column) -> Column:
        return F.transform(
            "windows",
            lambda w: F.struct(
                w["start"].alias("start"),
                w["n_words"].alias("n_words"),
                F.slice(hashes, w["start"] + 1, w["n_words"] - SHINGLE_WORDS + 1).alias("hashes"),
            ),
        )

    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    windows = F.inline(once(shingle_hashes(word_list(F.col("text"))), cut))
    return (
        docs.select("doc_id", "text", text_hash)
        .join(hits, same)
        .select("doc_id", "text_hash", windows)
        .distinct()
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, start_word, n_words, similarity): items found in documents.

    An item (item_id, text) is found if some window of a document (doc_id, text, ...) with as
    many words has a weighted Jaccard similarity of at least 0.8 on five-word shingles; the best
    window is returned, the first of equals. Candidates are windows whose SimHash lies within 23
    bits of the item's: both are indexed by blocks of eight bits, with up to two changed bits on
    the item's side, so that none within the radius is missed.

    Items and documents of fewer than five words, null texts included, match nothing. Repeated
    documents are reported once per id and text.
    """
    items = saved(
        benchmark.select("item_id", word_list(F.col("text")).alias("words"))
        .select("item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words")).alias("hashes"))
        .where("n_words >= 5")
        .select("*", simhash(F.col("hashes")).alias("fingerprint"))
    )
    windows = _windows(docs, items).select("*", simhash(F.col("hashes")).alias("fingerprint"))
    blocks = windows.select("*", _blocks(F.col("fingerprint"), 0))
    index = items.select(
        "item_id",
        F.col("n_words").alias("item_words"),
        F.col("fingerprint").alias("item_fingerprint"),
        F.col("hashes").alias("item_hashes"),
        _blocks(F.col("fingerprint"), BLOCK_FLIPS),
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    similarity = shared_weight(F.col("hashes"), F.col("item_hashes"))
    return (
        blocks.join(index, ["block", "value"])
        .where((F.col("n_words") == F.col("item_words")) & (distance <= MAX_DISTANCE))
        .dropDuplicates(["doc_id", "text_hash", "item_id", "start"])
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            F.struct(similarity.alias("similarity"), (-F.col("start")).alias("before"), "n_words")
            .alias("found"),
        )
        .where(F.col("found.similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max("found").alias("found"))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            (-F.col("found.before")).alias("start_word"),
            F.col("found.n_words").alias("n_words"),
            F.col("found.similarity").alias("similarity"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found, with all their columns."""
    found = find_benchmark_passages(docs, benchmark).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
    )
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (
        F.xxhash64("row.text") == F.col("found_hash")
    )
    return rows.join(found.distinct(), same, "left_anti").select("row.*")
