"""Near-duplicate texts by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.session import saved

#: Seed of the 64-bit xxHash of a shingle.
HASH_SEED = 42
#: Shingles hashed at once, which bounds the memory for a very long text.
SHINGLES_AT_ONCE = 50_000
#: The fingerprint has 16 segments of 4 bits. Their bit counts (0 to 4) fill 4 bits each, so the
#: point of a fingerprint in the grid is again one 64-bit number.
SEGMENTS, SEGMENT_BITS = 16, 4
#: Points of the grid within one step of both ends join pairs that are at most two steps apart.
MAX_DISTANCE = 2

_LANES = np.arange(8, dtype=np.int64) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space; shingles count as often as
    they occur. A text of fewer words is one shingle, one without words has fingerprint 0. A bit
    is set if it is set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        end = min(start + SHINGLES_AT_ONCE, last)
        part = [words[start + i : end + i] for i in range(shingle_words)]
        shingles = zip(*part) if last > 1 or len(words) >= shingle_words else [words]
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = np.fromiter((digest(join(s), HASH_SEED) for s in shingles), "<u8")
        by_byte = hashes.view(np.uint8).reshape(-1, 8) + _LANES
        counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256)
        ones += counts @ _BITS_OF_BYTE
    set_bits = (2 * ones > last).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, axis=1).tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row of ``docs``; the 64 bits are kept as a signed
    bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), text, F.xxhash64(text)).mapInArrow(
        run, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def bit_count_point(bits: Column) -> Column:
    """The bit counts of the 16 segments of a fingerprint, packed 4 bits each.

    Pairs of bits are added by a half adder, pairs of pairs as numbers; no sum leaves its field.
    """
    odd, pairs = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    a, b = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    twos = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))
    return twos.bitwiseAND(pairs) + F.shiftrightunsigned(twos, 2).bitwiseAND(pairs)


def near_links(prints: DataFrame) -> DataFrame:
    """(a, b): all pairs of different fingerprints at most two bits apart, each pair once.

    ``prints`` has one row (fingerprint) per fingerprint. The Manhattan distance between bit
    counts per segment is never more than the number of differing bits. Two points at most two
    steps apart share a point within one step of both, so every fingerprint is entered at its own
    grid point and the neighbouring ones, points are joined, and the differing bits are counted.
    ``step`` (0: own point; i or -i: one up or down in segment i) lets each pair meet only once.
    """
    point = F.col("point")
    entered = [F.struct(point.alias("cell"), F.lit(0).alias("step"))]
    for i in range(SEGMENTS):
        one = 1 << (SEGMENT_BITS * i)
        count = F.shiftrightunsigned(point, SEGMENT_BITS * i).bitwiseAND(F.lit(15))
        up = F.when(count < SEGMENT_BITS, point + F.lit(one))
        down = F.when(count > 0, point - F.lit(one))
        entered += [
            F.struct(up.alias("cell"), F.lit(i + 1).alias("step")),
            F.struct(down.alias("cell"), F.lit(-i - 1).alias("step")),
        ]
    grid = (
        prints.select("fingerprint", bit_count_point(F.col("fingerprint")).alias("point"))
        .select("fingerprint", F.inline(F.array(*entered)))
        .where("cell is not null")
    )
    a, b = grid.alias("a"), grid.alias("b")
    met_once = F.expr(
        "(a.step = 0 and b.step <= 0) or (b.step = 0 and a.step < 0)"
        " or (a.step < 0 and b.step < 0 and a.step != b.step)"
        " or (a.step > 0 and b.step < 0 and a.step <= -b.step)"
        " or (b.step > 0 and a.step < 0 and b.step <= -a.step)"
    )
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_DISTANCE
    return a.join(
        b,
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & near
        & met_once,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, group, component_id) for every row of ``docs`` (doc_id,
    text, ...).

    Documents link when their fingerprints differ in at most two bits. ``group`` is the smallest
    fingerprint reachable by links, ``component_id`` the smallest doc_id, the document's own
    included (null if no row of the group has an id). Null and empty texts have fingerprint 0 and
    link like any other. Repeated rows stay; different texts under one id are told apart.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    parts = connected_components(near_links(distinct.select("fingerprint")))
    grouped = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "id"
    )
    owners = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return prints.join(grouped.join(owners, "group").drop("id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of every group of near duplicates in ``docs``, with all its columns.

    The row with the smallest doc_id stays (rows without an id come last; of different texts under
    that id, the one with the smallest hash; of equal rows, any).
    """
    key, last = ["key_id", "key_hash"], F.lit((1 << 63) - 1)
    chosen = (
        near_duplicates(docs, shingle_words)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group", F.coalesce("doc_id", last).alias("key_id"))
        .agg(F.min("text_hash").alias("key_hash"))
        .select(*key)
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), last).alias("key_id"),
        F.xxhash64(F.col("text").cast("string")).alias("key_hash"),
    )
    return rows.join(chosen, key).dropDuplicates(key).select("row.*")
