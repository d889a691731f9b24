"""Removal of passages of whole lines that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import saved

#: Lines that have so many words together are a passage; a line of so many is its own chunk.
PASSAGE_WORDS = 50
#: Shorter chunks ("Of.", "To.") repeat by chance and stay.
MIN_CHUNK_WORDS = 12
#: Of the hashes by which passages that may be equal find each other.
HASH_BITS = 63

#: Bits that tell which texts cannot hold a repeated passage: 8 MB, whatever the corpus.
SIEVE_BITS = 1 << 26

_MASK = (1 << 64) - 1


def line_chunks(text: str) -> list[list[str]]:
    """The lines of ``text`` in chunks whose boundaries depend on nearby lines only.

    A chunk ends where the rolling hash of two lines is less than the one before and the one
    after, so it has three lines on average and two at least. A passage shared by two texts is
    therefore cut at the same places in both, wherever it starts: only the lines before its first
    and after its last boundary can differ. Long lines are chunks of their own, so that a shared
    paragraph is found between any neighbours.
    """
    chunks: list[list[str]] = []
    run: list[str] = []
    for line in text.split("\n"):
        if len(line.split()) < PASSAGE_WORDS:
            run.append(line)
            continue
        chunks += [*_cut(run), [line]]
        run = []
    return chunks + _cut(run)


def _cut(lines: list[str]) -> list[list[str]]:
    hashes = [xxhash.xxh64_intdigest(line.encode()) for line in lines]
    rolling = [(a * 0x9E3779B97F4A7C15 + b) & _MASK for a, b in zip([0, *hashes], hashes)]
    ends = [
        i + 2
        for i, (before, at, after) in enumerate(zip(rolling, rolling[1:], rolling[2:]))
        if at < before and at < after
    ]
    bounds = [0, *ends, len(lines)] if lines else [0]
    return [lines[a:b] for a, b in zip(bounds, bounds[1:])]


def _removable(chunk: list[str]) -> bool:
    words = sum(len(line.split()) for line in chunk)
    return words >= (MIN_CHUNK_WORDS if len(chunk) > 1 else PASSAGE_WORDS)


def passages(text: str) -> set[tuple[int, int]]:
    """(first line, line after the last) of all runs of lines that are looked up in other texts.

    From every line on, and up to every line, the shortest run that reaches ``PASSAGE_WORDS``.
    Every line of a shared passage of that length lies in such a run within the passage, whatever
    surrounds it. Chunks find shorter passages where their boundaries allow.
    """
    spans, at = set(), 0
    for chunk in line_chunks(text):
        if _removable(chunk):
            spans.add((at, at + len(chunk)))
        at += len(chunk)
    words = [0, *accumulate(len(line.split()) for line in text.split("\n"))]
    end = 0
    for start in range(at):
        while end < at and words[end] - words[start] < PASSAGE_WORDS:
            end += 1
        if words[end] - words[start] >= PASSAGE_WORDS:
            spans.add((start, end))
    start = 0
    for end in range(1, at + 1):
        while words[end] - words[start + 1] >= PASSAGE_WORDS:
            start += 1
        if words[end] - words[start] >= PASSAGE_WORDS:
            spans.add((start, end))
    return spans


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )


def _passage_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end, hash) for all ``passages`` of every text.

    Equal passages have equal hashes; whether those with equal hashes are equal is for their bytes
    to tell.
    """
    mask = (1 << HASH_BITS) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                lines = [line.encode() for line in (text or "").split("\n")]
                for start, end in passages(text or ""):
                    value = xxhash.xxh64_intdigest(b"\n".join(lines[start:end])) & mask
                    rows.append((doc_id, key, start, end, value))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)],
                ["doc_id", "text_key", "start", "end", "hash"],
            )

    return _texts(docs).mapInArrow(
        run, "doc_id bigint, text_key bigint, start int, end int, hash bigint"
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def _cut_out(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    found = []
    for text, start, end in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        lines = text.split("\n")
        found.append(["\n".join(lines[a:b]) for a, b in zip(start, end)])
    return pa.array(found, pa.list_(pa.string()))


def texts_of(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose text_key is a span_key of ``spans``, and a few others.

    Keys are looked up in a bitmap of fixed size, so that most texts without such a span need not
    be moved to find that out. Different keys can share a bit; none of ``spans`` is missed.
    """

    def slot(key: str) -> Column:
        return F.pmod(F.col(key), F.lit(SIEVE_BITS))

    sieve = spans.groupBy(F.bitmap_bucket_number(slot("span_key")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("span_key"))).alias("bitmap")
    )
    place = F.bitmap_bit_position(slot("text_key"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (
        texts.join(F.broadcast(sieve), F.bitmap_bucket_number(slot("text_key")) == F.col("bucket"))
        .where(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1)
        .select(*texts.columns)
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end) of every passage whose bytes occur earlier in the corpus.

    Earlier means a smaller doc_id, then a smaller place; rows without an id come last. A passage
    that overlaps its own first occurrence stays. Hashes find the passages that may be repeated;
    these are cut out of their texts and compared byte by byte. Should different ones ever share a
    hash, they stay. Passages are aggregated before the shuffle: one in every third document costs
    one row per task. The result is stored before the join, so that Spark can split it there.
    """
    rows = _passage_rows(docs)
    hashes = saved(
        rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    )
    spans = saved(
        rows.join(hashes, "hash")
        .groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"))
        .agg(F.collect_set(F.struct("start", "end", "hash")).alias("span"))
    )
    last = F.lit((1 << 63) - 1)
    text = F.struct(F.coalesce("doc_id", last).alias("doc_id"), F.col("text_key"))
    same_text = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key"))
    cut_out = _cut_out("text", "span.start", "span.end").alias("passage")
    found = (
        texts_of(_texts(docs), spans)
        .join(spans, same_text)
        .select("doc_id", "text_key", F.arrays_zip("span", cut_out).alias("found"))
        .select("doc_id", "text_key", F.inline("found"))
    )
    repeated = saved(
        found.groupBy("span.hash")
        .agg(
            F.min(F.struct(text.alias("text"), F.col("span.start"))).alias("first"),
            F.min("passage").alias("low"),
            F.max("passage").alias("high"),
        )
        .where("low = high")
        .select("hash", "first")
    )
    apart = F.col("start") >= F.col("first.start") + F.col("end") - F.col("start")
    return (
        spans.select(F.col("span_id").alias("doc_id"), F.col("span_key").alias("text_key"), F.inline("span"))
        .join(repeated, "hash")
        .where((text != F.col("first.text")) | apart)
        .select("doc_id", "text_key", "start", "end")
    )


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("chunks_removed", T.IntegerType()))
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, start, end in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        if text is None or not start:
            kept.append(text)
            removed.append(0)
            continue
        gone = {line for span in zip(start, end) for line in range(*span)}
        kept.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
        bounds = [0, *accumulate(map(len, line_chunks(text)))]
        removed.append(sum(not gone.isdisjoint(range(*x)) for x in zip(bounds, bounds[1:])))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "chunks_removed"]
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut from ``text``, and the number of
    chunks that lost lines in a last column ``chunks_removed``, which replaces one of that name.

    The first occurrence of a passage stays. Other columns are passed on as they are. Null and
    empty texts stay, as do texts of which nothing is left (then empty). Rows that share an id
    and a text are one occurrence.
    """
    cuts = (
        repeated_passages(docs)
        .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"))
        .agg(F.collect_set(F.struct("start", "end")).alias("cut"))
    )
    text = F.col("text").cast("string")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint").alias("row_id"),
        F.xxhash64(text).alias("row_key"),
    ).join(
        cuts,
        F.col("row_id").eqNullSafe(F.col("cut_id")) & (F.col("row_key") == F.col("cut_key")),
        "left",
    )
    shortened = rows.select("row", _without(F.col("row.text").cast("string"), "cut.start", "cut.end").alias("kept"))
    return shortened.select(
        *[
            F.col("kept.text") if name == "text" else F.col("row").getField(name).alias(name)
            for name in docs.columns
            if name != "chunks_removed"
        ],
        "kept.chunks_removed",
    )
