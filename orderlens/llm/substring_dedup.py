"""Removal of long word sequences that occur more than once, wherever they start."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import hashed_sample

#: Consecutive words that must repeat, and words hashed together to find their minimiser.
WINDOW_WORDS, MINIMISER_WORDS = 35, 2
#: Texts from which the frequent words and sequences are taken (a bound up to chance). They only
#: make the packed strings short and the buckets even; every word of every text is counted.
SAMPLE_TEXTS = 10_000
#: A sequence in so many texts of the sample is frequent.
FREQUENT_TEXTS = 20
#: Words hashed together to tell whether a window can repeat. Most sequences of so many words
#: that occur twice lie in a longer one that does.
SIEVE_WORDS = 12
#: Bits that tell which windows cannot repeat: 16 MB, whatever the corpus.
SIEVE_BITS = 1 << 27
#: Frequent words travel as two bytes; this number stands for a word that is spelled out.
SPELLED = (1 << 16) - 1
#: Characters of text that are packed at once, and that one bucket counts.
CHARS_AT_ONCE, CHARS_PER_BUCKET = 6_000_000, 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Packing(NamedTuple):
    """Words that travel as numbers, and hashes of sequences that many texts share."""

    words: list[bytes]
    frequent: np.ndarray


class _Numbers(dict):
    """Numbers words: packed ones as given, others from ``SPELLED + 1`` in order of first use."""

    def __init__(self, packed: dict[bytes, int]):
        super().__init__(packed)
        self.others: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = SPELLED + 1 + len(self.others)
        self.others.append(word)
        return number


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _sequences(hashes: np.ndarray, words: int = MINIMISER_WORDS) -> np.ndarray:
    """A hash of the ``words`` words from each place on."""
    out = hashes[: len(hashes) - words + 1].copy()
    for i in range(1, words):
        out = out * _STEP + hashes[i : i + len(out)]
    return _mixed(out)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the ``size`` values from each place on."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def fit_packing(docs: DataFrame) -> Packing:
    """The most frequent words and the frequent sequences in a sample of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = hashed_sample(texts, F.struct("doc_id", "text"), SAMPLE_TEXTS, docs.count())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            sequences = [np.zeros(0, np.uint64)]
            for text in batch.column("text"):
                own = (text.as_py() or "").encode().split()
                words.update(own)
                if len(own) >= MINIMISER_WORDS:
                    sequences.append(np.unique(_sequences(_hashes(own))))
            found, n = np.unique(np.concatenate(sequences), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*words, *[None] * len(found)], pa.binary()),
                    pa.array([*[0] * len(words), *found.view(np.int64).tolist()], pa.int64()),
                    pa.array([*words.values(), *n.tolist()], pa.int64()),
                ],
                ["word", "sequence", "n"],
            )

    counts = (
        sample.mapInArrow(count, "word binary, sequence bigint, n bigint")
        .groupBy("word", "sequence")
        .agg(F.sum("n").alias("n"))
    )
    words = counts.where("word is not null").orderBy(F.desc("n"), "word").limit(SPELLED).toArrow()
    frequent = counts.where(F.col("word").isNull() & (F.col("n") >= FREQUENT_TEXTS)).toArrow()
    return Packing(words["word"].to_pylist(), frequent["sequence"].to_numpy().view(np.uint64))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` (text, ...) in tables of about ``CHARS_AT_ONCE`` characters."""
    for batch in batches:
        sizes = np.array([len(t.as_py() or "") for t in batch.column("text")])
        part = np.cumsum(sizes) // CHARS_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                yield pa.table(batch[a:b])


def _split(texts: pa.Table) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, the end and the text of every word, and where windows start."""
    words = [(text.as_py() or "").encode().split() for text in texts["text"]]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(words)), lengths)
    return words, ends, text, np.flatnonzero(np.arange(len(text)) + WINDOW_WORDS <= ends[text])


def _window_marks(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mark of each window at ``starts``, and the marks at all places that gave one.

    A window's mark is the least hash of ``SIEVE_WORDS`` words within it. Equal windows have equal
    marks, at places of their own even where the windows overlap.
    """
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    size = WINDOW_WORDS - SIEVE_WORDS + 1
    sequences = _sequences(hashes, SIEVE_WORDS)
    marks = _least(sequences, size)[starts]
    around = np.zeros(len(sequences) + size - 1, np.uint64)
    around[starts + size - 1] = marks
    greatest = ~_least(~around, size)
    return marks, sequences[sequences == greatest]


def fit_sieve(docs: DataFrame) -> np.ndarray:
    """A bitmap of the marks that occur more than once in ``docs`` (text, ...).

    A window whose mark is not in it occurs once. Different marks can share a bit, so a window
    whose mark is in it may still occur once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _parts(batches):
            words, _, _, starts = _split(texts)
            _, marks = _window_marks(_hashes(list(chain.from_iterable(words))), starts)
            marks, n = np.unique(marks, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(n)], ["mark", "n"])

    # The bitmap functions count from 1.
    slot = F.pmod("mark", F.lit(SIEVE_BITS)) + 1
    bitmaps = (
        docs.select("text")
        .mapInArrow(count, "mark bigint, n bigint")
        .groupBy("mark")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))
        .toArrow()
    )
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for bucket, bitmap in zip(bitmaps["bucket"].to_pylist(), bitmaps["bitmap"]):
        part = np.frombuffer(bitmap.as_buffer(), np.uint8)
        sieve[(bucket - 1) * len(part) : bucket * len(part)] = part
    return sieve


def _in_sieve(marks: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    slot = (marks % np.uint64(8 * len(sieve))).astype(np.int64)
    return (sieve[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _repeats(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the windows of ``ids`` at ``starts``: which occur more than once, and which of these
    are not the first of their kind.

    Windows are sorted by a rolling hash and compared word by word with the one before.
    """
    powers = np.full(len(ids) + 1, _STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(_mixed(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(ids) + 1, _BACK)
    back[0] = 1
    np.cumprod(back, out=back)
    hashes = (sums[starts + WINDOW_WORDS] - sums[starts]) * back[starts]
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order][1:] == hashes[order][:-1]) + 1
    one, other = starts[order[again]], starts[order[again - 1]]
    equal = np.ones(len(again), bool)
    for i in range(WINDOW_WORDS):
        equal &= ids[one + i] == ids[other + i]
    later, repeated = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    if not equal.all():
        # Different windows share a hash: sort all that may repeat by their words.
        some = np.unique(np.concatenate([order[again], order[again - 1]]))
        rows = ids[starts[some][:, None] + np.arange(WINDOW_WORDS)]
        _, first, kind, n = np.unique(
            rows, axis=0, return_index=True, return_inverse=True, return_counts=True
        )
        repeated[some] = n[kind.ravel()] > 1
        later[some] = repeated[some]
        later[some[first]] = False
        return repeated, later
    later[order[again]] = True
    repeated[order[again]] = repeated[order[again - 1]] = True
    return repeated, later


def _runs(same_as_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of places that continue the one before."""
    starts = np.flatnonzero(~same_as_before)
    return starts, np.append(starts[1:], len(same_as_before))[: len(starts)] - 1


def _spans(places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring places in one text, as indexes."""
    next_to = (places[1:] == places[:-1] + 1) & (text[1:] == text[:-1])
    return _runs(np.append(False, next_to)[: len(places)])


def _pack(texts: pa.Table, packing: Packing, sieve: np.ndarray, buckets: int) -> pa.Table:
    """Packed strings of windows that share a minimiser, and spans that repeat within the texts.

    Windows that the sieve tells to occur once do not travel. Of equal windows within these texts
    only the first does, so a passage in every third document costs its bucket a few rows.
    Sequences that many texts share become minimisers only where a window has no other; windows at
    the edges of such a passage spread over buckets.
    """
    numbers = _Numbers({word: i for i, word in enumerate(packing.words)})
    words, ends, text, starts = _split(texts)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, len(text))

    unused = np.zeros(SPELLED + 1 - len(packing.words), np.uint64)
    by_number = np.concatenate([_hashes(packing.words), unused, _hashes(numbers.others)])
    hashes = by_number[ids]
    starts = starts[_in_sieve(_window_marks(hashes, starts)[0], sieve)]
    repeated, later = _repeats(ids, starts)

    least = _sequences(hashes) if len(starts) else np.zeros(0, np.uint64)
    shared = np.zeros(1 << 22, bool)
    shared[packing.frequent >> np.uint64(42)] = True
    top = np.uint64(1 << 63)
    least = np.where(shared[least >> np.uint64(42)], least | top, least & ~top)
    least = _least(least, WINDOW_WORDS - MINIMISER_WORDS + 1)

    kept = starts[~later]
    next_to = (kept[1:] == kept[:-1] + 1) & (text[kept[1:]] == text[kept[:-1]])
    same = np.append(False, next_to & (least[kept[1:]] == least[kept[:-1]]))[: len(kept)]
    first, last = _runs(same)
    first, last = kept[first], kept[last] + WINDOW_WORDS
    codes = np.minimum(ids, SPELLED).astype("<u2")
    is_spelled = ids > SPELLED
    at = np.append(0, np.cumsum(is_spelled))
    spelled = [numbers.others[i] for i in (ids[is_spelled] - SPELLED - 1).tolist()]
    strings = [
        codes[a:b].tobytes() + b" ".join(spelled[i:j])
        for a, b, i, j in zip(first.tolist(), last.tolist(), at[first].tolist(), at[last].tolist())
    ]

    found = starts[repeated]
    one, end = _spans(found, text[found])
    one, end = found[one], found[end] + WINDOW_WORDS
    begin = np.concatenate([first, one])
    owner = text[begin]
    offset = np.append(0, ends)[owner]
    return pa.table(
        {
            "bucket": np.concatenate(
                [(_mixed(least[first]) % np.uint64(buckets)).astype(np.int64), text[one] % buckets]
            ),
            "doc_id": texts["doc_id"].take(pa.array(owner)),
            "text_key": texts["text_key"].take(pa.array(owner)),
            "start": begin - offset,
            "length": np.concatenate([last, end]) - begin,
            "packed": pa.array(strings + [None] * len(one), pa.binary()),
        }
    )


def _count(table: pa.Table) -> pa.Table:
    """The spans of a bucket that are covered by windows which occur more than once."""
    travelled = table.filter(table["packed"].is_valid())
    lengths = travelled["length"].to_numpy()
    packed = travelled["packed"].to_pylist()
    codes = b"".join(x[: 2 * n] for x, n in zip(packed, lengths.tolist()))
    ids = np.frombuffer(codes, "<u2").astype(np.int64)
    spelled = b" ".join(x[2 * n :] for x, n in zip(packed, lengths.tolist()) if len(x) > 2 * n)
    numbers = _Numbers({})
    ids[ids == SPELLED] = [numbers[word] for word in spelled.split(b" ")] if spelled else []
    row = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.cumsum(lengths)
    starts = np.flatnonzero(np.arange(len(ids)) + WINDOW_WORDS <= ends[row])
    repeated, _ = _repeats(ids, starts)
    found = starts[repeated]
    first, last = _spans(found, row[found])
    first, last = found[first], found[last] + WINDOW_WORDS
    owner = row[first]
    offset = travelled["start"].to_numpy()[owner] - (ends - lengths)[owner]
    known = table.filter(table["packed"].is_null()).drop_columns(["bucket", "packed"])
    return pa.concat_tables(
        [
            known,
            pa.table(
                {
                    "doc_id": travelled["doc_id"].take(pa.array(owner)),
                    "text_key": travelled["text_key"].take(pa.array(owner)),
                    "start": first + offset,
                    "length": last - first,
                }
            ),
        ]
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, length): places in words of all sequences of at least 35 words in
    ``docs`` (doc_id, text, ...) of which every 35 words in a row also start anywhere else.

    Spans of one text may overlap. Words are runs without ASCII white space, compared byte by
    byte. Repeated rows count as occurrences of their own.
    """
    packing = fit_packing(docs)
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.hash(text).alias("text_key"), text.alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = math.ceil((chars + 1) / CHARS_PER_BUCKET)
    sieve = docs.sparkSession.sparkContext.broadcast(fit_sieve(rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _parts(batches):
            yield from _pack(texts, packing, sieve.value, buckets).to_batches()

    return (
        rows.mapInArrow(
            pack, "bucket bigint, doc_id bigint, text_key int, start bigint, length bigint, packed binary"
        )
        .groupBy("bucket")
        .applyInArrow(_count, "doc_id bigint, text_key int, start bigint, length bigint")
    )


_KEPT = T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType())


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    kept, n_words, n_removed = [], [], []
    for text, start, length in zip(*map(pa.Array.to_pylist, (texts, starts, lengths))):
        words = (text or "").encode().split()
        n_words.append(len(words))
        left, at = [], 0
        for a, n in sorted(zip(start or [], length or [])):
            left += words[at:a]
            at = max(at, a + n)
        left += words[at:]
        n_removed.append(len(words) - len(left))
        kept.append(None if text is None else b" ".join(left).decode())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        ["text", "n_words", "n_removed"],
    )


def without_repeated_sequences(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without any word that lies in a sequence of 35 words which
    also starts elsewhere, in the same text or another; no occurrence stays.

    ``text`` holds the other words, joined by one space; null stays null. The last columns
    ``n_words`` and ``n_removed`` replace any of these names. Other columns are passed on.
    """
    cuts = (
        repeated_spans(docs)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    )
    text = F.col("row.text").cast("string")
    rows = docs.alias("row").join(
        cuts.alias("cut"),
        F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("cut.doc_id"))
        & (F.hash(text) == F.col("cut.text_key")),
        "left",
    )
    shortened = rows.select(
        F.struct("row.*").alias("row"),
        _without(text, "cut.spans.start", "cut.spans.length").alias("kept"),
    )
    added = ["n_words", "n_removed"]
    return shortened.select(
        *[
            F.col("kept.text") if name == "text" else F.col("row").getField(name).alias(name)
            for name in docs.columns
            if name not in added
        ],
        *[F.col("kept").getField(name).alias(name) for name in added],
    )
