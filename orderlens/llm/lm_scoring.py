"""Log-probability of texts under a smoothed model of neighbouring words."""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import saved

#: Ends every text and stands before its first word. No word holds a space.
END = b" "
#: Occurrences of a word after which what followed it weighs as much as words by themselves.
PRIOR = 30
#: Characters of text that are counted and scored as one group.
CHARS_PER_GROUP = 6_000_000
#: So many groups have about as many distinct word sequences as one task counts at once.
GROUPS_PER_BUCKET = 3


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then one end."""
    return [*(text or "").encode().lower().split(), END]


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Group(NamedTuple):
    """The texts of a group as one path from word to word, which passes END between two texts.

    Keys of single words are odd, keys of pairs even. All orders follow from the keys alone, so
    they are the same in every pass.
    """

    lengths: np.ndarray  # tokens of each text
    path: np.ndarray  # the word at every place: its number among the sorted distinct words
    before: np.ndarray  # for each distinct pair, its first
    after: np.ndarray  # and its second word
    pair_at: np.ndarray  # the pair that ends at every place
    keys: np.ndarray  # the words', then the pairs' keys as 64-bit numbers


def _group(texts: pa.ChunkedArray) -> _Group:
    numbers = _Numbers({END: 0})
    parts = [
        np.array([numbers[word] for word in tokens(text.as_py())], np.int64) for text in texts
    ]
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    words, place = np.unique(keys | np.uint64(1), return_inverse=True)
    path = place[np.concatenate([[0], *parts])]
    pairs, pair_at = np.unique(path[:-1] * len(words) + path[1:], return_inverse=True)
    before, after = pairs // len(words), pairs % len(words)
    mixed = (words[before] ^ (words[before] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    pair_keys = (mixed + words[after]) & ~np.uint64(1)
    return _Group(
        np.array([len(part) for part in parts]),
        path[1:],
        before,
        after,
        pair_at,
        np.concatenate([words, pair_keys]),
    )


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` ordered by the bucket that counts them, and the buckets."""
    bucket = ((keys >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _pack(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype(np.int64).tobytes(), 1)


def _unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(x.as_py()), np.int64) for x in packed]


def _counts(grouped: DataFrame, buckets: int) -> DataFrame:
    """(part, bucket, counts, new_words): the training counts of all words and pairs of a group.

    ``counts`` answers the group ``part`` for its words and pairs in ``bucket``, in their order.
    ``new_words`` adds up to the number of different training words.

    Each group sends every distinct word and pair once, to a bucket chosen by a hash. A frequent
    one therefore weighs on no single task, and none is left out.
    """

    def send(table: pa.Table) -> pa.Table:
        group = _group(table["text"])
        training = np.repeat(table["training"].to_numpy(), group.lengths)
        n_words = len(group.keys) - len(group.before)
        n = np.concatenate(
            [
                np.bincount(group.path, training, n_words),
                np.bincount(group.pair_at, training, len(group.before)),
            ]
        )
        order, bucket = _by_bucket(group.keys, buckets)
        to, starts = np.unique(bucket, return_index=True)
        places = np.split(order, starts[1:])
        return pa.table(
            {
                "part": np.full(len(to), table["part"][0].as_py()),
                "bucket": to,
                "keys": pa.array([group.keys[p].tobytes() for p in places], pa.binary()),
                "n": pa.array([_pack(n[p]) for p in places], pa.binary()),
            }
        )

    def count(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        keys, at = np.unique(np.concatenate(sent), return_inverse=True)
        n = np.bincount(at, np.concatenate(_unpack(table["n"]))).astype(np.int64)
        answers = np.split(n[at], np.cumsum([len(x) for x in sent])[:-1])
        words = int(((keys & np.uint64(1) == 1) & (n > 0)).sum())
        return pa.table(
            {
                "part": table["part"],
                "bucket": table["bucket"],
                "counts": pa.array(map(_pack, answers), pa.binary()),
                "new_words": [words] + [0] * (len(answers) - 1),
            }
        )

    return (
        grouped.groupBy("part")
        .applyInArrow(send, "part bigint, bucket bigint, keys binary, n binary")
        .groupBy("bucket")
        .applyInArrow(count, "part bigint, bucket bigint, counts binary, new_words bigint")
    )


class Automaton(NamedTuple):
    """A backoff automaton over the words of a group, with log10 weights.

    After a word that training has seen, the automaton is in that word's state. A pair seen in
    training is an arc from the state of its first word. For any other word, the state's failure
    arc leads to the root, which has an arc for every word. Probabilities of all words after a
    state sum to one.
    """

    root: np.ndarray  # weight of the root's arc for each word
    failure: np.ndarray  # weight of the failure arc of each word's state (0: no state, the root)
    arcs: np.ndarray  # weight of the arc of each pair, NaN without one

    @classmethod
    def of(cls, group: _Group, counts: np.ndarray, total: int) -> Automaton:
        n, pairs = np.split(counts, [len(counts) - len(group.before)])
        own = np.maximum(n, 1) / (total + 1)
        seen = pairs + PRIOR * own[group.after]
        arcs = np.log10(seen / (n[group.before] + PRIOR))
        return cls(
            np.log10(own), np.log10(PRIOR / (n + PRIOR)), np.where(pairs > 0, arcs, np.nan)
        )

    def walk(self, group: _Group) -> np.ndarray:
        """The weight of every step on the path through all texts, from left to right.

        A state is the last word alone, so the steps can be weighed all at once."""
        arc = self.arcs[group.pair_at]
        back = self.failure[group.before[group.pair_at]] + self.root[group.path]
        return np.where(np.isnan(arc), back, arc)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, ...) by a model of its ``training`` rows.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (log10 probability under add-one smoothed word frequencies) and score (log10 probability given
    the word before). Null and empty texts consist of their end only. Without training rows every
    token has probability one.

    P(next | word) is (n(word, next) + 30 P(next)) / (n(word) + 30). P(next) is the word's share of
    all training tokens, with one token set aside for all unseen words.

    Every pair seen in training counts, however rare. The counts stay distributed: texts are
    grouped by a hash into groups of bounded size, and each group gets the counts of its own words
    and pairs.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(training, F.lit(False)).cast("bigint").alias("training"),
    )
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    chars, total = rows.agg(
        F.coalesce(F.sum(F.length("text")), F.lit(0)),
        F.coalesce(F.sum(n_tokens * F.col("training")), F.lit(0)),
    ).first()
    groups = math.ceil((chars + 1) / CHARS_PER_GROUP)
    buckets = math.ceil(groups / GROUPS_PER_BUCKET)
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        group = _group(texts["text"])
        order, _ = _by_bucket(group.keys, buckets)
        counts = np.empty(len(order), np.int64)
        counts[order] = np.concatenate(_unpack(answers.sort_by("bucket")["counts"]))
        n = counts[: len(counts) - len(group.before)]
        starts = np.cumsum(group.lengths) - group.lengths
        weights = Automaton.of(group, counts, total).walk(group)
        new_words = answers["new_words"].to_numpy().sum()
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": group.lengths,
                "n_known": np.add.reduceat((n > 0).astype(np.int64)[group.path], starts),
                "own": np.add.reduceat(np.log10(n + 1)[group.path], starts),
                "score": np.add.reduceat(weights, starts),
                "new_words": [new_words] + [0] * (len(starts) - 1),
            }
        )

    # The texts are shuffled once: both uses of ``grouped`` read the same shuffle files.
    scored = saved(
        grouped.groupBy("part")
        .cogroup(_counts(grouped, buckets).groupBy("part"))
        .applyInArrow(
            score,
            "doc_id bigint, n_tokens bigint, n_known bigint, own double, score double, new_words bigint",
        )
    )
    vocabulary = scored.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]
    base = F.col("own") - F.col("n_tokens") * math.log10(total + vocabulary + 1)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )
