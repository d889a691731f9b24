"""Rare spellings of words, tied to the frequent word that they differ from by one letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import saved

#: A word is a whole run of these letters: basic Latin and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_OCCURRENCES = 7, 2
#: A spelling belongs to a near word that occurs at least so many times as often.
MIN_RATIO = 10
#: Letters are counted in so many groups, by their code point modulo this number.
LETTER_GROUPS = 16
#: Words searched by one task, and words of one group that are searched together.
WORDS_PER_PART, WORDS_PER_SLICE = 15_000, 50_000
#: Words that descend the trie together, which bounds the memory of a search.
WORDS_AT_ONCE = 2_000


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the words of ``docs`` (text, ...) that have at least seven letters and occur at
    least twice, with A-Z in lower case. Null and empty texts have none."""
    pattern = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                ["word", "n"],
            )

    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_OCCURRENCES)
    )


class _Words:
    """Words as one array of code points; a word is given by its number."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    def group_counts(self) -> np.ndarray:
        """How many letters of each group every word has."""
        word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        cells = word * LETTER_GROUPS + self.letters % LETTER_GROUPS
        counts = np.bincount(cells, minlength=len(self.lengths) * LETTER_GROUPS)
        return counts.astype(np.int32).reshape(-1, LETTER_GROUPS)

    def first_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For words ``a`` and the words ``b`` in the same places, as long or one letter longer:
        where they first differ, or -1 unless they differ by that one letter alone."""
        from_a, from_b, length = self.starts[a], self.starts[b], self.lengths[a]
        longer = self.lengths[b] - length
        at = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        while len(going := going[at[going] < length[going]]):
            i = at[going]
            going = going[self.letters[from_a[going] + i] == self.letters[from_b[going] + i]]
            at[going] += 1
        one = (at < length) | (longer == 1)
        rest = at + 1 - longer
        going = np.flatnonzero(one)
        while len(going := going[rest[going] < length[going]]):
            i = rest[going]
            same = (
                self.letters[from_a[going] + i] == self.letters[from_b[going] + i + longer[going]]
            )
            one[going[~same]] = False
            going = going[same]
            rest[going] += 1
        return np.where(one, at, -1)


class _Trie:
    """Words by group, then by the count of each letter group in turn, a level for each."""

    def __init__(self, group: np.ndarray, counts: np.ndarray):
        self.words = np.lexsort((*counts.T[::-1], group))
        group, counts = group[self.words], counts[self.words]
        new = np.append(True, group[1:] != group[:-1])
        self.groups, node = group[new], np.cumsum(new) - 1
        self.children = []
        for count in counts.T:
            parent = node
            new[1:] |= count[1:] != count[:-1]
            node, first = np.cumsum(new) - 1, np.flatnonzero(new)
            # Values run from -1 to one above the highest, so that every step has a cell.
            children = np.full((parent[-1] + 1, count.max() + 3), -1, np.int32)
            children[parent[first], count[first] + 1] = node[first]
            self.children.append(children)
        self.ends = np.append(np.flatnonzero(new), len(self.words))

    def near(self, group: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, word) with equal groups whose letter counts differ by at most one letter
        too many and one too few.

        The search goes depth first, with a batch of queries at every node; a query leaves the
        way once it has spent its surplus and its deficit.
        """
        root = np.searchsorted(self.groups, group)
        root[root == len(self.groups)] = 0
        queries = np.flatnonzero(self.groups[root] == group)
        stack = [
            (0, part, root[part], np.zeros(len(part), np.int8))
            for part in np.split(queries, range(WORDS_AT_ONCE, len(queries), WORDS_AT_ONCE))
        ]
        while stack:
            level, query, node, spent = stack.pop()
            if level == len(self.children):
                size = self.ends[node + 1] - self.ends[node]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(query, size), self.words[np.repeat(self.ends[node], size) + within]
                continue
            ways, last = [], self.children[level].shape[1] - 1
            for step, cost in ((0, 0), (1, 1), (-1, 2)):
                free = spent & cost == 0
                value = np.minimum(counts[query[free], level] + step + 1, last)
                below = self.children[level][node[free], value]
                on = below >= 0
                ways.append((query[free][on], below[on], spent[free][on] | cost))
            stack.append((level + 1, *map(np.concatenate, zip(*ways))))


def _links(table: pa.Table) -> pa.Table:
    """(word, near, near_n) for all pairs of the table's words that differ by one letter."""
    words = _Words(table["word"].to_pylist())
    counts = words.group_counts()
    _, group = np.unique(np.array(table["group"].to_pylist()), return_inverse=True)
    shorter = table["length"].to_numpy()
    queries = np.flatnonzero(words.lengths == shorter)
    listed = np.flatnonzero(table["listed"].to_numpy(zero_copy_only=False))
    trie = _Trie(group[listed], counts[listed])
    from_start = table["from_start"].to_numpy(zero_copy_only=False)
    found = [(np.zeros(0, np.int64),) * 2]
    for query, word in trie.near(group[queries], counts[queries]):
        a, b = queries[query], listed[word]
        at = words.first_difference(a, b)
        # Pairs with equal first halves are found there, even if their ends are equal as well.
        here = (at >= 0) & (from_start[a] | (at < shorter[a] // 2))
        a, b = a[here], b[here]
        longer = words.lengths[b] > words.lengths[a]
        found += [(a, b), (b[longer], a[longer])]
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table(
        {"word": table["word"].take(a), "near": table["word"].take(b), "near_n": table["n"].take(b)}
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that differ by exactly one inserted,
    deleted or replaced code point, in both directions.

    ``words`` has each word once. One difference leaves the first or the second half of the
    shorter word as it is, so words are dealt to tasks by each half. Within a group, a trie over
    the words' letter counts finds those that have at most one letter more and one less, which are
    then compared. A group too large for one search is cut into slices, and every word of the
    group searches all of them.
    """
    length = F.length("word")
    half = F.floor(F.col("length") / 2).cast("int")
    halves = (
        words.where("word is not null")
        .select("word", "n", F.explode(F.array(length, length - 1)).alias("length"))
        .where("length > 0")
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("from_start"))
        .select(
            "*",
            F.concat_ws(
                " ",
                "length",
                "from_start",
                F.when(F.col("from_start"), F.substring("word", F.lit(1), half)).otherwise(
                    F.right("word", F.col("length") - half)
                ),
            ).alias("group"),
        )
    )
    sizes = halves.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    large = saved(sizes.where(F.col("size") > WORDS_PER_SLICE))
    parts = -(-words.count() // WORDS_PER_PART)
    slices = F.coalesce(F.ceil(F.col("size") / WORDS_PER_SLICE), F.lit(1))
    own = F.pmod(F.xxhash64("word"), "slices")
    return (
        halves.join(large, "group", "left")
        .withColumn("slices", slices)
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"))
        .select(
            F.pmod(F.xxhash64("group", "slice"), F.lit(max(parts, 1))).alias("part"),
            F.concat_ws(" ", "slice", "group").alias("group"),
            "from_start",
            "length",
            "word",
            "n",
            (own == F.col("slice")).alias("listed"),
        )
        .groupBy("part")
        .applyInArrow(_links, "word string, near string, near_n bigint")
    )


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), words being
    distinct.

    ``n_near`` counts the words one code point away. ``form`` is the most frequent of them (ties:
    the first in code-point order) if it occurs at least ten times as often as the word, else
    null; ``root`` follows forms to the last, the word itself if it has none.
    """
    words = saved(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= MIN_RATIO * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the way from a word to its root; forms are ever more frequent, so
        # that a few rounds reach the end.
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = saved(roots.join(further, "root").select("word", "next"))
        if ahead.isEmpty():
            break
        roots = roots.join(ahead, "word", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
