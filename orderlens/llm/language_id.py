"""Language of a text by its nearest centroid of character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import hashed_sample

#: n-grams of one to four characters are counted in this many hashed fields.
FIELDS_LOG2 = 13
FIELDS = 1 << FIELDS_LOG2
#: Labelled texts per language that the centroids are fitted on (a bound up to chance).
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
#: A text is rejected if it is less similar to every centroid than this share of what all but one
#: in a hundred training texts reach that have about as many different n-grams.
LEAST_SHARE = 0.6
#: Letters of a text counted at once, which bounds the memory for a very long text.
LETTERS_AT_ONCE = 1 << 20

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Inverse document frequency per field, unit centroids with the language of each, and the
    least similarity by the number of different n-grams (its binary logarithm, rounded down)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _sizes(counts: list[np.ndarray]) -> np.ndarray:
    return np.log2([np.count_nonzero(c) for c in counts]).astype(int)


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the n-grams of all words, case ignored; None without any letter.

    Everything but letters counts as one space between words, so layout, digits and signs that
    decorate words do not change the vector.
    """
    codes = _letters()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)]
    codes = codes[(codes != 32) | (np.append(codes[1:], 0) != 32)]
    if not (codes != 32).any():
        return None
    counts = np.zeros(FIELDS, np.int64)
    for start in range(0, len(codes), LETTERS_AT_ONCE):
        part = codes[start : start + LETTERS_AT_ONCE + 3]
        rolling = part
        for n in range(1, 5):
            if n > 1:
                if len(rolling) < 2:
                    break
                rolling = rolling[:-1] * np.uint32(0x01000193) ^ part[n - 1 :]
            mixed = rolling[:LETTERS_AT_ONCE] * np.uint32(0x9E3779B1)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * n)
            counts += np.bincount(mixed >> np.uint32(32 - FIELDS_LOG2), minlength=FIELDS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, with term frequencies damped by the logarithm."""
    return _unit(np.log1p(np.array(counts, np.float32)) * idf)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters by cosine; the first seeds lie far apart."""
    seeds = [0]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(int((vectors @ vectors[seeds].T).max(axis=1).argmin()))
    centroids = vectors[seeds]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = [vectors[nearest == i].sum(axis=0) for i in range(len(centroids))]
        centroids = _unit(np.array([s for s in sums if s.any()], np.float32))
    return centroids


def _seen(labelled: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """Number of texts of each language, and in how many texts of all each field occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: Counter[str] = Counter()
        present = np.zeros(FIELDS, np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang] += 1
                if (counts := ngram_counts(text.as_py())) is not None:
                    present += counts > 0
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*texts, *[None] * FIELDS], pa.string()),
                pa.array([*[None] * len(texts), *range(FIELDS)], pa.int32()),
                pa.array([*texts.values(), *present.tolist()], pa.int64()),
            ],
            ["lang", "field", "n"],
        )

    rows = (
        labelled.select("lang", "text")
        .mapInArrow(count, "lang string, field int, n bigint")
        .groupBy("lang", "field")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    present = np.zeros(FIELDS, np.int64)
    for r in rows:
        if r["field"] is not None:
            present[r["field"]] = r["n"]
    return {r["lang"]: r["n"] for r in rows if r["field"] is None}, present


def _least_similarity(texts: list[str], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """What 99 of 100 beginnings of ``texts`` reach, by their size; NaN where there are too few.

    Beginnings of 4, 8, 16, ... letters stand for shorter texts of the language."""
    sizes, cosines = [], []
    for start in range(0, len(texts), 20):
        begun = [t[: 4 << i] for t in texts[start : start + 20] for i in range(20) if len(t) > 2 << i]
        if counts := [c for c in map(ngram_counts, begun) if c is not None]:
            sizes.append(_sizes(counts))
            cosines.append((_vectors(counts, idf) @ centroids.T).max(axis=1))
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    return np.array(
        [
            np.quantile(cosine[size == i], 0.01) if (size == i).sum() >= 20 else np.nan
            for i in range(FIELDS_LOG2 + 1)
        ]
    )


def fit_languages(docs: DataFrame, training: Column) -> LanguageModel:
    """Fits centroids on the ``training`` rows of ``docs`` (doc_id, text, lang) with a language.

    The weights of n-grams come from all these rows, the centroids and the limit of rejection from
    a bounded sample of each language, so its share of the corpus does not matter. Sums per field
    and language and the centroids are all that reaches the driver. Without any labelled row the
    model knows no language.
    """
    labelled = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals, present = _seen(labelled)
    if not totals:
        nothing = np.zeros((0, FIELDS), np.float32)
        return LanguageModel(np.ones(FIELDS, np.float32), nothing, [], np.zeros(FIELDS_LOG2 + 1))
    texts = sum(totals.values())
    idf = np.log((1 + texts) / (1 + present)).astype(np.float32) + np.float32(0.1)
    of_language = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("lang")]
    sample = hashed_sample(labelled, F.col("doc_id"), SAMPLE_PER_LANGUAGE, of_language)

    def fit(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        parts = (
            [c for c in map(ngram_counts, texts[i : i + 50]) if c is not None]
            for i in range(0, len(texts), 50)
        )
        vectors = [_vectors(counts, idf) for counts in parts if counts]
        centroids = _cluster(np.concatenate(vectors), CENTROIDS_PER_LANGUAGE) if vectors else []
        least = _least_similarity(texts, idf, centroids).tolist() if vectors else []
        return pa.table(
            {
                "lang": pa.array([table.column("lang")[0].as_py()] * len(centroids), pa.string()),
                "centroid": pa.array([c.tolist() for c in centroids], pa.list_(pa.float32())),
                "least": pa.array([least] * len(centroids), pa.list_(pa.float64())),
            }
        )

    fitted = (
        sample.select("lang", "text")
        .groupBy("lang")
        .applyInArrow(fit, "lang string, centroid array<float>, least array<double>")
        .collect()
    )
    fitted.sort(key=lambda r: (r["lang"], r["centroid"]))
    least = np.array([r["least"] for r in fitted]).reshape(-1, FIELDS_LOG2 + 1)
    least = np.nan_to_num(least, nan=np.inf).min(axis=0, initial=np.inf)
    return LanguageModel(
        idf,
        np.array([r["centroid"] for r in fitted], np.float32).reshape(-1, FIELDS),
        [r["lang"] for r in fitted],
        # Sizes that the sample lacks take the limit of the next smaller one.
        LEAST_SHARE * np.maximum.accumulate(np.where(np.isinf(least), 0, least)),
    )


def nearest_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score, rejected) of a text.

    ``lang_pred`` is the language of the most similar centroid (ties: the first by name), score
    its cosine. Null texts and texts without a letter are ``und`` with score 0. ``rejected``
    marks those and texts too far from every centroid for their number of different n-grams. A
    model without languages rejects no text that has a letter.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        idf, centroids, languages, least = shared.value
        predicted, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for start in range(0, len(texts), 512):
            counts = enumerate((ngram_counts(t.as_py()) for t in texts[start : start + 512]), start)
            found = {i: c for i, c in counts if c is not None}
            rejected[list(found)] = False
            if found and languages:
                cosines = _vectors(list(found.values()), idf) @ centroids.T
                for i, best in zip(found, cosines.argmax(axis=1)):
                    predicted[i] = languages[best]
                score[list(found)] = np.clip(cosines.max(axis=1), 0, 1)
                rejected[list(found)] = cosines.max(axis=1) < least[_sizes(list(found.values()))]
        return pa.StructArray.from_arrays(
            [pa.array(predicted, pa.string()), pa.array(score), pa.array(rejected)],
            ["lang_pred", "score", "rejected"],
        )

    return nearest(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text, ...)."""
    found = nearest_language(F.col("text"), model).alias("found")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), found).select("doc_id", "found.*")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` (text, ...) whose text is not rejected, with all their columns."""
    return docs.where(~nearest_language(F.col("text"), model)["rejected"])
