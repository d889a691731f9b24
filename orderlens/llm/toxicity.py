"""Toxicity scores by weak supervision: many voters, a label model and a linear classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import hashed_sample
from orderlens.session import saved

#: Labelled documents that terms, label model and classifier are fitted on (a bound up to chance).
SAMPLE_DOCUMENTS = 20_000
#: Documents without a label whose votes the label model learns from as well (a bound up to chance).
SAMPLE_UNLABELLED = 20_000
#: Terms in the learned lexicons, and in how many toxic documents of the sample each must occur.
MAX_TERMS, MIN_TOXIC_DOCUMENTS = 600, 5
#: Beginnings of words by which inflected and compound forms are found.
STEM_LENGTHS = (4, 5, 6)
#: Lexicons learned per kind of term; voters over separate terms can check each other.
LEXICONS_PER_KIND = 2

#: Insults and abuse in four languages.
LEXICONS = {
    "english": "idiot moron stupid loser pathetic worthless scum trash disgusting clown dumb "
    "imbecile jerk bastard bitch asshole freak filth vermin retard",
    "german": "idiot trottel arschloch dumm abschaum widerlich versager schlampe wertlos penner",
    "french": "idiot connard salope imbécile crétin ordure minable dégoûtant abruti merde",
    "spanish": "idiota imbécil estúpido basura escoria asqueroso perdedor payaso cabrón mierda",
}
#: Attacks on the reader, threats, and shouting.
PATTERNS = {
    "attack": r"\b(?:you|you're|your|du|tu|eres) (?:are |bist |es |un |an? )?(?:idiot|moron|loser|scum|trash)",
    "threat": r"\b(?:kill yourself|kill you|hurt you|go die|drop dead|shut up)\b",
    "shouting": r"[!?]{3,}",
}

_WORD = re.compile(r"[^\W\d_]+")


class LabelModel(NamedTuple):
    """Probability that a document is toxic, for every pattern of votes (a bit per voter)."""

    posterior: dict[int, float]
    accuracy: np.ndarray
    parent: list[int]


class ToxicityModel(NamedTuple):
    """Weights of a linear classifier over the terms that a text has."""

    weights: dict[str, float]
    bias: float
    labels: LabelModel


def terms_of(text: str | None) -> set[str]:
    """Words of a text in lower case, and their beginnings, marked by a hyphen."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEM_LENGTHS))


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents with each term. Copies and near copies of a text, told by
    the least hash of its word triples, count once, so their common words do not look toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, found = [], []
            for text in batch.column(0):
                words = (text.as_py() or "").lower().split()
                triples = zip(words, words[1:], words[2:])
                least.append(min(map(" ".join, triples), key=_mixed, default=" ".join(words)))
                found.append(list(terms_of(text.as_py())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(least, pa.string()), batch.column(1), pa.array(found, pa.list_(pa.string()))],
                ["least", "toxic", "terms"],
            )

    return (
        sample.select("text", "toxic")
        .mapInArrow(run, "least string, toxic int, terms array<string>")
        .dropDuplicates(["least", "toxic"])
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )


def _mixed(triple: str) -> int:
    import zlib

    return zlib.crc32(triple.encode())


def _voters(terms: list[str]) -> list[frozenset[str]]:
    """The lexicon of each voter: the fixed ones, and learned terms by kind and by turns."""
    kinds = [[t for t in terms if not t.endswith("-")]]
    kinds += [[t for t in terms if t.endswith("-") and len(t) == n + 1] for n in STEM_LENGTHS]
    learned = [kind[i::LEXICONS_PER_KIND] for kind in kinds for i in range(LEXICONS_PER_KIND)]
    return [frozenset(x) for x in [*(v.split() for v in LEXICONS.values()), *learned]]


def _votes(sample: DataFrame, terms: list[str]) -> DataFrame:
    """(toxic, terms, votes): the known terms of each text and a bit for every voter."""
    lexicons, patterns = _voters(terms), [re.compile(p, re.I) for p in PATTERNS.values()]
    known = frozenset(terms).union(*lexicons)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, votes = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                own = terms_of(text) & known
                bits = [not own.isdisjoint(lexicon) for lexicon in lexicons]
                bits += [pattern.search(text) is not None for pattern in patterns]
                found.append(sorted(own))
                votes.append(sum(1 << i for i, bit in enumerate(bits) if bit))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found, pa.list_(pa.string())), pa.array(votes, pa.int64())],
                ["toxic", "terms", "votes"],
            )

    return sample.select("text", "toxic").mapInArrow(
        run, "toxic int, terms array<string>, votes bigint"
    )


def fit_labels(
    votes: np.ndarray, toxic: np.ndarray, documents: np.ndarray, voters: int, rounds: int = 25
) -> LabelModel:
    """Estimates the voters' accuracies and correlations and labels every pattern of votes.

    Rows are patterns of votes with the known label (1, 0, or -1 for none) and their number of
    documents. Given the label, each voter depends on one other at most: the tree that explains
    most of their common errors. Expectation maximisation alternates between the labels of the
    unlabelled rows and the probabilities of votes, first without and then with the tree.
    """
    bits = (votes[:, None] >> np.arange(voters) & 1).astype(float)
    truth = np.where(toxic >= 0, toxic, np.clip(0.02 + 0.3 * bits.sum(axis=1), 0, 0.98))
    for done in range(2 * rounds):
        weights = np.stack([documents * (1 - truth), documents * truth])
        both = np.einsum("cr,ri,rj->cij", weights, bits, bits)
        totals = weights.sum(axis=1)
        one = (np.einsum("cii->ci", both) + 0.1) / (totals[:, None] + 1)
        parent = _tree(both, totals) if done >= rounds else [-1] * voters
        log = np.log((totals + 1) / (totals.sum() + 2))[:, None].repeat(len(bits), axis=1)
        for i, j in enumerate(parent):
            if j < 0:
                p = one[:, i, None]
            else:
                given = both[:, j, j, None], (totals - both[:, j, j])[:, None]
                hit = both[:, i, j, None], (both[:, i, i] - both[:, i, j])[:, None]
                p = np.where(
                    bits[:, j] > 0,
                    (hit[0] + 2 * one[:, i, None]) / (given[0] + 2),
                    (hit[1] + 2 * one[:, i, None]) / (given[1] + 2),
                )
            log += np.log(np.where(bits[:, i] > 0, p, 1 - p))
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        truth = np.where(toxic >= 0, toxic, posterior)
    return LabelModel(dict(zip(votes.tolist(), posterior.tolist())), one, parent)


def _tree(both: np.ndarray, totals: np.ndarray) -> list[int]:
    """For each voter the one it depends on, or -1: the tree of most mutual information given the
    label, without links that explain next to nothing."""
    n = both.shape[1]
    share = totals / totals.sum()
    p = both / np.maximum(totals, 1e-9)[:, None, None]
    own = np.einsum("cii->ci", p)
    gain = np.zeros((n, n))
    for a in (0, 1):
        for b in (0, 1):
            left = own if a else 1 - own
            right = own if b else 1 - own
            joint = {(1, 1): p, (1, 0): own[:, :, None] - p, (0, 1): own[:, None, :] - p}.get(
                (a, b), 1 - own[:, :, None] - own[:, None, :] + p
            )
            apart = left[:, :, None] * right[:, None, :]
            ratio = np.log(np.maximum(joint, 1e-12) / np.maximum(apart, 1e-12))
            gain += np.einsum("c,cij->ij", share, np.maximum(joint, 0) * ratio)
    parent, inside = [-1] * n, [0]
    while len(inside) < n:
        outside = [i for i in range(n) if i not in inside]
        best = gain[np.ix_(outside, inside)]
        i, j = np.unravel_index(best.argmax(), best.shape)
        if best[i, j] > 1e-3:
            parent[outside[i]] = inside[j]
        inside.append(outside[i])
    return parent


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column) -> ToxicityModel:
    """Fits the model on the ``training`` rows of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1; other values and nulls count as no label). Terms that
    mark toxic documents form learned lexicons beside the fixed ones. Every lexicon and pattern
    votes on a bounded sample of the labelled and of the unlabelled training documents; the label
    model estimates how reliable the voters are and turns votes into probabilities, on which a
    linear classifier over the terms is trained.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.where(training & F.col("text").isNotNull()).select("doc_id", "text")
    total = known.count()
    sample = saved(
        rows.join(hashed_sample(known, F.col("doc_id"), SAMPLE_DOCUMENTS, total), "doc_id")
        .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    )
    counts = _term_counts(sample)
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    # A term must be at least as likely in toxic documents as if half of all were toxic.
    marked = F.col("toxic") * (1 - rate) > 9 * F.col("clean") * rate
    terms = [
        r["term"]
        for r in counts.where(marked & (F.col("toxic") >= MIN_TOXIC_DOCUMENTS))
        .where(F.col("toxic") > 4 * F.col("clean"))
        .orderBy(F.desc("toxic"), "term")
        .limit(MAX_TERMS)
        .collect()
    ]
    unlabelled = (
        hashed_sample(rows, F.col("doc_id"), SAMPLE_UNLABELLED, docs.count())
        .join(known.select("doc_id"), "doc_id", "left_anti")
        .select("text", F.lit(-1).alias("toxic"))
    )
    both = sample.select("text", "toxic").union(unlabelled)
    voted = _votes(both, terms).groupBy("terms", "votes", "toxic").count().toArrow()
    votes, toxic, n = (voted[c].to_numpy() for c in ("votes", "toxic", "count"))
    voters = len(_voters(terms)) + len(PATTERNS)
    if not len(votes):
        return ToxicityModel({}, 0.0, LabelModel({}, np.zeros((2, voters)), []))
    model = fit_labels(votes, toxic, n.astype(float), voters)
    target = np.array([model.posterior[v] for v in votes.tolist()])
    weights, bias = fit_classifier(voted["terms"].to_pylist(), target, n)
    return ToxicityModel(weights, bias, model)


def fit_classifier(
    terms: list[list[str]], target: np.ndarray, documents: np.ndarray, penalty: float = 0.3
) -> tuple[dict[str, float], float]:
    """Logistic regression on the presence of terms, with probabilities as targets (Newton's
    method with a quadratic penalty on the weights)."""
    names = sorted(set().union(*terms))
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(terms), len(names) + 1))
    x[:, -1] = 1
    for row, own in zip(x, terms):
        row[[place[t] for t in own]] = 1
    ridge = np.full(x.shape[1], penalty)
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (documents * (p - target)) + ridge * weights
        curve = (x * (documents * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x
        weights -= np.linalg.solve(curve + np.diag(ridge), slope)
    return dict(zip(names, weights.tolist())), float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, ...): the classifier's probability
    that the whole text is toxic. Null and empty texts have no terms and get the base score."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = [sum(map(weights.__getitem__, terms_of(t.as_py()) & weights.keys())) for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -30, 30))))

    return docs.select("doc_id", score(F.col("text").cast("string")).alias("score"))
