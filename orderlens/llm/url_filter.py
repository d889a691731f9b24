"""Exact allow and block decisions for page addresses, from rules and a cascade of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import saved

#: All filters of a cascade travel to every executor; a list that needs more is refused.
MAX_CASCADE_BYTES = 256 << 20
#: Share of the other keys that the first filter lets through, and later filters.
FIRST_FALSE_SHARE, NEXT_FALSE_SHARE = 0.1, 0.5


class Rule(NamedTuple):
    """Allow or block a host and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class Filter(NamedTuple):
    words: np.ndarray
    hashes: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower
    case) and path (up to ``?``, ``#`` or the end). Both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        found = F.when(fits, value).otherwise(found)
    return found


def _places(first: np.ndarray, second: np.ndarray, level: int, i: int, bits: int) -> np.ndarray:
    """The i-th bit of each key in the filter of a level, from the key's two 64-bit hashes."""
    mixed = first + second * np.uint64(2 * (level * 64 + i) + 1)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(bits)


def _contains(first: np.ndarray, second: np.ndarray, level: int, one: Filter) -> np.ndarray:
    hit = np.ones(len(first), bool)
    for i in range(one.hashes):
        place = _places(first, second, level, i, 64 * len(one.words))
        word = one.words[(place >> np.uint64(6)).astype(np.int64)]
        hit &= (word >> (place & np.uint64(63))) & np.uint64(1) == 1
    return hit


def _hashes(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _in_filter(level: int, one: Filter, first: Column, second: Column) -> Column:
    @F.arrow_udf(T.BooleanType())
    def contained(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_contains(_hashes(a), _hashes(b), level, one))

    return contained(first, second)


def _filter_of(keys: DataFrame, n: int, level: int, false_share: float, free_bytes: int) -> Filter:
    """A Bloom filter of ``keys`` (a, b): tasks turn keys into bits, which are merged by word."""
    words = math.ceil(n * -math.log(false_share) / math.log(2) ** 2 / 64) + 1
    if 8 * words > free_bytes:
        raise ValueError(
            f"filter {level + 1} of {n} keys takes the cascade beyond {MAX_CASCADE_BYTES} bytes"
        )
    hashes = max(1, round(-math.log2(false_share)))

    def bits(batches):
        for batch in batches:
            a, b = _hashes(batch.column(0)), _hashes(batch.column(1))
            place = np.concatenate([_places(a, b, level, i, 64 * words) for i in range(hashes)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((place >> np.uint64(6)).astype(np.int64)),
                    pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64)),
                ],
                ["word", "bits"],
            )

    merged = keys.select("a", "b").mapInArrow(bits, "word bigint, bits bigint")
    table = merged.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(words, np.uint64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return Filter(out, hashes)


def build_cascade(keys: DataFrame) -> list[Filter]:
    """Filters that tell listed keys from all others of ``keys`` (key string, listed boolean).

    ``keys`` must hold every key that will be looked up. The first filter holds the listed keys,
    the second the others that pass the first, the third the listed keys that pass the second,
    and so on until none passes wrongly. A key that occurs as listed and not listed is listed.
    Raises ValueError if all filters together exceed ``MAX_CASCADE_BYTES``.
    """
    sides = saved(
        keys.where("key is not null")
        .groupBy("key")
        .agg(F.bool_or(F.coalesce("listed", F.lit(False))).alias("listed"))
        .select(F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit(1)).alias("b"), "listed")
    )
    held, others = sides.where("listed"), sides.where("not listed")
    cascade: list[Filter] = []
    while n := held.count():
        level = len(cascade)
        share = NEXT_FALSE_SHARE if level else FIRST_FALSE_SHARE
        free_bytes = MAX_CASCADE_BYTES - sum(one.words.nbytes for one in cascade)
        one = _filter_of(held, n, level, share, free_bytes)
        cascade.append(one)
        held, others = others.where(_in_filter(level, one, F.col("a"), F.col("b"))), held
        if level % 4 == 3:
            held, others = saved(held), saved(others)
    return cascade


def is_listed(key: Column, cascade: list[Filter]) -> Column:
    """Whether the cascade lists the key: the first filter that lacks it decides."""
    if not cascade:
        return F.lit(False)

    @F.arrow_udf(T.BooleanType())
    def listed(a: pa.Array, b: pa.Array) -> pa.Array:
        first, second = _hashes(a), _hashes(b)
        passing, answer = np.ones(len(first), bool), np.zeros(len(first), bool)
        for level, one in enumerate(cascade):
            passing &= _contains(first, second, level, one)
            answer[passing] = level % 2 == 0
        return pa.array(answer)

    return listed(F.xxhash64(key), F.xxhash64(key, F.lit(1)))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], listed: Column) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, ...).

    The longest fitting rule decides. Other addresses are blocked if their host is listed:
    ``listed`` is a condition on the column ``host``, evaluated once per distinct host; its
    outcome is encoded in a filter cascade over all hosts of the table, which answers for every
    page without a join. Null addresses and those without ``://`` have host "" and are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    cascade = build_cascade(
        parts.select("host").distinct().select(F.col("host").alias("key"), listed.alias("listed"))
    )
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    default = F.when(is_listed(F.col("host"), cascade), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", default).alias("verdict"),
    )
