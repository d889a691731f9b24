"""Deduplication operators against brute force over small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from pyspark.sql import functions as F

from orderlens.llm import embedding_dedup, line_dedup, simhash_dedup
from orderlens.operators import components

DOCS = "doc_id long, text string, row string, fingerprint int"


def _components(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(200)) for _ in range(6)]
    texts = [*base, *(t + " end" for t in base), base[0], None, "", " \t\n", "One", "one", "one two", "É é"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = [_plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in rows for j in rows if (prints[i[0]] ^ prints[j[0]]).bit_count() <= 2]
    want = _components(len(rows), [(i[0], j[0]) for i, j in links])
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(want))
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == dict(enumerate(prints))


def test_one_row_of_each_group_stays(spark):
    """Repeated rows leave one; an id used for two different texts keeps both."""
    text, other = (" ".join(f"{c}{i}" for i in range(400)) for c in "ab")
    rows = [
        (5, text, "x", 1),
        (5, text, "x", 1),
        (7, text + " end", "x", 1),
        (5, other, "x", 1),
        (9, None, "x", 1),
        (None, "", "x", 1),
        (None, "text without an id", "x", 1),
        (None, "text without an id", "x", 1),
    ]
    left = simhash_dedup.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "row", "fingerprint"]
    want = [rows[0], rows[3], rows[4], rows[6]]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def test_grid_finds_every_pair_within_two_bits_once(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1, 2**63}
    for p in list(prints):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(3)}
    prints = sorted(p - 2**64 if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = sorted(tuple(sorted(r)) for r in simhash_dedup.near_links(df).collect())
    want = [
        (a, b)
        for i, a in enumerate(prints)
        for b in prints[i + 1 :]
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert got == want


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    near = base[:30] + rng.normal(size=(30, 8)) * 0.2
    vectors = [*np.concatenate([base, near, base[:5], 2 * base[5:8]]).tolist()]
    vectors += [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    labels = [i % 2 for i in range(len(vectors))]
    labels[3] = None
    rows = list(zip(range(len(vectors)), vectors, labels))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    links = []
    for i, a, la in rows[:98]:
        for j, b, lb in rows[:98]:
            if i != j and la is not None and la == lb:
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links.append((i, j))
    assert [got[i]["n_links"] for i in range(len(rows))] == [
        sum(a == i for a, _ in links) for i in range(len(rows))
    ]
    want = _components(len(rows), links)
    assert [got[i]["component_id"] for i in range(len(rows))] == want
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_full_cells_are_compared_whole(spark, monkeypatch):
    """Cells of the grid with many blocks lose no link."""
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 5)
    rng = np.random.default_rng(4)
    vectors = np.ones(8) + rng.normal(size=(400, 8)) * 0.3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        [(i, v, "a") for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label string"
    )
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    want = (unit @ unit.T >= embedding_dedup.MIN_COSINE).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()


def test_repeated_passages_are_cut_but_the_first(spark):
    long_line = " ".join(f"word{i}" for i in range(60))
    lines = [f"line {i} of a passage shared by texts" for i in range(12)]
    rows = [
        (1, "\n".join(["alpha", long_line, "beta"]), "x", 1),
        (2, "\n".join(["gamma", long_line, "delta"]), "x", 1),
        (3, "\n".join(["own start", *lines, "own end"]), "x", 1),
        (4, "\n".join(["other start", "and more", *lines, "other end"]), "x", 1),
        (5, None, "x", 1),
        (6, "", "x", 1),
        (None, long_line, "x", 1),
        (1, "\n".join(["alpha", long_line, "beta"]), "x", 1),
    ]
    out = line_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS))
    assert out.columns == ["doc_id", "text", "row", "fingerprint", "chunks_removed"]
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.count() == len(rows)
    assert got[1] == rows[0][1] and got[3] == rows[2][1]
    assert got[2] == "gamma\ndelta" and got[5] is None and got[6] == "" and got[None] == ""
    assert got[4].startswith("other start") and got[4].endswith("other end")
    assert sum(line in got[4] for line in lines) < len(lines) / 2


def test_short_passages_of_short_lines_are_cut_whole(spark):
    """Passages of 50 words and more go whatever surrounds them; a text never loses its only copy."""
    rows, want = [], {}
    for i in range(20):
        sizes = [(20, 20, 20), (40, 40, 5), (5, 30, 10, 10), (45, 5)][i % 4]
        passage = [" ".join(f"p{i}.{j}.{k}" for k in range(n)) for j, n in enumerate(sizes)]
        first = "\n".join([f"start {i}", *passage, f"end {i}"])
        rows += [(i, first, "x", 1), (100 + i, "\n".join([f"other {i}", *passage, f"close {i}"]), "x", 1)]
        want |= {i: first, 100 + i: f"other {i}\nclose {i}"}
    line = "ten words that one text has again and again here"
    rows.append((200, "\n".join([line] * 12), "x", 1))
    want[200] = "\n".join([line] * 5)
    rows += [(None, rows[0][1] + " more", "x", 1), (201, "\n" * 120, "x", 1)]
    want |= {None: "end 0 more", 201: "\n" * 120}
    out = line_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    got = {r["doc_id"]: r["text"] for r in out}
    assert got == want


def test_indented_and_aligned_lines_stay(spark):
    """Runs of spaces are not words: code and tables that share lines keep all of them."""
    shared = [" " * 60 + "}", "    return " + " " * 70 + "value", "|" + " " * 80 + "|"]
    rows = [(i, "\n".join([f"def f{i}():", *shared, f"end {i}"]), "x", 1) for i in range(4)]
    out = line_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {r[0]: r[1] for r in rows}


def test_passages_are_compared_by_their_bytes(spark, monkeypatch):
    """An equal hash alone never cuts a passage."""
    monkeypatch.setattr(line_dedup, "HASH_BITS", 0)
    rows = [(i, f"start {i}\n" + " ".join(f"{i}.{k}" for k in range(60)), "x", 1) for i in range(6)]
    out = line_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {r[0]: r[1] for r in rows}


def test_texts_without_repeated_passages_are_not_moved(spark):
    texts = spark.range(20_000).selectExpr("id as doc_id", "xxhash64(id) as text_key", "'x' as text")
    spans = texts.where("doc_id % 100 = 7").selectExpr("doc_id as span_id", "text_key as span_key")
    moved = {r.doc_id for r in line_dedup.texts_of(texts, spans).collect()}
    assert moved >= set(range(7, 20_000, 100))
    assert len(moved) < 220


def test_a_node_with_very_many_links_is_split(spark):
    """The join that follows the smallest neighbours is split where one node has most links."""
    low = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        edges = spark.range(1, 60_000).select(
            F.col("id").alias("high"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") - 1).alias("low")
        ).repartition(12)
        tied = components._tie_larger(edges)
        assert tied.count() > 0
        tied.collect()
        assert "skew=true" in tied._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
