"""Removal of repeated word sequences against counting every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from orderlens.llm import substring_dedup

DOCS = "doc_id long, text string, row string, n_words int"


def _plain(texts: list[str | None]) -> list[tuple[int, str]]:
    """Number of words and the words that stay, for every text."""
    words = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i : i + 35]) for i in range(len(w) - 34)] for w in words]
    count = Counter(x for own in windows for x in own)
    out = []
    for own, w in zip(windows, words):
        gone = {i + j for i, x in enumerate(own) if count[x] > 1 for j in range(35)}
        out.append((len(w), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def _texts() -> list[str | None]:
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join(rng.choice("a b c dd ée F F. the of").replace("d", str(rng.randrange(99))) for _ in range(n))

    shared = [words(n) for n in (34, 35, 36, 60, 200)]
    texts = [" ".join([words(rng.randrange(50)), rng.choice(shared), words(rng.randrange(50))]) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), "\t" + texts[1].replace(" ", " \n"), words(5000)]
    return [*texts, "same " * 34, "other " * 36, None, "", " \n", "one", shared[3] + " " + shared[3]]


def test_repeated_sequences_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHARS_PER_BUCKET", 3000)
    monkeypatch.setattr(substring_dedup, "SPELLED", 8)
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(7)
    out = substring_dedup.without_repeated_sequences(df)
    assert out.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    got = {r["doc_id"]: r for r in out.collect()}
    want = _plain(texts)
    assert [got[i]["n_words"] for i in range(len(texts))] == [n for n, _ in want]
    assert [got[i]["text"] or "" for i in range(len(texts))] == [kept for _, kept in want]
    assert all(r["n_removed"] == r["n_words"] - len((r["text"] or "").split(" ")) * bool(r["text"]) for r in got.values())
    assert got[texts.index(None)]["text"] is None


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text, "x", 1), (1, text, "x", 1), (None, text + " end", "x", 1), (None, "alone", "x", 1)]
    out = substring_dedup.without_repeated_sequences(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r["text"] for r in out) == ["", "", "alone", "end"]
    assert substring_dedup.without_repeated_sequences(spark.createDataFrame([], DOCS)).count() == 0


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_mixed", lambda values: values * np.uint64(0))
    ids = np.concatenate([np.arange(35), np.arange(35, 70), np.arange(35), np.arange(70, 105)])
    repeated, later = substring_dedup._repeats(ids, np.arange(4) * 35)
    assert repeated.tolist() == [True, False, True, False]
    assert later.tolist() == [False, False, True, False]


def test_windows_that_occur_once_are_not_moved(spark, monkeypatch):
    columns = ["doc_id", "text_key", "start", "length"]
    monkeypatch.setattr(substring_dedup, "_count", lambda moved: moved.select(columns))
    shared = [f"shared{i}" for i in range(40)]
    texts = [[f"own{i}x{j}" for j in range(200)] for i in range(40)]
    for i in (3, 30):
        texts[i][100:100] = shared
    docs = spark.createDataFrame([(i, " ".join(w), "x", 1) for i, w in enumerate(texts)], DOCS)
    moved = substring_dedup.repeated_spans(docs.repartition(5)).collect()
    assert {r["doc_id"] for r in moved} == {3, 30}
    assert all(100 - 35 < r["start"] and r["start"] + r["length"] < 140 + 35 for r in moved)
