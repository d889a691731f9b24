"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random

from orderlens.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced code point apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return rows


def _grouped(spark, words: dict[str, int]) -> dict[str, tuple]:
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = spelling_variants.group_variants(df).collect()
    assert len(rows) == len(words)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("abqrxéÿ") for _ in range(rng.randint(7, 11)))
        words[word] = 10 ** rng.randint(1, 5)
        for _ in range(8):
            i, c = rng.randrange(len(word)), rng.choice("abqé")
            word = rng.choice([word[:i] + c + word[i:], word[:i] + c + word[i + 1 :], word[:i] + word[i + 1 :]])
            if len(word) >= 7:
                words.setdefault(word, rng.choice([2, 2, 3, 20, 300]))
    words |= {"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 400, "abababa": 5, "bababab": 5}
    words |= {"long" * 3000: 2, "long" * 3000 + "s": 50}
    want = _plain(words)
    assert sum(row[0] is not None for row in want.values()) > 50
    assert _grouped(spark, words) == want
    # Large groups are searched in slices, and many tasks share the words.
    monkeypatch.setattr(spelling_variants, "WORDS_PER_SLICE", 3)
    monkeypatch.setattr(spelling_variants, "WORDS_PER_PART", 40)
    monkeypatch.setattr(spelling_variants, "WORDS_AT_ONCE", 5)
    assert _grouped(spark, words) == want


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Letters LETTERS lÉtters", "letters, short letter5", None, "", "lÉtters×", "létters-letters"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = dict(map(tuple, spelling_variants.count_words(df).collect()))
    assert got == {"letters": 4}
    long = spark.createDataFrame([("letters " * 200_000 + "x" * 100_000,)], "text string")
    assert dict(map(tuple, spelling_variants.count_words(long).collect())) == {"letters": 200_000}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants.group_variants(spelling_variants.count_words(empty)).count() == 0
