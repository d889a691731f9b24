"""Vector codes against plain product quantization over small tables with odd rows."""

from __future__ import annotations

import numpy as np

from orderlens.llm import vector_codes

VECTORS = "vec_id long, embedding array<double>, label string, code int"


def _plain(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codebooks, codes and errors by comparing every part with every entry."""
    points = np.floor(1024 * np.array(vectors)).astype(np.int64).reshape(len(vectors), 4, -1)
    books = points[:256].transpose(1, 0, 2).copy()
    for round_ in range(5):
        apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if round_ < 4:
            for part, at in np.ndindex(books.shape[:2]):
                if (own := points[codes[:, part] == at, part]).size:
                    books[part, at] = [sum(x) // len(x) for x in own.T.tolist()]
    return books, codes, apart.min(axis=2).sum(axis=1)


def test_codes_match_plain_quantization(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8))
    vectors = (centres[rng.integers(40, size=700)] + rng.normal(size=(700, 8)) * 0.1).round(3)
    vectors[300:320] = vectors[:20]
    vectors = vectors.tolist()
    rows = [(i, v, None if i % 7 == 0 else "ab"[i % 2], 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] + [0.5] * 7, [float("nan")] + [0.5] * 7, [float("inf")] * 8, [0.5] * 4]
    rows += [(1000 + i, v, "a", 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows[::-1], VECTORS).repartition(5)
    fitted = vector_codes.fit_codebooks(df)
    books, codes, errors = _plain(vectors)
    assert (fitted == books).all()
    got = {r["vec_id"]: r for r in vector_codes.encode_vectors(df, fitted).collect()}
    assert sorted(got) == list(range(700))
    assert [got[i]["code"] for i in range(700)] == [bytes(c.tolist()).hex() for c in codes]
    assert [got[i]["error"] for i in range(700)] == errors.tolist()
    of_label = {}
    for _, (i, _, label, _) in zip(errors, rows):
        of_label[label] = of_label.get(label, 0) + int(errors[i])
    assert all(got[i]["label_error"] == of_label[rows[i][2]] for i in range(700))


def test_codes_turn_back_into_near_vectors(spark):
    vectors = [[i / 8, -i / 4, 0.5, 1.0] for i in range(20)] * 2
    df = spark.createDataFrame([(i % 30, v, "a", 1) for i, v in enumerate(vectors)], VECTORS)
    books = vector_codes.fit_codebooks(df)
    codes = vector_codes.encode_vectors(df, books)
    assert codes.count() == 40
    decoded = vector_codes.decode_vectors(codes, books).select("decoded", "error").collect()
    assert sorted(r["decoded"] for r in decoded) == sorted(vectors)
    assert {r["error"] for r in decoded} == {0}


def test_no_usable_vector_gives_no_code(spark):
    for rows in ([], [(1, None, "a", 1), (2, [], None, 1)]):
        df = spark.createDataFrame(rows, VECTORS)
        assert vector_codes.encode_vectors(df, vector_codes.fit_codebooks(df)).count() == 0
