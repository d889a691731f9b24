"""Short codes for vectors: product quantization in whole numbers, with exact nearest entries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import saved

#: Components become whole multiples of 1/1024.
SCALE = 1024
#: Scaled components are held within this range, so that sums of squares stay exact in 64 bits.
MAX_COMPONENT = 1 << 26
PARTS, ENTRIES, ROUNDS = 4, 256, 4


class Codebook:
    """The entries for one part of the vectors, each with all others sorted by distance."""

    def __init__(self, entries: np.ndarray):
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.entries = entries
        self.order = apart.argsort(axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point (ties: the first) and its squared distance.

        Each point walks along the neighbours of its best entry so far, nearest first. A better
        entry moves it to that entry's own list; entries seen before are marked and not compared
        again. Once neighbours are more than twice as far from the entry as the point is, the
        triangle inequality rules out all that follow. All points of a batch walk at once.
        """
        rows = np.arange(len(points))
        at, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        best = ((points - self.entries[at]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[rows, at] = True
        walking = rows
        while len(walking := walking[place[walking] < len(self.entries)]):
            here, step = at[walking], place[walking]
            within = self.apart[here, step] <= 4 * best[walking]
            walking, other = walking[within], self.order[here, step][within]
            place[walking] += 1
            new = ~seen[walking, other]
            point, other = walking[new], other[new]
            seen[point, other] = True
            distance = ((points[point] - self.entries[other]) ** 2).sum(axis=1)
            better = (distance < best[point]) | ((distance == best[point]) & (other < at[point]))
            point = point[better]
            at[point], best[point], place[point] = other[better], distance[better], 0
        return at, best


def _usable(vector: Column, length: Column) -> Column:
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vector.isNotNull() & (F.size(vector) == length) & finite


def _parts(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as whole numbers, by row, part and place within the part."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    scaled = np.clip(np.floor(flat * SCALE), -MAX_COMPONENT, MAX_COMPONENT)
    return scaled.astype(np.int64).reshape(-1, PARTS, length // PARTS)


def _improved(rows: DataFrame, length: int, entries: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean, rounded down, of the parts nearest to it.

    Each task sends the sums of its own parts; what reaches the driver is as large as the
    codebooks, however many vectors there are.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        total, n = np.zeros_like(entries), np.zeros_like(entries)
        for batch in batches:
            points = _parts(batch.column("vector"), length)
            for part, book in enumerate(books):
                nearest, _ = book.nearest(points[:, part])
                np.add.at(total[part], nearest, points[:, part])
                n[part] += np.bincount(nearest, minlength=len(book.entries))[:, None]
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.ravel()[used]), pa.array(n.ravel()[used])],
            ["component", "total", "n"],
        )

    summed = (
        rows.select("vector")
        .mapInArrow(sums, "component bigint, total bigint, n bigint")
        .groupBy("component")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    improved = entries.copy()
    improved.ravel()[summed["component"].to_numpy()] = (
        summed["total"].to_numpy() // summed["n"].to_numpy()
    )
    return improved


def codebooks_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id, embedding) as whole numbers by part, entry and place.

    They start as the parts of the 256 usable vectors with the smallest ids (of fewer, all; of
    rows that share an id, the smaller vector first; rows without an id come last) and take four
    rounds of improvement over all vectors. The vector of the smallest id sets the length; others
    are left out, as are nulls and vectors with null or non-finite components. Without any usable
    vector the codebooks are empty.
    """
    vector, last = F.col("embedding").cast("array<double>"), F.lit((1 << 63) - 1)
    rows = vectors.select(F.coalesce(F.col("vec_id").cast("bigint"), last).alias("vec_id"), vector.alias("vector"))
    usable = rows.where(_usable(F.col("vector"), F.size("vector")) & (F.size("vector") > 0))
    first = usable.agg(F.min(F.struct("vec_id", F.size("vector")))).first()[0]
    if first is None:
        return np.zeros((PARTS, 0, 0), np.int64)
    length = first[1]
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    rows = rows.where(_usable(F.col("vector"), F.lit(length)))
    start = rows.orderBy("vec_id", "vector").limit(ENTRIES).toArrow()
    entries = _parts(start["vector"].combine_chunks(), length).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        entries = _improved(rows, length, entries)
    return entries


def encode_vectors(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error, label_error) for the usable rows of ``vectors`` (vec_id,
    embedding, label).

    ``code`` has two hex digits for the nearest entry of each part, ``error`` is the sum of their
    squared distances in whole numbers, ``label_error`` the sum of errors over all rows with an
    equal label (nulls together). Rows are left out if their vector is null, holds null or
    non-finite components or is not as long as the codebooks. Repeated rows stay.
    """
    length = entries.shape[0] * entries.shape[2]
    label = vectors.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        for batch in batches:
            points = _parts(batch.column("vector"), length)
            found = [book.nearest(points[:, part]) for part, book in enumerate(books)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([code.tobytes().hex() for code in codes], pa.string()),
                    pa.array(sum(distance for _, distance in found)),
                ],
                ["vec_id", "label", "code", "error"],
            )

    vector = F.col("embedding").cast("array<double>")
    coded = saved(
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", vector.alias("vector"))
        .where(_usable(F.col("vector"), F.lit(length)) & F.lit(length > 0))
        .mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint")
    )
    totals = saved(
        coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    )
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def decode_vectors(codes: DataFrame, entries: np.ndarray) -> DataFrame:
    """``codes`` (code, ...) with the approximate vector of each code in a column ``decoded``,
    which replaces one of that name. Null codes give null."""

    @F.arrow_udf("array<double>")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if code is None
                else np.concatenate([part[i] for part, i in zip(entries, bytes.fromhex(code))]) / SCALE
                for code in column.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    return codes.withColumn("decoded", decoded("code"))
