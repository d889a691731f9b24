"""Near-duplicate vectors by an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import hashed_sample
from orderlens.operators.components import connected_components
from orderlens.session import saved

MIN_COSINE = 0.93
#: Vectors that the codebooks are fitted on (a bound up to chance).
SAMPLE_VECTORS = 10_000
#: Share of the pairs at the least cosine whose cells the traversal must reach.
TARGET_RECALL = 0.999
#: Vectors in a cell of the grid, on average over all labels, and at most in a block of a cell.
VECTORS_PER_CELL, VECTORS_PER_BLOCK = 2048, 512


class MultiIndex(NamedTuple):
    """A codebook for each half of a vector, and how far the traversal of the grid goes."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest codewords in both halves."""
        half = unit.shape[1] // 2
        return _nearest(unit[:, :half], self.first) * len(self.second) + _nearest(
            unit[:, half:], self.second
        )

    def cells_near(self, vector: np.ndarray) -> list[int]:
        """Cells in the order of their distance from ``vector``, as far beyond the nearest as the
        index reaches.

        Codewords of each half are sorted by distance; the walk keeps the next candidate of each
        row of the grid and takes the nearest of them, so no cell beyond the reach is visited.
        """
        half = len(vector) // 2
        rows = ((self.first - vector[:half]) ** 2).sum(axis=1)
        columns = ((self.second - vector[half:]) ** 2).sum(axis=1)
        row_order, column_order = rows.argsort(kind="stable"), columns.argsort(kind="stable")
        found, place = [], np.zeros(len(rows), np.int64)
        rows, ends = rows[row_order], np.append(columns[column_order], np.inf)
        limit = rows[0] + ends[0] + self.reach
        while True:
            ahead = rows + ends[place]
            nearest = int(ahead.argmin())
            if ahead[nearest] > limit:
                return found
            column = column_order[place[nearest]]
            found.append(int(row_order[nearest] * len(self.second) + column))
            place[nearest] += 1


def _nearest(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((codebook**2).sum(axis=1) - 2 * points @ codebook.T).argmin(axis=1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters (fewer if there are fewer different points)."""
    points = np.unique(points, axis=0)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(15):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_index(unit: np.ndarray, size: int, min_cosine: float = MIN_COSINE) -> MultiIndex:
    """Codebooks of ``size`` codewords per half, fitted on the rows of ``unit``.

    The reach is measured: every vector is paired with one at exactly the least cosine in a
    random direction, and the walk must reach the cells of the target share of these pairs.
    """
    rng = np.random.default_rng(0)
    half = unit.shape[1] // 2
    index = MultiIndex(
        _codebook(unit[:, :half], size, rng), _codebook(unit[:, half:], size, rng), 0.0
    )
    away = rng.normal(size=unit.shape)
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    other = index.cells(min_cosine * unit + (1 - min_cosine**2) ** 0.5 * away)

    def apart(cells: np.ndarray) -> np.ndarray:
        one, two = np.divmod(cells, len(index.second))
        centres = np.concatenate([index.first[one], index.second[two]], axis=1)
        return ((unit - centres) ** 2).sum(axis=1)

    beyond = apart(other) - apart(index.cells(unit))
    return index._replace(reach=float(np.quantile(beyond, TARGET_RECALL)) + 1e-9)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of vectors as unit vectors in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(column), width))
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    if (lengths == width).all():
        out[:] = flat[offsets[0] : offsets[-1]].reshape(-1, width)
    else:
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            out[i, : end - start] = flat[start:end]
    scale = np.abs(out).max(axis=1, keepdims=True)
    out /= np.where(scale > 0, scale, 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _usable(vector: Column) -> Column:
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _links_of_blocks(a: pa.StructScalar, b: pa.StructScalar, same: bool, width: int, cosine: float):
    """For two blocks: ids with the number of vectors linked to each, and the smallest id tied to
    it by these links. At most one row per vector comes out, however many pairs there are."""
    ids = [np.array(x["id"].as_py()) for x in (a, b)]
    sizes = [np.array(x["copies"].as_py()) for x in (a, b)]
    left, right = (_matrix(x["vector"].values, width) for x in (a, b))
    linked = left @ right.T >= cosine
    if same:
        np.fill_diagonal(linked, False)
        linked = np.triu(linked)
    rows, columns = np.nonzero(linked)
    if not len(rows):
        return None
    n = [linked @ sizes[1], linked.T @ sizes[0]]
    least = [ids[0].copy(), ids[1].copy()]
    while True:
        before = least[0].copy(), least[1].copy()
        np.minimum.at(least[0], rows, least[1][columns])
        np.minimum.at(least[1], columns, least[0][rows])
        if same:
            least[0] = least[1] = np.minimum(*least)
        if (before[0] == least[0]).all() and (before[1] == least[1]).all():
            break
    id_, count, low = (np.concatenate(x) for x in (ids, n, least))
    return id_[count > 0], count[count > 0], low[count > 0]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. Vectors with equal labels
    that are not null link at a cosine of at least ``min_cosine`` in double precision, if they
    are equally long. Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable, ``kept`` marks the one vector that represents it.

    Equal vectors are one entry of the index. Each vector is sent to the cells that its walk visits
    and compared there with blocks of their vectors; a full cell is several blocks, so no task
    needs all vectors of a cell, and the rows that leave a comparison grow with the vectors, not
    the pairs. Repeated rows are vectors of their own.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", vector.alias("vector"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    entries = saved(
        rows.where(usable & F.col("vec_id").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    links, parts = _linked(entries, min_cosine)
    classes = (
        entries.join(links, "id", "left")
        .join(parts, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("class_label"),
            F.col("vector").alias("class_vector"),
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("class_label")) & (F.col("vector") == F.col("class_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, same & F.col("vec_id").isNotNull(), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _linked(entries: DataFrame, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """(id, n) of the entries with links, and their connected components."""
    total, width = entries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    sample = hashed_sample(entries, F.col("id"), SAMPLE_VECTORS, total).select("vector").toArrow()
    column = sample["vector"].combine_chunks()
    unit = _matrix(column, width) if len(column) else np.ones((1, width or 2))
    index = fit_index(unit, max(2, round((total / VECTORS_PER_CELL) ** 0.5)), min_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"), width)) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.int64())], [*batch.schema.names, "cell"]
            )

    keys = ["label", "length", "cell"]
    label, vector = (entries.schema[c].dataType.simpleString() for c in ("label", "vector"))
    placed = saved(
        entries.select("label", F.size("vector").alias("length"), "id", "copies", "vector").mapInArrow(
            place, f"label {label}, length int, id bigint, copies bigint, vector {vector}, cell bigint"
        )
    )
    sizes = saved(placed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / VECTORS_PER_BLOCK).alias("parts")))
    columns = ["id", "copies", "vector"]
    blocks = saved(
        placed.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .groupBy(*keys, "part")
        .agg(F.collect_list(F.struct(*columns)).alias("entries"))
        .select(*keys, "part", F.struct(*[F.col(f"entries.{c}").alias(c) for c in columns]).alias("block"))
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every cell with a higher number, one row with the vectors of a batch that visit it."""
        for batch in batches:
            unit = _matrix(batch.column("vector"), width) if len(batch) else []
            own = batch.column("cell").to_pylist()
            rows = [(i, c) for i, x in enumerate(unit) for c in index.cells_near(x) if c > own[i]]
            if not rows:
                continue
            at, cell = np.array(rows, np.int64).T
            label_code = batch.column("label").dictionary_encode().indices.to_numpy()[at]
            length = batch.column("length").to_numpy()[at]
            order = np.lexsort((cell, length, label_code))
            group = np.stack([label_code, length, cell])[:, order]
            first = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
            bounds = pa.array(np.append(first, len(order)), pa.int32())
            taken = batch.take(pa.array(at[order]))
            yield pa.RecordBatch.from_arrays(
                [
                    taken.column("label").take(pa.array(first)),
                    taken.column("length").take(pa.array(first)),
                    pa.array(cell[order][first]),
                    pa.StructArray.from_arrays(
                        [pa.ListArray.from_arrays(bounds, taken.column(c)) for c in columns], columns
                    ),
                ],
                [*keys, "a"],
            )

    visitors = placed.mapInArrow(
        visit,
        f"label {label}, length int, cell bigint, "
        f"a struct<id: array<bigint>, copies: array<bigint>, vector: array<{vector}>>",
    )
    across = visitors.join(blocks, keys).select("a", F.col("block").alias("b"), F.lit(False).alias("same"))
    others = blocks.select(*keys, F.col("part").alias("other_part"), F.col("block").alias("b"))
    within = (
        blocks.join(others, keys)
        .where("part <= other_part")
        .select(F.col("block").alias("a"), "b", (F.col("part") == F.col("other_part")).alias("same"))
    )
    pairs = across.union(within)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two, same in zip(*batch.columns):
                found = _links_of_blocks(one, two, same.as_py(), width, min_cosine)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.astype(np.int64)) for x in found], ["id", "n", "low"]
                    )

    found = saved(pairs.mapInArrow(compare, "id bigint, n bigint, low bigint"))
    return found.groupBy("id").agg(F.sum("n").alias("n")), connected_components(
        found.select("id", "low")
    )
