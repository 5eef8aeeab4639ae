"""Exact top-k search by a Voronoi join: whole cells are ruled out by bounds.

Some vectors serve as pivots, more in a larger table; every vector belongs to the cell of its nearest
pivot. Per cell a summary is kept: its size and its radius. For a query the summaries bound its scores with all vectors
of a cell from both sides. Cells that surely hold enough good vectors give a least score, and only
cells that can reach it get a copy of the query. A large cell, say one around a vector that a third of
all rows share, is split into blocks, and so are the queries that need a cell. A task compares one
block of vectors with one block of queries, so its memory does not grow with the table. It finds the
best of its own vectors, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pivots grow with the square root of the table, within these bounds; the driver and all tasks hold them.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
# Distances that a task holds at once.
DISTANCES = 1 << 20
BLOCK_ROWS = 20000
EXACT = 2.0**53  # up to here sums of whole numbers are exact in floating point


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exactly."""
    most = np.abs(left).max(initial=0).astype(float) * np.abs(right).max(initial=0) * left.shape[1]
    if most < EXACT:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def pivots_for(rows: int) -> int:
    """Number of pivots for a table: smaller cells have tighter bounds, so fewer copies are needed."""
    return min(max(isqrt(rows) // 8, FEWEST_PIVOTS), MOST_PIVOTS)


def _equal_lengths(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """``(length, rows, vectors)`` per length of vector, in parts small enough for ``width`` distances a row."""
    sizes = batch.column(1).value_lengths().to_numpy()
    step = max(DISTANCES // width, 1)
    for d in np.unique(sizes):
        alike = batch.filter(pa.array(sizes == d))
        for a in range(0, len(alike), step):
            part = alike.slice(a, step)
            yield d, part, _matrix(part.column(1)).astype(float)


def best_in_block(key, data: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, ties to the smaller id."""
    out: list[list[np.ndarray]] = [[], [], []]
    if data.num_rows and queries.num_rows:
        data = data.sort_by("id")
        ids, vectors = data["id"].to_numpy(), _matrix(data["vector"])
        names, wanted = queries["query"].to_numpy(), _matrix(queries["wanted"])
        for a in range(0, len(names), 256):
            scores = _products(wanted[a:a + 256], vectors)
            for name, row in zip(names[a:a + 256], scores):
                fit = np.flatnonzero(ids != name)
                if len(fit) > k:
                    fit = fit[row[fit] >= np.partition(row[fit], -k)[-k]]
                top = fit[np.argsort(-row[fit], kind="stable")[:k]]
                for part, values in zip(out, (np.full(len(top), name), ids[top], row[top])):
                    part.append(values)
    flat = [np.concatenate([np.zeros(0, np.int64), *part]) for part in out]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), flat)))


def top_k(vectors: DataFrame, every: int, k: int, pivots: int | None = None,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest inner
    product with each query, all if there are fewer; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows whose
    ``vec_id`` is divisible by ``every`` are the queries. A query does not find itself. Rows without an id or vector, or with a null
    in it, take no part; rows that share an id count once, with the smallest vector; vectors of
    different lengths do not meet. An empty table gives no rows. ``pivots`` is the number of pivots for each
    length of vector; by default it follows from the number of rows.
    """
    usable = vectors.where("vec_id is not null and vector is not null and size(vector) > 0 "
                           "and not exists(vector, x -> x is null)")
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.col("vector").cast("array<long>")).alias("vector")).checkpoint()
    pivots = pivots or pivots_for(rows.count())
    # Per length a bounded number of pivots, the same in every run.
    order = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("id"), "id")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= pivots)
    centre: dict[int, np.ndarray] = {}
    for r in chosen.select(F.size("vector").alias("d"), "vector").collect():
        centre.setdefault(r["d"], []).append(r["vector"])
    centre = {d: np.array(v, dtype=float) for d, v in centre.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, part, x in _equal_lengths(batch, pivots):
                far = np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * x @ centre[d].T + (centre[d]**2).sum(1), 0))
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(x), d, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(far[np.arange(len(x)), cell])], names=["id", "vector", "d", "cell", "far"])

    placed = rows.mapInArrow(assign, "id long, vector array<long>, d int, cell int, far double")
    # One row per cell: the number of pivots bounds it.
    summary = {(r["d"], r["cell"]): (r["n"], r["far"]) for r in placed.groupBy("d", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect()}
    blocks = {key: ceil(n / block_rows) for key, (n, _) in summary.items()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, part, x in _equal_lengths(batch, pivots):
                cells = np.array([c for size, c in summary if size == d])
                count, radius = np.array([summary[d, c] for c in cells]).T
                # A hair wider than computed, against rounding.
                slack = np.sqrt((x**2).sum(1))[:, None] * (radius * (1 + 1e-9) + 1e-6) + 1e-6
                middle = x @ centre[d][cells].T
                low, high = middle - slack, middle + slack
                ranked = np.argsort(-low, axis=1)
                enough = np.cumsum(count[ranked], axis=1) > k  # one more, as it may hold the query
                last = np.where(enough.any(axis=1), enough.argmax(axis=1), len(cells) - 1)
                least = low[np.arange(len(x)), ranked[np.arange(len(x)), last]]
                least[~enough.any(axis=1)] = -np.inf
                row, cell = np.nonzero(high >= least[:, None])
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.full(len(row), d, np.int32)),
                     pa.array(cells[cell].astype(np.int32))], names=["query", "wanted", "size", "place"])

    spread_out = rows.where(F.col("id") % every == 0).mapInArrow(
        spread, "query long, wanted array<long>, size int, place int")
    query_blocks = {(r["size"], r["place"]): ceil(r["n"] / block_rows) for r in spread_out.groupBy(
        "size", "place").agg(F.count(F.lit(1)).alias("n")).collect()}

    def number_of(per_cell: dict[tuple[int, int], int], d: str, cell: str) -> Column:
        """The cell's number of blocks; one where none is listed."""
        several = [F.lit(x) for (size, c), n in per_cell.items() if n > 1 for x in (size * pivots + c, n)]
        return F.coalesce(F.create_map(*several)[F.col(d) * pivots + F.col(cell)], F.lit(1)) if several else F.lit(1)

    def own(name: str, n: Column) -> Column:
        return F.pmod(F.xxhash64(name), n).cast("int")

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    # Every block of vectors meets every block of queries of its cell.
    n_data, n_queries = number_of(blocks, "d", "cell"), number_of(query_blocks, "d", "cell")
    data = placed.select("id", "vector", "d", "cell", own("id", n_data).alias("block"), each(n_queries).alias("turn"))
    n_data, n_queries = number_of(blocks, "size", "place"), number_of(query_blocks, "size", "place")
    queries = spread_out.select("query", "wanted", "size", "place", each(n_data).alias("part"),
                                own("query", n_queries).alias("series"))
    best = data.groupBy("d", "cell", "block", "turn").cogroup(
        queries.groupBy("size", "place", "part", "series")).applyInArrow(
        lambda key, left, right: best_in_block(key, left, right, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
