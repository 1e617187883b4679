"""Exact top-k search by inner product, with queries and data grouped by Voronoi cells.

A few vectors serve as pivots, and every vector belongs to the cell of its
nearest pivot.

1. Each data cell is summarised by its rows closest to the pivot.  Scoring a
   query against all summaries gives it a floor: its k-th best partner scores
   at least that much.
2. Queries are grouped by cell as well.  A group with pivot ``p`` and radius
   ``r`` needs the data vector ``x`` only if ``p.x + r |x|``, the most that any
   of its queries can score with ``x``, reaches the group's lowest floor.  Only
   those rows are copied to the group.
3. Each group is solved locally, one slice of its data rows at a time, and the
   slices' best rows are merged.

Equal vectors score alike, so of any number of copies only the ones with the
smallest ids can be among the best k, and a query vector is solved once
however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialstar.llm.tables import slices, stored

#: Rows for each data cell, queries for each query group, and the most pivots that are used.
CELL_ROWS, GROUP_QUERIES, MOST_PIVOTS = 2_048, 1_024, 256
#: Data rows that a group compares at once.
SLICE_ROWS = 32_768
_LAST = np.iinfo("i8").max


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), "i8")
    out[np.arange(width) < lengths[:, None]] = values
    return out


def scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floating point only where that cannot round."""
    if not queries.size or not data.size:
        return np.zeros((len(queries), len(data)), "i8")
    most = float(np.abs(queries.astype("f8")).max()) * float(np.abs(data.astype("f8")).max())
    if most * data.shape[1] < 2**53:
        return (queries.astype("f8") @ data.T.astype("f8")).astype("i8")
    exact = queries.astype(object) @ data.T.astype(object)
    return np.clip(exact, -_LAST, _LAST).astype("i8")


def best_columns(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` largest values, ties to the smaller column."""
    if found.shape[1] > count:
        least = np.partition(found, -count, axis=1)[:, -count]
        row, column = np.nonzero(found >= least[:, None])
    else:
        row, column = np.nonzero(np.ones_like(found, bool))
    order = np.lexsort((column, -found[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _cell_of(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot and the distance to it."""
    squares = ((pivots**2).sum(1) - 2 * (vectors @ pivots.T)) + (vectors**2).sum(1)[:, None]
    cell = squares.argmin(1)
    return cell, np.sqrt(np.maximum(squares[np.arange(len(cell)), cell], 0))


def top_k(data: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: each query's ``k`` best partners in ``data``.

    Both tables hold an id and an array of integers; ``queries`` are rows of
    ``data``.  The score is the inner product, ranks count from 1, ties go to
    the smaller id (a null id comes last).  A query's own row is no partner,
    but other rows that share its id or its vector are.  Rows whose vector is null or
    holds a null take no part; shorter vectors count as filled up with zeros.
    With fewer than ``k`` partners all are returned.  Scores beyond 64 bits
    are cut to the largest long.  Other columns are ignored.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    pick = [F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector")]
    in_copies = Window.partitionBy("vector").orderBy(F.col("id").asc_nulls_last())
    rows = stored(data.select(pick).where(whole).withColumn("copy", F.row_number().over(in_copies))
                  .where(F.col("copy") <= k + 1), "vectors")
    asked = queries.select(pick).where(whole)
    wanted = stored(asked.select("vector").distinct()
                    .withColumn("query", F.monotonically_increasing_id()), "query-vectors")

    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cells = int(np.clip(total // CELL_ROWS, 1, MOST_PIVOTS))
    chosen = rows.where("copy = 1").orderBy(F.xxhash64("vector"), "vector").limit(cells)
    pivots = matrix(chosen.select("vector").toArrow()["vector"].combine_chunks(), width).astype("f8")
    if not len(pivots):
        pivots = np.zeros((1, width))
    groups = pivots[:int(np.clip(wanted.count() // GROUP_QUERIES, 1, len(pivots)))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8_192):
            cell, far = _cell_of(matrix(batch.column(0), width).astype("f8"), pivots)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(far), batch.column(0)],
                                             ["cell", "far", "vector"])

    in_cell = Window.partitionBy("cell").orderBy("far", "vector")
    central = (rows.select("vector").mapInArrow(place, "cell long, far double, vector array<long>")
               .withColumn("place", F.row_number().over(in_cell)).where(F.col("place") <= k + 1))
    summary = matrix(central.select("vector").toArrow()["vector"].combine_chunks(), width)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_024):
            vectors = matrix(batch.column(1), width)
            cell, far = _cell_of(vectors.astype("f8"), groups)
            floor = np.full(len(vectors), -_LAST)
            if len(summary) > k:
                floor = np.partition(scores(vectors, summary), -(k + 1), axis=1)[:, -(k + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(far), pa.array(floor), *batch.columns],
                ["cell", "far", "floor", "query", "vector"])

    grouped = stored(wanted.select("query", "vector").mapInArrow(
        group, "cell long, far double, floor long, query long, vector array<long>"), "query-groups")
    bounds = grouped.groupBy("cell").agg(F.max("far"), F.min("floor")).collect()
    used = np.array([b[0] for b in bounds], "i8")
    radius, floors = (np.array([b[i] for b in bounds], "f8") for i in (1, 2))
    parts = max(1, -(-total // SLICE_ROWS))

    def copy_needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8_192):
            vectors = matrix(batch.column(1), width).astype("f8")
            reach = vectors @ groups[used].T + np.sqrt((vectors**2).sum(1))[:, None] * radius
            row, at = np.nonzero(reach * (1 + 1e-9 * np.sign(reach)) + 1 >= floors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used[at]), *(c.take(pa.array(row)) for c in batch.columns)],
                ["cell", "id", "vector", "part"])

    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = matrix(data["vector"].combine_chunks(), width)
        ids = data["id"].combine_chunks()
        order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
        vectors, ids = vectors[order], ids.take(pa.array(order))
        asking = matrix(queries["vector"].combine_chunks(), width)
        names, floor = queries["query"].to_numpy(), queries["floor"].to_numpy()
        out = []
        for start in range(0, len(asking), 256):
            found = scores(asking[start:start + 256], vectors)
            row, column = best_columns(found, k + 1)
            good = found[row, column] >= floor[start + row]
            row, column = row[good], column[good]
            out.append(pa.table({"query": names[start + row], "id": ids.take(pa.array(column)),
                                 "score": found[row, column]}))
        return pa.concat_tables(out) if out else pa.table(
            {"query": pa.array([], pa.int64()), "id": ids[:0], "score": pa.array([], pa.int64())})

    part = F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).alias("part")
    here = rows.select(F.col("id").cast("long").alias("id"), "vector", part).mapInArrow(
        copy_needed, "cell long, id long, vector array<long>, part long").groupBy("cell", "part")
    there = grouped.select("cell", "query", "vector", "floor", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")).groupBy("cell", "part")
    found = here.cogroup(there).applyInArrow(solve, "query long, id long, score long")
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("place") <= k + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score")))
                                  .alias("best")))

    product = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    square = F.least(product, F.lit(float(_LAST)))
    own = F.get(F.filter("best", lambda b: b["id"].eqNullSafe(F.col("query_id"))
                         & (F.abs(b["score"] - F.col("square")) <= F.col("square") * 1e-12)), F.lit(0))["place"]
    others = F.filter("best", lambda b: b["place"] != F.coalesce(F.col("own"), F.lit(0)))
    return (asked.join(wanted, "vector").select(F.col("id").alias("query_id"), "query",
                                                square.alias("square"))
            .join(best, "query").withColumn("own", own)
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score"))
