"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised with its own small codebook, and the pair of codes is the vector's
cell. A query visits cells in the order of the summed distance of their two centroids, taken from a
heap, until it has seen enough entries: how many that takes is measured on a sample of the vectors. The entries of those cells are ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import in_sample, saved

CODES = 32
# About how many vectors the codebooks are fitted on, picked by hash; all vectors are indexed.
FIT_ROWS = 20_000
# Share of the true neighbours whose cells the queries are to visit; checked on vectors of the sample.
RECALL, CHECKED_QUERIES = 0.95, 300
# Entries that a query visits at least, if there are as many.
VISITED = 1_000
# Entries of a cell, and queries, that one task holds at a time.
PART_ENTRIES, PART_QUERIES = 16_384, 50_000


def codebook(rows: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Centroids by k-means from a fixed start."""
    centres = rows[np.random.default_rng(3).choice(len(rows), min(codes, len(rows)), replace=False)].copy()
    for _ in range(12):
        nearest = codes_of(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres * centres).sum(axis=1) - 2 * rows @ centres.T + (rows * rows).sum(axis=1)[:, None]


def codes_of(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(rows, centres).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Non-empty cells by rising sum of the two halves' distances, until they hold ``wanted`` entries."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        cell = int(a[i] * CODES + b[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def needed_share(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int) -> float:
    """The share of all entries that queries have to visit to meet ``RECALL``.

    Takes some vectors of the sample as queries, finds their true neighbours in the sample, and sees
    how many entries stand in the cells before each neighbour's cell. Clustered vectors need few.
    """
    half = books[0].shape[1]
    first, second = _squares(sample[:, :half], books[0]), _squares(sample[:, half:], books[1])
    cells = first.argmin(axis=1) * len(books[1]) + second.argmin(axis=1)
    sizes = np.bincount(cells, minlength=len(books[0]) * len(books[1]))
    shares = []
    for q in range(min(CHECKED_QUERIES, len(sample))):
        distance = ((sample - sample[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        order = np.argsort((first[q][:, None] + second[q][None, :]).ravel(), kind="stable")
        reached = np.empty(len(order))
        reached[order] = np.cumsum(sizes[order])
        shares.append(reached[cells[np.argsort(distance)[:k]]] / len(sample))
    return float(np.quantile(np.concatenate(shares), RECALL))


def usable(vector: Column) -> Column:
    """The vector has components, all finite, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the Euclidean distance;
    ties go to the smaller id. With fewer candidates, all are returned.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    without an id and vectors of another length than most. Copies of one vector are indexed by their
    ``k`` + 1 smallest ids: no other copy can be among the nearest. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    schema = "query_id long, vec_id long, score double"
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    rows = rows.where(F.size("v") == lengths.n)
    half = (lengths.n + 1) // 2
    sample = rows.where(in_sample(FIT_ROWS / lengths["count"], "id", "v")).select("v").distinct()
    # Sorted, so that every run fits the same codebooks.
    sample = np.unique([r.v for r in sample.collect()], axis=0)
    fitted = codebook(sample[:, :half]), codebook(sample[:, half:])
    share, books = needed_share(sample, fitted, k), spark.sparkContext.broadcast(fitted)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"].to_numpy())
                yield batch.assign(cell=(codes_of(x[:, :half], books.value[0]) * CODES + codes_of(x[:, half:], books.value[1])).astype(np.int32))

    copies = Window.partitionBy("v").orderBy("id")
    entries = rows.select("id", "v").withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth")
    index = saved(entries.mapInPandas(assign, "id long, v array<double>, cell int"), "vector-index")
    counts = {r.cell: r["count"] for r in index.groupBy("cell").count().collect()}
    sizes = np.array([counts.get(c, 0) for c in range(CODES * CODES)])
    visited = max(VISITED, int(np.ceil(share * sizes.sum())))
    queries = rows.where("asks").select("id", "v")
    query_parts = -(-queries.count() // PART_QUERIES) or 1

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"].to_numpy())
                first, second = _squares(x[:, :half], books.value[0]), _squares(x[:, half:], books.value[1])
                yield batch.assign(cells=[visit(a, b, sizes, visited) for a, b in zip(first, second)])

    parts = F.create_map(*(F.lit(int(x)) for c, n in counts.items() for x in (c, -(-n // PART_ENTRIES))))
    asked = queries.mapInPandas(plan, "id long, v array<double>, cells array<int>").select("id", "v", F.explode("cells").alias("cell"))
    asked = asked.select("id", "v", "cell", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1)).alias("part"), F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("turn"))
    held = index.select("id", "v", "cell", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("turn"))

    def rerank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            entries = entries.sort_values("id")
            x, ids = np.stack(entries["v"].to_numpy()), entries["id"].to_numpy()
            asking, wanted = np.stack(queries["v"].to_numpy()), queries["id"].to_numpy()
            step = max(1, 20_000 // len(ids))
            for i in range(0, len(wanted), step):
                distance = np.sqrt(((asking[i : i + step, None] - x) ** 2).sum(axis=2))
                distance[ids == wanted[i : i + step, None]] = np.inf
                near = np.argsort(distance, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(distance, near, axis=1).ravel()
                rows = pd.DataFrame({"query_id": np.repeat(wanted[i : i + step], near.shape[1]), "vec_id": ids[near.ravel()], "score": score})
                found.append(rows[np.isfinite(score)])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["cell", "part", "turn"]
    near = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(rerank, schema).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
