"""Nearest neighbours among vectors, by balanced posting lists.

A bounded sample is halved again and again, always at the median, which gives
cells of equal size; their means are the centroids. Every vector goes to the list
of its nearest centroid, and near a boundary to those that are hardly farther. A
small graph of neighbouring centroids in memory finds the lists of a query; those
much farther than the nearest are skipped, and the lists left are searched exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors that the centroids are fitted on, at most, and vectors of the sample for each centroid, at least.
SAMPLE = 50_000
PER_CENTROID = 25
# Vectors in a list that is searched as one; longer ones are dealt into parts.
PART = 20_000
COPIES = 6


class Settings(NamedTuple):
    """A vector is copied to lists up to `copy_ratio` times as far as its nearest; a query searches lists up to `search_ratio`.

    At most `most_lists` are searched, which can lose neighbours among very many
    vectors. With both search settings unbounded every list is, and the result is exact.
    """

    list_size: int = 250
    copy_ratio: float = 1.1
    search_ratio: float = 1.5
    least_lists: int = 16
    most_lists: int = 64


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of `a` from all rows of `b`."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def centroids(sample: np.ndarray, n: int) -> np.ndarray:
    """Means of about n equally large cells, moved once to the vectors nearest to them."""
    cells = [np.arange(len(sample))]
    while len(cells) < n:
        halves = []
        for cell in cells:
            own = sample[cell] - sample[cell].mean(axis=0)
            axis = own[np.argmax((own * own).sum(1))]
            for _ in range(4):
                axis = own.T @ (own @ axis)
                axis /= np.linalg.norm(axis) or 1
            order = cell[np.argsort(own @ axis, kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        cells = [h for h in halves if len(h)]
        if all(len(c) == 1 for c in cells):
            break
    means = np.array([sample[c].mean(axis=0) for c in cells])
    near = np.concatenate([distances(part, means).argmin(axis=1) for part in np.array_split(sample, len(sample) // 5000 + 1)])
    moved = [sample[near == i].mean(axis=0) if (near == i).any() else means[i] for i in range(len(means))]
    return np.unique(np.array(moved), axis=0)


class Graph:
    """Centroids, each linked with its nearest ones and with a few far ones, so that all can be reached."""

    def __init__(self, points: np.ndarray, degree: int = 24):
        self.points = points
        near = np.vstack([np.argsort(distances(part, points), axis=1)[:, : degree + 1] for part in np.array_split(points, len(points) // 1000 + 1)])
        far = np.random.default_rng(1).integers(0, len(points), (len(points), 4))
        self.links = np.hstack([near, far])
        self.starts = np.unique(np.linspace(0, len(points) - 1, 32).astype(int))

    def search(self, queries: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The n nearest centroids found for each query and their distances, nearest first; missing ones are -1."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.points)), bool)
        width = max(n, 32)
        best = np.broadcast_to(self.starts, (len(queries), len(self.starts)))
        seen[:, self.starts] = True
        far = distances(queries, self.points[self.starts])
        opened = np.zeros(best.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            best, far, opened = best[rows, order], far[rows, order], opened[rows, order]
            left = np.where(opened | np.isinf(far), np.inf, far)
            # The two nearest centroids that have not been opened show their neighbours.
            pick = np.argsort(left, axis=1, kind="stable")[:, :2]
            if np.isinf(left[rows, pick]).all():
                break
            live = ~np.isinf(left[rows, pick])
            opened[rows, pick] = True
            new = self.links[best[rows, pick]].reshape(len(queries), -1)
            new = np.sort(np.where(np.repeat(live, self.links.shape[1], axis=1), new, -1), axis=1)
            fresh = (new >= 0) & ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            r, c = np.nonzero(fresh)
            seen[r, new[r, c]] = True
            apart = np.full(new.shape, np.inf, far.dtype)
            gap = queries[r] - self.points[new[r, c]]
            apart[r, c] = (gap * gap).sum(1)
            best, far = np.hstack([best, new]), np.hstack([far, apart])
            opened = np.hstack([opened, np.zeros(new.shape, bool)])
        best = np.where(np.isinf(far), -1, best)
        return best[:, :n], np.sqrt(far[:, :n])


def matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of rows that can be measured: all numbers there and finite, and not all zero."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, settings: Settings = Settings()) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest vectors found.

    Both tables have vec_id and embedding. A query doesn't find its own id. Vectors
    that are null, all zero, or hold nulls or numbers that aren't finite take no
    part, nor do those of another length than most, and rows without an id. Of
    vectors with one id the nearest counts, of queries the smallest. Ties go to the
    smaller vec_id. Fewer than k vectors are all returned. Distances are measured in
    double precision, so squares of components beyond about 1e150 overflow.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, of_size = sizes["count"], F.size("embedding") == sizes["size"]
    vectors, queries = vectors.where(of_size), queries.where(of_size).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    share = min(1.0, SAMPLE / total)
    taken = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("embedding").toArrow()
    sample = matrix(taken["embedding"]) if taken.num_rows else np.zeros((1, sizes["size"]))
    graph = spark.sparkContext.broadcast(Graph(centroids(sample, max(1, min(total // settings.list_size, len(sample) // PER_CENTROID)))))

    def posted(batches):
        for batch in (whole.slice(i, 2000) for whole in batches for i in range(0, whole.num_rows, 2000)):
            lists, far = graph.value.search(matrix(batch["embedding"]), COPIES)
            row, at = np.nonzero((lists >= 0) & (far <= settings.copy_ratio * far[:, :1]))
            yield pa.RecordBatch.from_arrays([pa.array(lists[row, at].astype(np.int32)), pa.array(at == 0), *[c.take(pa.array(row)) for c in batch.columns]], ["list", "first", "vec_id", "embedding"])

    kind = dict(vectors.dtypes)["embedding"]
    postings = vectors.mapInArrow(posted, f"list int, first boolean, vec_id long, embedding {kind}")
    # One row for each centroid.
    lengths = {r["list"]: (r.n, r.own) for r in postings.groupBy("list").agg(F.count("*").alias("n"), F.count_if("first").alias("own")).collect()}
    parts = np.array([-(-lengths.get(i, (0, 0))[0] // PART) for i in range(len(graph.value.points))])
    own = np.array([lengths.get(i, (0, 0))[1] for i in range(len(parts))])

    def asked(batches):
        for batch in (whole.slice(i, 2000) for whole in batches for i in range(0, whole.num_rows, 2000)):
            queries = matrix(batch["embedding"])
            lists, far = graph.value.search(queries, settings.most_lists)
            # Lists hold more than k different vectors between them, or all lists are searched.
            enough = np.cumsum(np.where(lists >= 0, own[lists], 0), axis=1)
            rank = np.arange(lists.shape[1])
            wanted = (lists >= 0) & ((rank < settings.least_lists) | (far <= settings.search_ratio * far[:, :1]) | (np.roll(enough, 1, axis=1) <= k))
            few = np.flatnonzero(enough[:, -1] <= k)
            row, at = np.nonzero(wanted)
            row = np.concatenate([row[~np.isin(row, few)], np.repeat(few, len(own))])
            target = np.concatenate([lists[np.nonzero(wanted)][~np.isin(np.nonzero(wanted)[0], few)], np.tile(np.arange(len(own)), len(few))])
            n = parts[target]
            part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            columns = [c.take(pa.array(np.repeat(row, n))) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(target, n).astype(np.int32)), pa.array(part.astype(np.int32)), *columns], ["list", "part", "vec_id", "embedding"])

    def compared(rows, asking):
        out = []
        if rows.num_rows and asking.num_rows:
            points, ids = matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            for query, vector in zip(asking["vec_id"].to_pylist(), matrix(asking["embedding"]), strict=True):
                gap = points - vector
                far = np.sqrt((gap * gap).sum(axis=1))
                far[ids == query] = np.inf
                # More than k in case of repeated ids and ties at the end.
                order = np.lexsort((ids, far))
                _, one = np.unique(ids[order], return_index=True)
                best = order[np.sort(one)[:k]]
                best = best[~np.isinf(far[best])]
                out.append((np.full(len(best), query), ids[best], far[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    split = F.create_map(*[F.lit(int(x)) for i, n in enumerate(parts) if n > 1 for x in (i, n)]) if (parts > 1).any() else None
    part = F.lit(0) if split is None else F.pmod(F.xxhash64("vec_id"), F.coalesce(split[F.col("list")], F.lit(1))).cast("int")
    lists = postings.select("list", part.alias("part"), "vec_id", "embedding").groupBy("list", "part")
    asking = queries.mapInArrow(asked, f"list int, part int, vec_id long, embedding {kind}").groupBy("list", "part")
    found = lists.cogroup(asking).applyInArrow(compared, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
