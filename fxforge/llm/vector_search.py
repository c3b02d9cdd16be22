"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are assigned to lists around centroids, and a query scans the lists nearest to
it. Within a list, vectors are randomly rotated and read in blocks of columns. After
each block, a partial distance says how large the whole one is likely to be, and a
hypothesis test abandons candidates that are almost surely beyond the neighbours found
so far. The distances of what remains are computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxforge.plans.publish import stage

# The index is fitted on at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 10_000
MAX_LISTS = 1024
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97
SEED = 11

COLUMN_BLOCK = 16
# Standard deviations by which a partial distance may fall short of the whole.
CONFIDENCE = 2.1

# Vectors and queries that one task compares at a time.
VECTORS_PER_CELL = 20_000
QUERIES_PER_CELL = 5_000


@dataclass
class Index:
    centroids: np.ndarray
    rotation: np.ndarray
    sizes: np.ndarray
    probes: int
    sample: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        distances = squared_distances(vectors, self.centroids)
        return np.argsort(distances, axis=1, kind="stable")[:, :count]

    def lists_to_scan(self, vectors: np.ndarray, wanted: int) -> list[np.ndarray]:
        """The nearest lists of each query: ``probes``, or as many as surely hold ``wanted`` vectors."""
        lists = self.nearest_lists(vectors, len(self.centroids))
        enough = (np.cumsum(self.sizes[lists], axis=1) < wanted).sum(1) + 1
        return [near[: max(self.probes, n)] for near, n in zip(lists, enough)]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def build_index(sample: np.ndarray, n_vectors: int, neighbours: int) -> Index:
    """Centroids by k-means, a random rotation, and as many probes as the sample needs.

    Probes are chosen so that queries from the sample find ``TARGET_RECALL`` of their
    neighbours in it. In the whole corpus neighbours are nearer, so recall is no lower.
    """
    rng = np.random.default_rng(SEED)
    lists = int(np.clip(np.sqrt(n_vectors) / 2, 1, min(MAX_LISTS, len(sample))))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        nearest = squared_distances(sample, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    sizes = np.bincount(squared_distances(sample, centroids).argmin(1), minlength=lists)
    index = Index(centroids, rotation, sizes, lists, sample)

    queries = sample[: min(CALIBRATION_QUERIES, len(sample))]
    distances = squared_distances(queries, sample)
    np.fill_diagonal(distances, np.inf)
    found = np.argsort(distances, axis=1)[:, : min(neighbours, len(sample) - 1)]
    if found.size:
        home = squared_distances(sample, centroids).argmin(1)
        place = np.argsort(index.nearest_lists(queries, lists), axis=1)
        needed = np.sort(np.take_along_axis(place, home[found], axis=1).ravel())
        index.probes = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
    return index


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, index: Index, count: int):
    """Per query, positions and exact distances of candidates that may be among its nearest.

    ``bounds`` are squared distances within which ``count`` neighbours surely exist.
    """
    size = vectors.shape[1]
    turned, turned_queries = vectors @ index.rotation, queries @ index.rotation
    first = squared_distances(turned_queries[:, :COLUMN_BLOCK], turned[:, :COLUMN_BLOCK])
    for i, query in enumerate(queries):
        seen, partial = min(COLUMN_BLOCK, size), first[i]
        alive = np.arange(len(vectors))
        while True:
            slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1 + 1e-9
            near = partial <= bounds[i] * slack
            alive, partial = alive[near], partial[near]
            if seen >= size or not len(alive):
                break
            block = slice(seen, seen + COLUMN_BLOCK)
            partial = partial + ((turned[alive, block] - turned_queries[i, block]) ** 2).sum(1)
            seen = min(seen + COLUMN_BLOCK, size)
        if len(alive) < count:
            # A chance rejection must not leave a query without neighbours.
            likely = np.argpartition(first[i], count - 1)[:count] if len(vectors) > count else np.arange(len(vectors))
            alive = np.union1d(alive, likely)
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
        if len(alive) > count:
            limit = np.partition(exact, count - 1)[count - 1]
            alive, exact = alive[exact <= limit], exact[exact <= limit]
        yield alive, exact


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    neighbours: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, <key>, score`` for the rows that ``queries`` selects.

    Candidates are all rows but the query's own; ``score`` is the Euclidean distance in
    double precision, ties go to the smaller key. Vectors that are NULL, zero, of another
    length than most, or hold NULL or non-finite components take no part, nor do rows
    without a key. Equal vectors are searched once: only the smallest keys of such a
    group can be among anyone's nearest. Without any candidate the result is empty.
    """
    session = vectors.sparkSession
    rows = vectors.select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & _usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    result = f"query_id long, rank int, {key} long, score double"
    if not lengths:
        return session.createDataFrame([], result)
    rows = rows.where(F.size("v") == lengths[0]["length"])

    wanted = neighbours + 1  # one may be the query itself
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = stage(
        rows.select("id", "v").withColumn("place", place).where(F.col("place") <= wanted)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "distinct_vectors",
    )
    asked = stage(
        rows.where("asks").select("id", F.xxhash64("v").alias("asked"), "v"), "queries"
    )
    sample = distinct.orderBy(F.xxhash64("v", F.lit(SEED)), "v").limit(SAMPLE_ROWS).select("v").toPandas()
    index = build_index(np.stack(sample["v"].to_numpy()), distinct.count(), neighbours)
    shared = session.sparkContext.broadcast(index)

    @F.pandas_udf("int")
    def home(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.nearest_lists(np.stack(values.to_numpy()), 1)[:, 0])

    @F.pandas_udf("struct<lists:array<int>,bound:double>")
    def route(values: pd.Series) -> pd.DataFrame:
        ix, v = shared.value, np.stack(values.to_numpy())
        bounds = np.full(len(v), np.inf)
        if len(ix.sample) >= wanted:
            for begin in range(0, len(v), 256):
                near = squared_distances(v[begin : begin + 256], ix.sample)
                bounds[begin : begin + 256] = np.partition(near, wanted - 1, axis=1)[:, wanted - 1]
        return pd.DataFrame({"lists": ix.lists_to_scan(v, wanted), "bound": bounds * (1 + 1e-6) + 1e-12})

    listed = stage(distinct.withColumn("list", home("v")), "lists")
    unique = stage(
        asked.groupBy("v").agg(F.first("asked").alias("asked")).withColumn("route", route("v")), "routes"
    ).select("asked", "v", F.col("route.bound").alias("bound"), F.explode("route.lists").alias("list"))
    # One row per list, of which there are at most MAX_LISTS.
    cells = F.broadcast(
        listed.groupBy("list").agg(F.ceil(F.count("*") / VECTORS_PER_CELL).alias("parts"))
        .join(unique.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_PER_CELL).alias("turns")), "list")
    )

    def some(column: str, n: Column) -> Column:
        return F.pmod(F.xxhash64(column), n)

    vector_side = listed.join(cells, "list").select(
        "list", some("v", F.col("parts")).alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "v", "ids"
    )
    query_side = unique.join(cells, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), some("v", F.col("turns")).alias("turn"), "v", "asked", "bound"
    )

    def search(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {"asked": [], "id": [], "score": []}
        if len(found) and len(asking):
            v, q = np.stack(found["v"].to_numpy()), np.stack(asking["v"].to_numpy())
            ids, names = found["ids"].to_numpy(), asking["asked"].to_numpy()
            for name, (near, scores) in zip(names, scan(q, asking["bound"].to_numpy(), v, shared.value, wanted)):
                for at, score in zip(near, scores):
                    out["id"].extend(ids[at])
                    out["asked"].extend([name] * len(ids[at]))
                    out["score"].extend([score] * len(ids[at]))
        return pd.DataFrame(out)

    keys = ["list", "part", "turn"]
    hits = (
        query_side.groupBy(*keys)
        .cogroup(vector_side.groupBy(*keys))
        .applyInPandas(lambda asking, found: search(found, asking), "asked long, id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("asked").orderBy("score", "id"))
    hits = stage(hits.withColumn("place", best).where(F.col("place") <= wanted), "hits")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return (
        asked.select(F.col("id").alias("query_id"), "asked")
        .join(hits.withColumnRenamed("id", key), "asked")
        .where(F.col("query_id") != F.col(key))
        .withColumn("rank", rank)
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", key, "score")
    )
