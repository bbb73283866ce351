"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors lie in lists around trained centres; a query visits the lists nearest to it. Within a
list all vectors are rotated at random and read in blocks of columns. After each block, the
distance so far, scaled up to all dimensions, is tested against the best distances found: a
vector that is very unlikely to be among them is abandoned. What remains is measured exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagbrew.llm.common import map_columns, stored

#: Columns per block, and how sure a test must be to abandon a vector (standard deviations).
COLUMNS, CONFIDENCE = 16, 2.5
#: Vectors and queries that meet in one cell at most, about.
CELL_VECTORS, CELL_QUERIES = 16_384, 4_096
SAMPLE = 16_384


@dataclass(frozen=True)
class Index:
    """Centres of the lists, a random rotation, and how many lists a query visits."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to each centre, without the vector's own length."""
        return (self.centres ** 2).sum(1) - 2 * vectors @ self.centres.T


def fit(sample: np.ndarray, lists: int, k: int, recall: float = 0.97, rounds: int = 12, seed: int = 7) -> Index:
    """Train centres by k-means on a bounded sample and choose the number of lists to visit.

    A few sample vectors are searched by brute force; as many lists are visited as it takes to
    reach ``recall`` of their neighbours. Neighbours in a sample are farther apart than in the
    whole table, so the whole needs no more lists.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    centres = sample[rng.permutation(len(sample))[: max(1, min(lists, len(sample)))]].copy()
    index = Index(centres, rotation, len(centres))
    for _ in range(rounds):
        nearest = index.distances(sample).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    nearest = index.distances(sample).argmin(1)
    tried = sample[:: max(1, len(sample) // 256)]
    apart = (sample ** 2).sum(1) - 2 * tried @ sample.T
    near = np.argsort(apart, axis=1)[:, : k + 1]  # the vector itself is among them
    visited = np.argsort(np.argsort(index.distances(tried), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(visited, nearest[near], axis=1).ravel())
    return Index(centres, rotation, int(needed[math.ceil(recall * len(needed)) - 1]) + 1)


def scan(query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, columns: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` nearest vectors found and their exact distances.

    ``columns`` holds the rotated vectors in blocks of columns. The first rows set the distance
    to beat; the others are tested after each block.
    """
    n, dims = vectors.shape
    first = min(n, 4 * k)
    exact = np.sqrt(((vectors[:first] - query) ** 2).sum(1))
    rows = np.arange(first, n)
    if len(rows):
        limit = np.partition(exact, k - 1)[k - 1] ** 2
        partial, seen = np.zeros(len(rows)), 0
        for block in columns:
            part = block[rows] - rotated_query[seen: seen + block.shape[1]]
            partial += np.einsum("ij,ij->i", part, part)
            seen += block.shape[1]
            sure = (1 + CONFIDENCE / math.sqrt(seen)) ** 2 if seen < dims else 1 + 1e-6
            alive = partial * (dims / seen) <= limit * sure
            rows, partial = rows[alive], partial[alive]
        exact = np.concatenate([exact, np.sqrt(((vectors[rows] - query) ** 2).sum(1))])
        rows = np.concatenate([np.arange(first), rows])
    else:
        rows = np.arange(first)
    return rows, exact


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither NULL nor zero and has only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", lists: int | None = None) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the rows; ``score`` is the Euclidean distance in double
    precision, equal ones are ranked by id. Vectors that are NULL, zero or not finite take no
    part, nor do those whose length differs from the most common one. Equal vectors are
    searched once, and only the ``k + 1`` smallest ids of each are candidates, since no other
    can be among the nearest. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v")), "v").where("vec_id is not null")
    dims = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if dims is None:
        return empty
    rows = rows.where(F.size("v") == dims["d"])
    copies = Window.partitionBy("v").orderBy("vec_id")
    candidates = stored(rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"))
    total = candidates.count()
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    index = fit(np.stack(sample["v"].to_list()), lists or min(1024, max(1, round(math.sqrt(total) / 2))), k)

    def assign(depth: int):
        def make():
            def compute(found):
                order = index.distances(np.array(found))
                chosen = order.argmin(1)[:, None] if depth == 1 else np.argsort(order, axis=1)[:, :depth]
                return [pa.array(chosen.astype(np.int32).tolist(), pa.list_(pa.int32()))]
            return compute
        return make

    field = [T.StructField("lists", T.ArrayType(T.IntegerType()))]
    queries = stored(rows.where(is_query(F.col("vec_id"))))
    classes = stored(queries.groupBy("v").agg(F.min("vec_id").alias("class_id")))
    # a cell is a part of a list and a part of the queries; both are bounded
    placed = map_columns(candidates, ["v"], assign(1), field).select("vec_id", "v", F.get("lists", F.lit(0)).alias("list"))
    placed = stored(placed)
    sizes = {r["list"]: r["count"] for r in placed.groupBy("list").count().collect()}
    parts = F.create_map(*(F.lit(x) for kv in ((i, max(1, -(-n // CELL_VECTORS))) for i, n in sizes.items()) for x in kv))
    turns = max(1, -(-classes.count() // CELL_QUERIES))
    by_part = placed.select(
        "*", F.pmod(F.xxhash64("vec_id"), F.get(F.array(parts[F.col("list")]), F.lit(0))).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
    )
    # enough lists to hold k others even where lists are small
    few = sorted(sizes.values())
    least = next((i for i in range(1, len(few) + 1) if sum(few[:i]) > k), len(index.centres))
    depth = min(len(index.centres), max(index.probes, least + len(index.centres) - len(few)))
    asked = (
        map_columns(classes, ["v"], assign(depth), field)
        .select("class_id", "v", F.explode("lists").alias("list")).where(parts[F.col("list")].isNotNull())
        .select("*", F.pmod(F.xxhash64("class_id"), F.lit(turns)).cast("int").alias("turn"),
                F.explode(F.sequence(F.lit(0), parts[F.col("list")] - 1)).alias("part"))
    )

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = {"class_id": [], "vec_id": [], "score": []}
        if len(asking) and len(held):
            ids = held["vec_id"].to_numpy()
            data = np.array(held["v"].to_pylist())
            turned = data @ index.rotation
            blocks = [np.ascontiguousarray(turned[:, c: c + COLUMNS]) for c in range(0, data.shape[1], COLUMNS)]
            for label, query in zip(asking["class_id"].to_pylist(), np.array(asking["v"].to_pylist())):
                at, exact = scan(query, query @ index.rotation, data, blocks, k + 1)
                best = np.lexsort((ids[at], exact))[: k + 1]
                found["class_id"] += [label] * len(best)
                found["vec_id"] += ids[at[best]].tolist()
                found["score"] += exact[best].tolist()
        return pa.table(found, pa.schema([("class_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    cell = ("list", "part", "turn")
    near = asked.groupBy(*cell).cogroup(by_part.groupBy(*cell)).applyInArrow(search, "class_id long, vec_id long, score double")
    best = Window.partitionBy("class_id").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.join(classes, "v").select(F.col("vec_id").alias("query_id"), "class_id").join(near, "class_id")
        .where(F.col("query_id") != F.col("vec_id"))
        .select("query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
    )
