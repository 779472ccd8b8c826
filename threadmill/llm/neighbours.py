"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns unit vectors by a random rotation, made of sign flips and
Hadamard transforms, and files each under the signed axis nearest to it.
A query looks into the buckets of its nearest axes in several tables, and the
vectors found there are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.staging import staged

TABLES = 8
PROBES = 20
CELL_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of rows whose length is a power of two."""
    rows, n = x.shape
    h = 1
    while h < n:
        x = x.reshape(rows, -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, n)
        h *= 2
    return x / np.sqrt(n)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each vector to the positive, then the negative axes of a table's rotation."""
    n = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, n - vectors.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, n))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate([x, -x], axis=1)


def usable(vector: Column, size: int) -> Column:
    """True for vectors of the given length with finite components that are not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) == size) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES, probes: int = PROBES,
            cell_rows: int = CELL_ROWS) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id and score (distance).

    vectors has vec_id and embedding; vec_id names a row, so repeated rows count
    once.  Every usable row is indexed and can be found, but never by itself.
    Rows with a vector that is null, zero, not finite or of another length than
    most take no part.  Ties go to the smaller vec_id.  A bucket with more than
    cell_rows rows is split into cells, each of which its queries visit.
    """
    sized = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count()
    common = sized.orderBy(F.desc("count"), F.desc("n")).head()
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(usable(F.col("embedding"), common.n if common else 0) & F.col("vec_id").isNotNull())

    def filed(batches: Iterator[pd.DataFrame], queries: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["embedding"].to_numpy())
            for table in range(tables):
                scores = axis_scores(x, table)
                buckets = np.argsort(-scores, axis=1, kind="stable")[:, :probes if queries else 1]
                at = np.repeat(np.arange(len(batch)), buckets.shape[1])
                yield pd.DataFrame({"bucket": table * scores.shape[1] + buckets.ravel(),
                                    "vec_id": batch["vec_id"].to_numpy()[at],
                                    "embedding": batch["embedding"].to_numpy()[at]})

    schema = "bucket long, vec_id long, embedding array<double>"
    points = rows.drop("is_query").mapInPandas(lambda b: filed(b, False), schema)
    queries = rows.where("is_query").drop("is_query").mapInPandas(lambda b: filed(b, True), schema)
    # one row per bucket: at most tables x 2 x the vectors' length
    sizes = staged(points.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("cells")), "buckets")
    points = points.join(F.broadcast(sizes), "bucket").select(
        "bucket", F.pmod(F.xxhash64("vec_id"), "cells").alias("cell"), "vec_id", "embedding")
    queries = queries.join(F.broadcast(sizes), "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "vec_id", "embedding")

    def ranked(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(filed):
            filed = filed.drop_duplicates("vec_id").sort_values("vec_id")
            ids, x = filed["vec_id"].to_numpy(), np.stack(filed["embedding"].to_numpy())
            for query, q in zip(asked["vec_id"], asked["embedding"]):
                far = np.sqrt(((x - q) ** 2).sum(axis=1))
                far[ids == query] = np.inf
                best = np.argsort(far, kind="stable")[:k]
                best = best[np.isfinite(far[best])]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[best].tolist()
                out["score"] += far[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def searched(asked: DataFrame, filed: DataFrame) -> DataFrame:
        return asked.groupBy("bucket", "cell").cogroup(filed.groupBy("bucket", "cell")).applyInPandas(
            ranked, "query_id long, vec_id long, score double").distinct()

    found = staged(searched(queries, points), "neighbours")
    # queries whose buckets hold too few vectors are compared with all, cell by cell
    served = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = staged(rows.where("is_query").join(served, "vec_id", "left_anti").drop("is_query"), "short_queries")
    if not short.isEmpty():
        cells = -(-rows.count() // cell_rows)
        every = F.lit(0).alias("bucket")
        found = found.unionByName(searched(
            short.select(every, F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), "vec_id", "embedding"),
            rows.select(every, F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell"), "vec_id", "embedding"))
        ).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
