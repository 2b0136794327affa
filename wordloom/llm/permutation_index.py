"""Approximate nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots in order.  An inverted file per
pivot posts the vectors that have it among their nearest, with its rank.  A query
reads the files of its own nearest pivots and ranks the vectors found there by
the footrule distance of the two orders: vectors that see the pivots in nearly
the same order lie close together.  The best candidates are ranked again by their
true distance.

The pivots are a bounded sample.  All vectors are indexed.  The index is split
into shards of about ``SHARD`` vectors and the queries into blocks, so a task holds
one shard and one block whatever the input.  Every shard ranks the same part of
its vectors again, which keeps the recall from falling as the input grows.  Equal
vectors are indexed once, with the smallest ids that can appear in a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.subwords import spans
from wordloom.llm.tables import Scratch

#: Vectors in a shard of the index and queries in a block, on average.
SHARD, BLOCK = 5_000, 2_000


def _nearest_pivots(pivots, posted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pivots.value
        norms = (points**2).sum(axis=1)
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                far = norms - 2 * vectors.astype(np.float32) @ points.T
                near = np.argpartition(far, posted - 1, axis=1)[:, :posted] if posted < len(points) else np.argsort(far, axis=1)
                order = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, axis=1), axis=1), axis=1)
                ranks = pa.FixedSizeListArray.from_arrays(pa.array(order.astype(np.int32).ravel()), order.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch["point"], ranks.cast(pa.list_(pa.int32())), batch["vector"]], ["point", "pivots", "vector"]
                )

    return run


def _every(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _search(k: int, reranked: int):
    """Searches one shard for one block of queries; both come with their pivots in order."""

    def run(shard: pa.Table, asking: pa.Table) -> pa.Table:
        def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            point = table["point"].to_numpy()
            wide = [table[c].combine_chunks().flatten().to_numpy().reshape(len(point), -1) for c in ("vector", "pivots")]
            return point, *wide

        out = {"query": [], "point": [], "score": []}
        if shard.num_rows and asking.num_rows:
            (point, vectors, pivots), (query, places, orders) = columns(shard), columns(asking)
            posted = pivots.shape[1]
            # The inverted files, one after another: which vectors have a pivot, and at which rank.
            by_pivot = np.argsort(pivots.ravel(), kind="stable")
            vector, rank = by_pivot // posted, by_pivot % posted
            begins = np.searchsorted(pivots.ravel()[by_pivot], np.arange(max(pivots.max(), orders.max()) + 2))
            for q, place, order in zip(query, places, orders, strict=True):
                lengths = begins[order + 1] - begins[order]
                read = spans(begins[order], lengths)
                # A pivot that only one of two vectors has stands right behind the posted ones of the other.
                # The footrule distance is then constant less twice the sum of these agreements.
                agreed = posted - np.maximum(rank[read], np.repeat(np.arange(posted), lengths))
                agreed = np.bincount(vector[read], agreed, len(point))
                best = np.argpartition(-agreed, reranked - 1)[:reranked] if reranked < len(point) else np.arange(len(point))
                score = np.sqrt(((vectors[best] - place) ** 2).sum(axis=1))
                nearest = np.lexsort((point[best], score))[: k + 1]
                out["query"].append(np.full(len(nearest), q))
                out["point"].append(point[best][nearest])
                out["score"].append(score[nearest])
        kinds = {"query": np.int64, "point": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *out[c]]) for c in out})

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: str, k: int = 10, pivots: int = 1024, posted: int = 128, reranked: float = 0.1
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    ``vectors`` has ``vec_id bigint`` and ``embedding``, an array of numbers;
    ``queries`` is a condition on them that picks the queries.  At most ``pivots``
    vectors serve as pivots, the nearest ``posted`` of them represent a vector, and
    a query's true distance is taken to the part ``reranked`` of each shard.  ``score`` is the Euclidean distance in double precision; ties
    go to the smaller ``vec_id``.  A query is no neighbour of itself.  Vectors
    that are null, of another length than most, zero, or hold null or non-finite
    components take no part, nor do rows without ``vec_id``.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    usable = vectors.select("vec_id", F.expr("transform(embedding, x -> double(x))").alias("vector"), F.expr(queries).alias("asks"))
    usable = usable.where("vec_id is not null").where(finite)
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == lengths["n"])

    # Equal vectors become one point, named by its smallest id.
    digest = F.sha2(F.expr("array_join(transform(vector, x -> string(x + 0D)), ' ')"), 256)
    named = scratch.write(usable.select("vec_id", digest.alias("digest"), "asks", "vector"))
    first = scratch.write(named.groupBy("digest").agg(F.min("vec_id").alias("point")))
    members = scratch.write(named.join(first, "digest").select("point", "vec_id", "asks"))
    points = scratch.write(named.join(first, named["vec_id"] == first["point"]).select("point", "vector").dropDuplicates(["point"]))

    sample = points.orderBy(F.xxhash64("point"), "point").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    places = spark.sparkContext.broadcast(sample.flatten().to_numpy().astype(np.float32).reshape(len(sample), -1))
    orders = points.mapInArrow(_nearest_pivots(places, min(posted, len(sample))), "point bigint, pivots array<int>, vector array<double>")
    seen = scratch.write(orders)

    asked = scratch.write(members.where("asks").select("point").distinct())
    shards, blocks = (max(1, round(t.count() / size)) for t, size in ((points, SHARD), (asked, BLOCK)))
    key = F.xxhash64("point", F.lit(0))
    held = seen.select("*", F.pmod(key, F.lit(shards)).cast("int").alias("shard"), _every(blocks).alias("block"))
    asking = seen.join(asked, "point", "left_semi")
    asking = asking.select("*", F.pmod(key, F.lit(blocks)).cast("int").alias("block"), _every(shards).alias("shard"))
    asking = asking.toDF(*asking.columns)  # new column identities, as both sides come from one table
    by_distance = Window.partitionBy("query").orderBy("score", "point")
    nearest = scratch.write(
        held.groupBy("shard", "block")
        .cogroup(asking.groupBy("shard", "block"))
        .applyInArrow(_search(k, max(k + 1, round(reranked * SHARD))), "query bigint, point bigint, score double")
        .withColumn("place", F.row_number().over(by_distance))
        .where(F.col("place") <= k + 1)
    )
    # Of equal vectors, the k + 1 smallest ids suffice for any query.
    smallest = members.withColumn("nth", F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    by_id = Window.partitionBy("query").orderBy("score", "vec_id")
    shared = scratch.write(
        nearest.join(smallest.select("point", "vec_id"), "point")
        .select("query", "vec_id", "score", F.row_number().over(by_id).alias("nth"))
        .where(F.col("nth") <= k + 1)
    )
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    result = scratch.write(
        members.where("asks")
        .select(F.col("vec_id").alias("query_id"), F.col("point").alias("query"))
        .join(shared, "query")
        .where("vec_id <> query_id")
        .select("query_id", F.row_number().over(own).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
    scratch.clear(keep=1)
    return result
