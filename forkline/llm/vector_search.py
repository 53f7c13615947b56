"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

One more component, chosen so that all indexed vectors get the same length, turns the highest inner product into the
smallest distance, to which the triangle inequality applies.

1. Every vector is keyed by its nearest pivot and its distance to it. Sorted by that key, the vectors are cut into
   annuli of at most ``ROWS`` vectors, so neither a crowded pivot nor a repeated vector makes a task larger.
2. A query first visits the annulus around its nearest pivot that holds its own distance. It then expands to further
   annuli, nearest first and more of them each time. The distances of query and annulus to the pivot bound the scores
   that are possible there; the search stops where the bound is below the worst score that the query has kept.

Pivots are a hashed sample of at most ``PIVOTS`` vectors; they decide how much is skipped, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.tables import written
from forkline.llm.vectors import inner_products, integer_vectors, matrix, rows_of, squared_norm
from forkline.sources.tables import read_table

PIVOTS = 64
#: Vectors in an annulus, and queries that one task compares with it at once.
ROWS = 4096
#: Annuli that a query visits in its second round; every later round visits as many times more.
GROWTH = 8
#: Scores computed at once by a task, in rows of queries.
BLOCK = 256


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: int, own_extra: bool) -> np.ndarray:
    """Distances to the pivots once the extra component has brought pivots (and vectors) to the length ``longest``."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    extra = np.sqrt(np.maximum(longest - squares, 0)) if own_extra else np.zeros(len(vectors))
    pivot_extra = np.sqrt(np.maximum(longest - (pivots.astype(np.float64) ** 2).sum(axis=1), 0))
    products = inner_products(vectors, pivots) + np.outer(extra, pivot_extra)
    return np.sqrt(np.maximum((squares + extra**2)[:, None] + longest - 2 * products, 0))


def _annuli(vectors: DataFrame, pivots: np.ndarray, longest: int) -> DataFrame:
    """The index: ``annulus``, ``pivot``, its ``low`` and ``high`` distance, and its ``ids`` and ``values``."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _distances(matrix(batch["vector"]), pivots, longest, True)
                nearest = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest.astype(np.int32)), pa.array(far[np.arange(len(far)), nearest]), batch["vec_id"], batch["vector"]],
                    names=["pivot", "far", "vec_id", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            pivot, far = batch["pivot"].to_numpy(), batch["far"].to_numpy()
            edges = np.flatnonzero(np.diff(pivot)) + 1
            for start, end in zip([0, *edges], [*edges, len(pivot)], strict=True):
                for at in range(start, end, ROWS):
                    rows = slice(at, min(at + ROWS, end))
                    ids = batch["vec_id"].slice(at, rows.stop - at)
                    values = matrix(batch["vector"].slice(at, rows.stop - at))
                    columns = [[part << 32 | made], [int(pivot[at])], [far[rows].min()], [far[rows].max()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:]),
                         pa.array([ids.to_pylist()], pa.list_(pa.int64())), rows_of(values.reshape(1, -1))],
                        names=["annulus", "pivot", "low", "high", "ids", "values"])
                    made += 1

    keyed = vectors.select("vec_id", "vector").mapInArrow(key, "pivot int, far double, vec_id long, vector array<long>")
    ordered = keyed.repartitionByRange("pivot", "far", "vec_id").sortWithinPartitions("pivot", "far", "vec_id")
    return ordered.mapInArrow(cut, "annulus long, pivot int, low double, high double, ids array<long>, values array<long>")


def _bounds(queries: DataFrame, annuli: DataFrame, longest: int) -> DataFrame:
    """Every annulus around the pivots in ``reach``, with its ``gap`` to the query's distance and its best ``bound``."""
    each = queries.select("query_id", "square", "worst", "last", F.explode("reach").alias("to")).select("*", "to.*").drop("to")
    rings = annuli.select("annulus", "pivot", "low", "high")
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("distance"), F.col("distance") - F.col("high"))
    near = each.join(rings, "pivot").withColumn("place", F.struct(gap.alias("gap"), "distance", "annulus"))
    # Distances are rounded, so the bound is taken a little higher than it is.
    bound = (F.col("square") + F.lit(longest) - F.col("place.gap") ** 2) / 2 + F.lit(1e-9 * longest + 1e-6)
    return near.where((F.col("worst").isNull() | (bound >= F.col("worst"))) & (F.col("last").isNull() | (F.col("place") > F.col("last"))))


def _compare(visits: DataFrame, queries: DataFrame, annuli: DataFrame, k: int) -> DataFrame:
    """The best ``k`` scores of each query in each annulus that it visits."""
    parts = visits.groupBy("annulus").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"))
    asked = visits.join(parts, "annulus").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int"))
    asked = asked.select("annulus", "part", "query_id").join(queries.select("query_id", "vector"), "query_id")
    held = annuli.join(parts, "annulus").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["ids"].combine_chunks().flatten().to_numpy()
        values = matrix(right["values"]).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        asking, vectors, found = left["query_id"].to_numpy(), matrix(left["vector"]), []
        for at in range(0, len(asking), BLOCK):
            own = asking[at : at + BLOCK]
            scores = inner_products(vectors[at : at + BLOCK], values)
            allowed = ids != own[:, None]
            low = np.iinfo(np.int64).min
            scores = np.where(allowed, scores, low)
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(own), low)
            row, column = np.nonzero(allowed & (scores >= least[:, None]))
            best = np.lexsort((column, -scores[row, column], row))
            row, column = row[best], column[best]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[first], column[first]
            found.append((own[row], ids[column], scores[row, column]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    groups = asked.groupBy("annulus", "part").cogroup(held.select("annulus", "part", "ids", "values").groupBy("annulus", "part"))
    return groups.applyInArrow(score, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and an integer ``vector``; shorter vectors count as ending in zeros. A query's own id
    is no candidate, ties go to the smaller id, and queries with fewer than ``k`` candidates get all. Repeated rows are
    candidates each, but are asked once; rows with a null id take no part. Squared lengths must fit 63 bits.
    """
    spark = vectors.sparkSession
    found = queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors, queries = vectors.where("vec_id is not null"), queries.where("vec_id is not null")
    both = vectors.select("vector").unionByName(queries.select("vector"))
    widest = both.agg(F.max(F.size("vector")).alias("dims"), F.max(squared_norm("vector")).alias("longest")).first()
    dims, longest = max(widest["dims"] or 0, 1), widest["longest"] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    vectors, queries = vectors.withColumn("vector", padded), queries.withColumn("vector", padded)
    sample = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    if not sample:
        return found
    pivots = np.array([r["vector"] for r in sample], np.int64)
    annuli = written(_annuli(vectors, pivots, longest), "search-annuli")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = rows_of(_distances(matrix(batch["vector"]), pivots, longest, False))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], far], names=["query_id", "vector", "far"])

    asked = queries.select("vec_id", "vector").dropDuplicates(["vec_id"]).mapInArrow(measure, "query_id long, vector array<long>, far array<double>")
    reach = F.transform("far", lambda d, i: F.struct(i.cast("int").alias("pivot"), d.alias("distance")))
    asked = written(asked.select("query_id", "vector", squared_norm("vector").alias("square"), reach.alias("reach")), "search-queries")
    # The first round knows no score yet and looks around the nearest pivot that has vectors of its own.
    used = [r["pivot"] for r in annuli.select("pivot").distinct().collect()]
    nearest = F.array_min(F.transform(F.filter("reach", lambda r: r["pivot"].isin(used)), lambda r: F.struct(r["distance"], r["pivot"])))
    start = asked.withColumn("reach", F.array(F.struct(nearest["pivot"].alias("pivot"), nearest["distance"].alias("distance"))))
    start = start.withColumn("worst", F.lit(None).cast("long")).withColumn("last", F.lit(None).cast("struct<gap: double, distance: double, annulus: long>"))
    home = _bounds(start, annuli, longest).groupBy("query_id").agg(F.min("place").alias("place"))
    visits, width = written(home.select("query_id", "place", "place.annulus"), "search-visits"), 1
    first = visits.select("query_id", F.col("annulus").alias("home"))
    last = None
    while not visits.isEmpty():
        scores = found.drop("rank").unionByName(_compare(visits, asked, annuli, k))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = written(scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "search-found")
        worst = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
        state = asked.join(worst, "query_id", "left")
        if last is None:
            state = state.withColumn("last", F.lit(None).cast(start.schema["last"].dataType))
        else:
            state = state.join(last, "query_id")
        width *= GROWTH
        further = _bounds(state, annuli, longest).join(first, "query_id").where("annulus <> home")
        nearest_first = Window.partitionBy("query_id").orderBy("place")
        further = further.select("query_id", "place", "annulus", F.row_number().over(nearest_first).alias("turn"))
        visits = written(further.where(F.col("turn") <= width), "search-visits")
        last = visits.groupBy("query_id").agg(F.max("place").alias("last"))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for each whose id is divisible by ``every``.

    Components are taken as ``floor(64 * c)``. Null vectors and those with null or non-finite components take no part.
    """
    vectors = written(integer_vectors(read_table(spark, data_dir, "embeddings"), 64), "search-vectors")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
