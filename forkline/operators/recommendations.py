"""Restaurants that guests of the same taste like most, by the similarity of restaurants in shared likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.session import written

LIKED = 4
#: Likes of one user that a task pairs with as many others of the same user.
TILE = 500
#: Neighbours of a restaurant that are looked up together.
SHELF = 16


def restaurant_similarity(likes: DataFrame, tile: int = TILE) -> DataFrame:
    """``a``, ``b`` (both ways round) and ``similarity``: users who like both restaurants by users who like either.

    ``likes`` has distinct ``user_id`` and ``restaurant_id``. The likes of a user are dealt into tiles, and every pair of
    tiles is a join key of its own, so a user with very many likes is spread over many tasks.
    """
    tiles = likes.groupBy("user_id").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = likes.join(tiles, "user_id").withColumn("own", F.pmod(F.xxhash64("restaurant_id"), F.col("tiles")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    one = dealt.select("user_id", F.col("restaurant_id").alias("a"), F.col("own").alias("row"), every.alias("column"))
    two = dealt.select("user_id", F.col("restaurant_id").alias("b"), every.alias("row"), F.col("own").alias("column"))
    both = one.join(two, ["user_id", "row", "column"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))
    fans = likes.groupBy("restaurant_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(fans.select(F.col("restaurant_id").alias(side), F.col("n").alias(f"{side}_n")), side)
    half = written(both.select("a", "b", (F.col("both") / (F.col("a_n") + F.col("b_n") - F.col("both"))).alias("similarity")), "similarity")
    return half.unionByName(half.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))


def recommend(reviews: DataFrame, restaurants: DataFrame, k: int = 10, tile: int = TILE) -> DataFrame:
    """The ``k`` restaurants each user would like most: user_id, rank, restaurant_id, score and because_id.

    A candidate exists, was never reviewed by the user and is similar to a restaurant the user likes; its score is the
    highest such similarity, reached first (by id) for ``because_id``. Of a liked restaurant's neighbours only the best
    ``k`` and as many more as the user has reviewed can matter. They are looked up by shelves of places in the order of
    similarity, so the fans of a popular restaurant never meet all of its neighbours.
    """
    seen = written(reviews.groupBy("user_id", "restaurant_id").agg(F.max("rating").alias("rating")), "reviewed")
    likes = seen.where(F.col("rating") >= LIKED).select("user_id", "restaurant_id")
    known = restaurants.select(F.col("id").alias("b"))
    nearest = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    neighbours = restaurant_similarity(likes, tile).join(known, "b", "left_semi").withColumn("place", F.row_number().over(nearest))
    counts = seen.groupBy("user_id").agg(F.count("*").alias("reviewed"))
    asking = likes.join(counts, "user_id").select("user_id", "reviewed", F.col("restaurant_id").alias("a"))
    shelved = written(neighbours.withColumn("shelf", F.floor((F.col("place") - 1) / SHELF)), "neighbours")
    asking = asking.withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("reviewed") + k - 1) / SHELF))))
    found = asking.join(shelved, ["a", "shelf"]).where(F.col("place") <= F.col("reviewed") + k)
    best = found.groupBy("user_id", F.col("b").alias("restaurant_id")).agg(F.max(F.struct("similarity", -F.col("a"))).alias("best"))
    best = best.join(seen.select("user_id", "restaurant_id"), ["user_id", "restaurant_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("best.similarity"), "restaurant_id")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "restaurant_id", F.col("best.similarity").alias("score"), (-F.col("best.col2")).alias("because_id"))
