"""Which source records describe the same venue: by source id, or by closeness and similar names.

Records with the same name tokens in one small cube of space are certainly close enough, so they form one group at once.
Two groups are compared only if they share one of the rarer tokens that similar names cannot do without, and lie in
neighbouring cells. Most such pairs are decided by the boxes around them; only where these leave it open are the
groups divided further, down to single points. No step pairs all records of an area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.geo import EARTH_RADIUS_M, haversine_m
from forkline.operators.graph import components
from forkline.operators.search import tokens
from forkline.session import written

RADIUS_M = 200.0
#: Share of the tokens of two names, in hundredths, that must be in both.
SHARED_TOKENS = 50
#: Edges of the cubes that hold a group, as a part of the radius (their diagonal is shorter than it), and of search cells.
GROUP_EDGE = 0.5
SEARCH_EDGE = 5
AXES = ("x", "y", "z")


def _in_space(records: DataFrame) -> DataFrame:
    """Adds the place on the sphere in metres, where neither poles nor the antimeridian are special."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return records.withColumns({
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS_M * F.sin(lat)})


def _cube(edge: float) -> Column:
    return F.struct(*(F.floor(F.col(a) / edge).alias(a) for a in AXES))


def _box() -> Column:
    return F.struct(*(F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in AXES)).alias("box")


def _apart(a: str, b: str) -> tuple[Column, Column]:
    """Least and largest possible distance of points in two boxes."""
    least, most = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        one, two = F.col(f"{a}.{axis}"), F.col(f"{b}.{axis}")
        forth, back = one["low"] - two["high"], two["low"] - one["high"]
        least += F.greatest(F.lit(0.0), forth, back) ** 2
        most += F.greatest(-forth, -back) ** 2
    return F.sqrt(least), F.sqrt(most)


def _similar_groups(groups: DataFrame, radius: float) -> DataFrame:
    """Pairs of groups with similar names whose boxes may be close enough: ``a``, ``b``, and ``sure`` if they all are."""
    words = groups.select("group", F.explode("names").alias("word"))
    known = words.groupBy("word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("group").orderBy("n", "word")
    rare = words.join(known, "word").withColumn("place", F.row_number().over(order))
    rare = rare.join(groups, "group").where(F.col("place") <= F.size("names") - F.ceil(F.size("names") * SHARED_TOKENS / 100) + 1)
    edge, reach = SEARCH_EDGE * radius, radius * (1 + GROUP_EDGE)
    near, own = rare, rare
    for axis in AXES:
        low, high = F.col(f"box.{axis}.low"), F.col(f"box.{axis}.high")
        near = near.withColumn(axis, F.explode(F.sequence(F.floor((low - reach) / edge), F.floor((high + reach) / edge))))
        own = own.withColumn(axis, F.floor(low / edge))
    near = near.select("word", *AXES, F.col("group").alias("a"), F.col("names").alias("a_names"), F.col("box").alias("a_box"))
    own = own.select("word", *AXES, F.col("group").alias("b"), F.col("names").alias("b_names"), F.col("box").alias("b_box"))
    least, most = _apart("a_box", "b_box")
    alike = 100 * F.size(F.array_intersect("a_names", "b_names")) >= SHARED_TOKENS * F.size(F.array_union("a_names", "b_names"))
    pairs = near.join(own, ["word", *AXES]).where((F.col("a") < F.col("b")) & (least <= radius + 0.001) & alike)
    return pairs.select("a", "b", (most <= radius - 0.001).alias("sure")).distinct()


def _close(points: DataFrame, pairs: DataFrame, radius: float) -> DataFrame:
    """The ``pairs`` of groups (``a``, ``b``) that have points within the radius of each other.

    Both groups are divided into smaller and smaller cubes, and only pairs of cubes that leave it open go on.
    """
    edge, found = GROUP_EDGE * radius, None
    pending = pairs.select("a", "b", F.lit(None).cast("struct<x: bigint, y: bigint, z: bigint>").alias("a_cube")).withColumn("b_cube", F.col("a_cube"))
    first = True
    while not pending.isEmpty():
        cubes = points.groupBy("group", _cube(edge).alias("outer"), _cube(edge / 2).alias("cube")).agg(
            _box(), F.first(F.struct("latitude", "longitude")).alias("point"))
        for side in ("a", "b"):
            own = cubes.select(F.col("group").alias(side), F.col("outer").alias(f"{side}_cube"), F.col("cube").alias(f"{side}_next"),
                               F.col("box").alias(f"{side}_box"), F.col("point").alias(f"{side}_point"))
            pending = pending.drop(f"{side}_cube").join(own, side) if first else pending.join(own, [side, f"{side}_cube"])
        first = False
        least, most = _apart("a_box", "b_box")
        exact = haversine_m(F.col("a_point.latitude"), F.col("a_point.longitude"), F.col("b_point.latitude"), F.col("b_point.longitude"))
        single = F.lit(True)
        for box in ("a_box", "b_box"):
            for axis in AXES:
                single &= F.col(f"{box}.{axis}.low") == F.col(f"{box}.{axis}.high")
        close = F.when(single, exact <= radius).when(most <= radius - 0.001, True).when(least > radius + 0.001, False)
        tried = written(pending.select("a", "b", F.col("a_next").alias("a_cube"), F.col("b_next").alias("b_cube"), close.alias("close")), "venue-cubes")
        sure = tried.where("close").select("a", "b").distinct()
        found = sure if found is None else found.unionByName(sure)
        pending = tried.where("close is null").drop("close").join(sure, ["a", "b"], "left_anti")
        edge /= 2
    return pairs.select("a", "b").limit(0) if found is None else found


def resolve_venues(records: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Adds ``venue``, the smallest ``record`` of all that links lead to, and ``members``, how many there are.

    ``records`` has a unique ``record`` number, ``name``, ``source_id``, ``latitude`` and ``longitude``. Two records are
    linked by the same non-empty source id, or by at most ``radius`` metres and names that share half of their distinct
    tokens. Names without tokens and places outside the coordinate ranges are linked by source id only.
    """
    records = written(records.select("record", "source_id", "latitude", "longitude", F.array_sort(F.array_distinct(tokens(F.col("name")))).alias("names")), "venue-records")
    placed = _in_space(records.where((F.size("names") > 0) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)))
    placed = placed.withColumn("cube", _cube(GROUP_EDGE * radius))
    groups = written(placed.groupBy("names", "cube").agg(F.min("record").alias("group"), _box()), "venue-groups")
    points = written(placed.join(groups.select("names", "cube", "group"), ["names", "cube"]).select("record", "group", "latitude", "longitude", *AXES), "venue-points")
    pairs = written(_similar_groups(groups.select("group", "names", "box"), radius), "venue-pairs")
    open_pairs = pairs.where("not sure")
    asked = open_pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    close = _close(points.join(asked, "group", "left_semi").dropDuplicates(["group", "latitude", "longitude"]), open_pairs, radius)
    ids = records.where("source_id <> ''").groupBy("source_id").agg(F.min("record").alias("b"))
    links = points.select(F.col("record").alias("a"), F.col("group").alias("b")).unionByName(pairs.where("sure").select("a", "b"))
    links = links.unionByName(close).unionByName(records.join(ids, "source_id").select(F.col("record").alias("a"), "b"))
    found = records.select("record").join(components(links).withColumnRenamed("node", "record"), "record", "left")
    found = found.select("record", F.coalesce("component", "record").alias("venue"))
    return found.join(found.groupBy("venue").agg(F.count("*").alias("members")), "venue").select("record", "venue", "members")
