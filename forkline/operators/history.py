"""Version history of restaurants from the rows of the catalog change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.ordering import running, seq_bucket
from forkline.session import written

#: What a version holds, besides the restaurant's id.
VERSION_COLUMNS = [
    "name", "latitude", "longitude", "address", "opening_time", "closing_time", "media_url", "max_slots", "owner_id",
    "owner_name", "sponsor_tier",
]
#: Offsets of one restaurant that one task orders.
CHUNK = 1 << 20


def restaurant_versions(changes: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every version of every restaurant, from typed change rows with one row per offset, in any order.

    A row starts a version when its restaurant is new, was deleted before, or differs from the row before; ``changed``
    names the differing columns, null for a first version and one after a deletion. A version holds until
    ``to_offset``, the next version or deletion. Changes of one restaurant are compared in chunks of offsets, so one that
    gets a large share of all changes is spread over several tasks.
    """
    rows = written(changes.select("id", "offset", "deleted", *VERSION_COLUMNS), "changes")
    this = F.struct("offset", "deleted", *VERSION_COLUMNS)
    rows = running(rows, ["id"], ["offset"], seq_bucket("offset", chunk), this, "before", own=False)
    fresh = F.col("before").isNull() | F.col("before.deleted")
    differs = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(VERSION_COLUMNS))))
    rows = rows.withColumn("changed", F.when(~fresh, differs))
    begins = ~F.col("deleted") & (fresh | (F.size("changed") > 0))
    events = written(rows.where(begins | (F.col("deleted") & ~fresh)).drop("before"), "version-events")
    numbered = running(events, ["id"], ["offset"], seq_bucket("offset", chunk), F.when(F.col("deleted"), 0).otherwise(1), "version", how="sum")
    # The next event is the last one before this in descending order.
    behind = -F.col("offset")
    ended = running(written(numbered, "versions"), ["id"], [behind], -seq_bucket("offset", chunk), behind, "next", own=False)
    return ended.where(~F.col("deleted")).select(
        "id", F.col("version").cast("int").alias("version"), F.col("offset").alias("from_offset"), (-F.col("next")).alias("to_offset"),
        "changed", *VERSION_COLUMNS)
