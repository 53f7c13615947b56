"""Comparison of a search index with the catalog it was built from, and the repairs that make them equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.search import DOC_COLUMNS

COMPARED = ["name", "latitude", "longitude", "address", "media_url", "max_slots", "owner_id", "owner_name", "sponsor_tier"]
#: Groups of documents whose digests are compared; documents are only joined in groups that differ.
BUCKETS = 4096


def _bucket() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")


def _digests(docs: DataFrame, name: str) -> DataFrame:
    """One number per bucket, equal for equal documents in any order."""
    nulls = F.concat(*(F.col(c).isNull().cast("string") for c in COMPARED))
    total = F.sum(F.xxhash64("id", *COMPARED, nulls).cast("decimal(20,0)"))
    return docs.groupBy(_bucket().alias("bucket")).agg(F.struct(F.count("*"), total).alias(name))


def index_differences(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Documents that are ``missing`` from the index, ``extra`` in it, or ``stale``.

    Columns: id, status, fields (the differing columns of a stale document), document (the catalog's, null if extra).
    Both sides are reduced to digests of at most ``BUCKETS`` groups first; only groups with different digests are
    joined, so a nearly equal index costs two scans and a small shuffle.
    """
    unequal = _digests(catalog, "ours").join(_digests(index, "theirs"), "bucket", "full")
    unequal = F.broadcast(unequal.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("bucket"))
    ours, theirs = (df.withColumn("bucket", _bucket()).join(unequal, "bucket", "left_semi") for df in (catalog, index))
    ours = ours.select("id", F.struct(*DOC_COLUMNS).alias("document"))
    both = ours.join(theirs.select("id", F.struct(*COMPARED).alias("indexed")), "id", "full")
    differs = F.array_compact(F.array(*(
        F.when(~F.col(f"document.{c}").eqNullSafe(F.col(f"indexed.{c}")), F.lit(c)) for c in sorted(COMPARED))))
    status = F.when(F.col("indexed").isNull(), "missing").when(F.col("document").isNull(), "extra").when(F.size(differs) > 0, "stale")
    found = both.withColumn("status", status).where(F.col("status").isNotNull())
    return found.select("id", "status", F.when(F.col("status") == "stale", differs).alias("fields"), "document")


def repairs(differences: DataFrame) -> DataFrame:
    """One action per differing document: ``upsert`` with the catalog's document, or ``delete``."""
    action = F.when(F.col("status") == "extra", "delete").otherwise("upsert")
    return differences.select("id", action.alias("action"), "document")


def apply_repairs(index: DataFrame, actions: DataFrame) -> DataFrame:
    """The index after the actions."""
    kept = index.select(*DOC_COLUMNS).join(actions.select("id"), "id", "left_anti")
    return kept.unionByName(actions.where(F.col("action") == "upsert").select("document.*"))
