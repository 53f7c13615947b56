"""Jobs on what the catalog change stream has left: the history of every restaurant and repairs of the search index."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forkline.operators.history import restaurant_versions
from forkline.operators.index_repair import index_differences, repairs
from forkline.operators.search import search_documents
from forkline.session import new_work_dir, written
from forkline.sources.tables import read_table
from forkline.streaming.jobs import restaurant_change_unwrap, search_index_sync


def restaurant_history(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source_path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Every version of every restaurant, when it held and what changed.

    Run again in the same ``work_dir``, the stream reads only new changes, and the history covers all of them.
    """
    return restaurant_versions(restaurant_change_unwrap(spark, data_dir, work_dir, source_path, files_per_trigger))


def search_index_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restaurants whose search document differs from the catalog; the repairs are written as a table of actions."""
    catalog = search_documents(read_table(spark, data_dir, "restaurants"), read_table(spark, data_dir, "restaurant_categories"))
    found = written(index_differences(catalog, search_index_sync(spark, data_dir)), "index-differences")
    repairs(found).write.parquet(os.path.join(out_dir or new_work_dir(spark, "index-repairs"), "repairs"))
    return found.select("id", "status", "fields")
