"""Order-dependent building blocks: gap-free numbering, first-wins, and ordered folds.

Spark has no global row order, so every operator here takes an explicit order
(``seq``, a request time, a position) and never relies on partition order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Width, in units of the order key, of the range buckets used by dense_number.
# A bucket is numbered by one task; only the table of bucket sizes (rows / width
# entries) is ordered as a whole.
DEFAULT_BUCKET_WIDTH = 1 << 20


def seq_bucket(c: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Range bucket of a numeric order key."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width))


def time_bucket(ts: Column | str, seconds: int = 60) -> Column:
    """Range bucket of a timestamp_ntz order key, computed from its wall-clock fields.

    No session time zone is involved, so the bucket never decreases along the
    timestamp (a zone's daylight-saving fold would repeat wall times).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = (F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col))
    return F.floor(secs / F.lit(seconds))


def dense_number(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "n",
    start: int = 1,
) -> DataFrame:
    """Add gap-free ordinals ``start, start+1, ...`` in the given total order.

    ``bucket`` must be non-decreasing along ``order`` (for example the order key
    divided by a width). Rows are numbered within their bucket by a window
    partitioned on the bucket, and each bucket is offset by the running total of
    the sizes of the buckets before it. Only the bucket-size table is ordered as a
    whole, so no task ever holds the full input.
    """
    b = df.withColumn("_bkt", bucket)
    sizes = b.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_bsize"))
    running = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bkt", F.coalesce(F.sum("_bsize").over(running), F.lit(0)).alias("_boff"))
    within = Window.partitionBy("_bkt").orderBy(*order)
    return (
        b.join(offsets, "_bkt")
        .withColumn(name, (F.col("_boff") + F.row_number().over(within) + F.lit(start - 1)).cast("long"))
        .drop("_bkt", "_boff")
    )


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column, value: Column, name: str,
    how: str = "max", own: bool = True,
) -> DataFrame:
    """Add ``name``: the max or sum of ``value`` over the rows of the same ``keys`` up to this one in ``order``.

    Without ``own`` the row itself does not count. ``chunk`` must be non-decreasing along ``order``: the rows of one key
    are ordered chunk by chunk, and what came before a chunk is carried over from the small table of chunk totals. So a
    key that holds a large share of the rows is spread over as many tasks as it has chunks. ``df`` is read twice.
    """
    total = {"max": F.max, "sum": F.sum}[how]
    rows = df.withColumns({"_chunk": chunk, "_value": value})
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_chunk").agg(total("_value").alias("_total"))
    carried = totals.select(*keys, "_chunk", total("_total").over(before).alias("_carried"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    rows = rows.withColumn("_inside", total("_value").over(inside)).join(carried, [*keys, "_chunk"])
    both = F.greatest("_inside", "_carried") if how == "max" else F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return rows.withColumn(name, both).drop("_chunk", "_value", "_inside", "_carried")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row per key in the given ascending order (first-wins deduplication).

    Written as a ``min_by`` aggregate rather than a ranking window, so Spark
    combines map-side before the shuffle and a key holding many rows costs one
    partial row per task instead of one long sorted group.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in payload])


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    make_state: Callable[[], object],
    step: Callable[[object, dict], dict | None],
    schema: StructType,
    finish: Callable[[object, tuple], dict | None] | None = None,
) -> DataFrame:
    """Run a per-key state machine over rows in ``order``, one row at a time.

    The input is hash-partitioned on ``keys`` and sorted within partitions, then
    streamed through ``mapInPandas``: a task holds one Arrow batch and the state
    of the current key only, so even a key holding a large share of the rows is
    streamed rather than collected. ``step(state, row)`` returns an output row
    (a dict matching ``schema``) or None; ``finish(state, key)``, when given,
    may add one row after the last row of each key (for example the key's final
    state). The result is deterministic, so a task recomputed after an executor
    loss yields the same rows.
    """
    key_list = list(keys)
    names = schema.fieldNames()

    def frame(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in names})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in key_list)
                if k != current:
                    if finish is not None and current is not None:
                        tail = finish(state, current)
                        if tail is not None:
                            out.append(tail)
                    current = k
                    state = make_state()
                res = step(state, rec)
                if res is not None:
                    out.append(res)
            if out:
                yield frame(out)
        if finish is not None and current is not None:
            tail = finish(state, current)
            if tail is not None:
                yield frame([tail])

    # 64-bit integers travel as text: pandas would turn a nullable long column
    # into float64 and lose the low bits of 63-bit ids.
    as_text = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, LongType) else F.col(f.name)
               for f in df.schema.fields]
    parted = df.repartition(*key_list).sortWithinPartitions(*key_list, *order).select(*as_text)
    return parted.mapInPandas(run, schema)


def opt_int(v) -> int | None:
    """An optional integer from a pandas cell (None, NaN, float, int or decimal text)."""
    if v is None or (isinstance(v, float) and v != v):
        return None
    return int(v)
