"""Order-dependent scans (next row, running sums) that do not put one key in one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts every row of a key in a
single task, so one hot customer or machine becomes the straggler of the whole
job.  These operators scan in two levels instead:

1. rows are split by ``(keys, time bucket)`` and the window runs inside each
   bucket, so the work of a hot key spreads over many tasks;
2. one small row per bucket carries what crosses bucket edges (the bucket's
   first value, its total); a window over the buckets of a key finishes the
   scan.  With a day in ``keys`` and one-minute buckets, that window sees at
   most 1,440 rows per key, whatever the volume;
3. the bucket results are joined back on ``(keys, bucket)``.

Both levels are built-in window functions, so the plan stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.dates import micros

DEFAULT_BUCKET_MICROS = 60_000_000  # one minute
BUCKET = "_tm_bucket"


def _bucket(order_col: str, bucket_micros: int):
    return F.floor(micros(order_col) / F.lit(bucket_micros)).cast("long")


def cluster_by_time_bucket(df: DataFrame, keys: Sequence[str], order_col: str,
                           bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add the time bucket column and hash-partition rows by (keys, bucket).

    One exchange then serves every later step keyed by (keys, bucket) or
    finer: an aggregate of repeated instants, the in-bucket windows of
    ``next_in_order`` and ``exclusive_running_sum``, and their per-bucket
    edge aggregates.  The bucket column is kept until the caller drops it.
    Rows without a key or order value have no timeline and are left out; the
    explicit filter also keeps the plan branches identical, so the exchange
    is reused rather than repeated.
    """
    present = F.col(order_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present).withColumn(BUCKET, _bucket(order_col, bucket_micros))
            .where(F.col(BUCKET).isNotNull())
            .repartition(*keys, BUCKET))


def _staged(df: DataFrame, order_col: str, bucket_micros: int):
    if BUCKET in df.columns:
        return df, False
    return df.withColumn(BUCKET, _bucket(order_col, bucket_micros)), True


def next_in_order(df: DataFrame, keys: Sequence[str], order_col: str, out_col: str,
                  bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out_col`` = ``order_col`` of the next row of the same key.

    Rows of one key must have distinct ``order_col`` values (collapse repeats
    first); the last row of a key gets null.  ``keys`` should bound the number
    of buckets per key (for example by including a date).  The bucket edges
    are taken from the in-bucket window's output (each bucket's first row),
    so both branches of the plan share one shuffle of the rows.
    """
    keys = list(keys)
    b = BUCKET
    staged, own = _staged(df, order_col, bucket_micros)
    inner = Window.partitionBy(*keys, b).orderBy(order_col)
    staged = (staged.withColumn("_tm_next_in", F.lead(order_col).over(inner))
              .withColumn("_tm_rank", F.row_number().over(inner)))
    edges = (staged.where(F.col("_tm_rank") == 1)
             .select(*keys, b, F.col(order_col).alias("_tm_first"))
             .withColumn("_tm_next_first",
                         F.lead("_tm_first").over(Window.partitionBy(*keys).orderBy(b)))
             .select(*keys, b, "_tm_next_first"))
    out = (staged.join(edges, [*keys, b], "left")
           .withColumn(out_col, F.coalesce("_tm_next_in", "_tm_next_first"))
           .drop("_tm_next_in", "_tm_next_first", "_tm_rank"))
    return out.drop(b) if own else out


def exclusive_running_sum(df: DataFrame, keys: Sequence[str], order_col: str,
                          value_col: str, out_col: str,
                          bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over the earlier rows of the same key."""
    keys = list(keys)
    b = BUCKET
    staged, own = _staged(df, order_col, bucket_micros)
    ordered = Window.partitionBy(*keys, b).orderBy(order_col)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = (staged.withColumn("_tm_in", F.coalesce(F.sum(value_col).over(before), F.lit(0)))
              .withColumn("_tm_total", F.sum(value_col).over(whole))
              .withColumn("_tm_rank", F.row_number().over(ordered)))
    outer = (Window.partitionBy(*keys).orderBy(b)
             .rowsBetween(Window.unboundedPreceding, -1))
    edges = (staged.where(F.col("_tm_rank") == 1).select(*keys, b, "_tm_total")
             .withColumn("_tm_before", F.coalesce(F.sum("_tm_total").over(outer), F.lit(0)))
             .select(*keys, b, "_tm_before"))
    out = (staged.join(edges, [*keys, b], "left")
           .withColumn(out_col, F.col("_tm_before") + F.col("_tm_in"))
           .drop("_tm_in", "_tm_before", "_tm_total", "_tm_rank"))
    return out.drop(b) if own else out


def gapless_row_number(df: DataFrame, keys: Sequence[str], block_cols: Sequence[str],
                       within_cols: Sequence[str], out_col: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in (block_cols, within_cols) order.

    The rows of a block (for example one landed page) are gathered in one row, so
    blocks must be small, and numbered as ``numbered_pages`` does.
    """
    pages = [*keys, *block_cols]
    rest = [c for c in df.columns if c not in pages and c not in within_cols]
    blocks = df.groupBy(*pages).agg(F.sort_array(F.collect_list(F.struct(*within_cols, *rest))).alias("_tm_rows"))
    return numbered_pages(blocks, keys, block_cols, "_tm_rows", out_col).select(*pages, "_tm_rows.*", out_col)


def numbered_pages(pages: DataFrame, keys: Sequence[str], page_cols: Sequence[str], items: str,
                   out_col: str) -> DataFrame:
    """Explode the array column ``items`` and number its elements per key from 0, in the order of the pages.

    The sizes of the earlier pages' arrays give each page its first number, so
    only one row per page is ordered and the elements are never shuffled.
    """
    before = (Window.partitionBy(*keys).orderBy(*page_cols).rowsBetween(Window.unboundedPreceding, -1))
    size = F.coalesce(F.greatest(F.size(items), F.lit(0)), F.lit(0))
    first = F.coalesce(F.sum(size).over(before), F.lit(0))
    others = [c for c in pages.columns if c != items]
    return (pages.withColumn("_tm_first", first)
            .select(*others, "_tm_first", F.posexplode(items).alias("_tm_at", items))
            .withColumn(out_col, (F.col("_tm_first") + F.col("_tm_at")).cast("int")).drop("_tm_first", "_tm_at"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence) -> DataFrame:
    """Keep the first row of each key in the given order (a top-1 window).

    Spark plans ``row_number() == 1`` as a group limit that is applied before
    the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_tm_rn", F.row_number().over(w)).where(F.col("_tm_rn") == 1).drop("_tm_rn")
