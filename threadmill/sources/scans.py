"""Scans of the systems the plant's data comes from: databases, document logs, lookup sheets.

* ``jdbc_scan`` reads a database table through Spark's JDBC source.  The
  column list and the date range are applied to the DataFrame, so Spark
  pushes both into the database query; a numeric ``partition_column`` splits
  the read into parallel range queries.
* ``event_log_scan`` reads exported log documents (JSON lines) with a declared
  schema and a half-open time range, the same schema a stream would use.
* ``csv_lookup_scan`` reads a small rule or lookup sheet exported as CSV with
  a header and a declared schema (no inference).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.functions.dates import in_closed_range
from threadmill.sources.tables import SCHEMAS

CLICK_DOCUMENT_SCHEMA = T.StructType([f for f in SCHEMAS["click_log"].fields if f.name != "loaded_at"])


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              date_col: str | None = None, lo=None, hi=None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """A database table as a DataFrame, with projection and a closed date range pushed down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    if columns:
        df = df.select(*columns)
    if date_col is not None:
        df = df.where(in_closed_range(date_col, lo, hi))
    return df


def event_log_scan(spark: SparkSession, path: str, lo=None, hi=None,
                   schema: T.StructType = CLICK_DOCUMENT_SCHEMA, ts_col: str = "ts") -> DataFrame:
    """Log documents with a declared schema, in the half-open range [lo, hi) of ``ts_col``."""
    df = spark.read.schema(schema).json(path)
    if lo is not None:
        df = df.where(F.col(ts_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(ts_col) < F.lit(hi))
    return df


def csv_lookup_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A lookup sheet exported as CSV with a header row."""
    return spark.read.csv(path, header=True, schema=schema)
