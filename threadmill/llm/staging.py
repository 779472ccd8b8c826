"""Intermediate tables of the text operators, written to the session's shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from threadmill.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# paths that staged wrote in the innermost operator that drops them
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The landed documents, pruned to the named columns if any are given."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once as Parquet and read it back.

    This cuts lineage, so that a lost executor costs a reread instead of a
    recomputation, and gives the planner the table's true size.  The shuffle files of
    the write go as soon as it is done, instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    if _written.get() is not None:
        _written.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def keeping_last(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The operator with the tables that it staged deleted when it returns, but for the last one.

    Its result may read no other of them.  The last one goes with the tables of the
    operator around it, if that drops its own too.
    """
    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        own: list[str] = []
        outer = _written.set(own)
        try:
            result = operator(df, *args, **kwargs)
        finally:
            _written.reset(outer)
        jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, own[:-1]):
            path.getFileSystem(conf).delete(path, True)
        if _written.get() is not None:
            _written.get().extend(own[-1:])
        return result

    return run
