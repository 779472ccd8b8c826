"""Click-log streams: the cleaned archive and customer online time, kept up to date.

Clicks land in a folder as Parquet files, in landing order; some land days
after they happened.  Both jobs read that folder with Structured Streaming
and a declared schema, and both survive restarts through their checkpoints.

* ``click_archive_stream`` cleans each landed click once and appends it to an
  archive partitioned by local month.  The file sink commits each micro-batch
  in its own log, so a restarted query neither loses nor rewrites rows.
* ``online_time_stream`` keeps customer online time per local day.  Each
  micro-batch stores its mapped clicks in a state table partitioned by
  (local date, batch id), recomputes online time only for the (customer,
  local date) pairs it touched, from all stored clicks of those pairs, and
  replaces those dates in the output, carrying over the other customers'
  rows.  A click landing days late therefore corrects the day it belongs to,
  and a replayed batch overwrites its own partitions, so reruns are
  idempotent.  The touched dates (a handful per batch) prune the state
  partitions, so a batch reads only the days and customers it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.plans import engagement as E
from threadmill.sources.sinks import path_exists, replace_partitions
from threadmill.sources.tables import SCHEMAS

ARCHIVE_COLUMNS = ["user_name", "user_id", "local_date", "local_ts", "action", "description"]


def _landed_clicks(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(SCHEMAS["click_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def click_archive_stream(spark: SparkSession, landing_dir: str, archive_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Clean every landed click once into an archive partitioned by local month.

    Runs until the files present at start are consumed (``availableNow``); a
    later start with the same checkpoint continues where this one stopped.
    """
    clean = E.clean_clicks(_landed_clicks(spark, landing_dir, max_files_per_trigger))
    q = (clean.withColumn("local_month", F.trunc("local_date", "month"))
         .writeStream.format("parquet")
         .option("path", archive_dir)
         .option("checkpointLocation", checkpoint_dir)
         .partitionBy("local_month")
         .trigger(availableNow=True)
         .start())
    if wait:
        q.awaitTermination()
    return q


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Committed archive rows (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(archive_dir).select(*ARCHIVE_COLUMNS)


def _upsert_online_time(users: DataFrame, state_dir: str, output_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mapped = E.mapped_clicks(E.clean_clicks(batch), users).select(
            "customer_id", "local_date", "local_ts", "user_name")
        (mapped.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("local_date", "batch_id").parquet(state_dir))
        if not path_exists(spark, state_dir):
            return
        state = spark.read.parquet(state_dir)
        touched = (state.where(F.col("batch_id") == batch_id)
                   .select("customer_id", "local_date").distinct())
        dates = [r[0] for r in touched.select("local_date").distinct().collect()]
        if not dates:
            return
        # Only the touched customers of the touched dates are recomputed; the date
        # filter prunes state partitions, the semi join keeps the touched customers.
        clicks = (state.where(F.col("local_date").isin(dates)).drop("batch_id")
                  .join(touched, ["customer_id", "local_date"], "left_semi"))
        fresh = E.online_time_from_mapped(clicks)
        keys = touched.withColumnRenamed("local_date", "date")
        if path_exists(spark, output_dir):
            kept = (spark.read.parquet(output_dir).where(F.col("date").isin(dates))
                    .join(keys, ["customer_id", "date"], "left_anti"))
            fresh = fresh.unionByName(kept.select(*fresh.columns))
        replace_partitions(spark, fresh, output_dir, "date", dates, reads_target=True)
    return run


def online_time_stream(spark: SparkSession, landing_dir: str, users: DataFrame, state_dir: str,
                       output_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Maintain customer online time per local day from the landed click stream."""
    q = (_landed_clicks(spark, landing_dir, max_files_per_trigger)
         .writeStream.foreachBatch(_upsert_online_time(users, state_dir, output_dir))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True)
         .start())
    if wait:
        q.awaitTermination()
    return q


def read_online_time(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current online time per (customer, local date)."""
    return spark.read.parquet(output_dir).select("customer_id", "date", "online_min")
