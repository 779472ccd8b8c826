import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import sf_dir
from threadmill.sources import scans
from threadmill.sources.tables import Tables


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="tm-src-"), name)


def test_jdbc_round_trip_pushes_projection_and_range(spark):
    # an in-memory embedded database inside the Spark JVM: no server, no port
    url = "jdbc:derby:memory:tm_moves;create=true"
    moves = Tables(spark, sf_dir("sf0.001")).stock_moves.select("move_id", "move_date", "item_id", "qty1")
    moves.write.format("jdbc").option("url", url).option("dbtable", "MOVES").mode("overwrite").save()
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    got = scans.jdbc_scan(spark, url, "MOVES", ["MOVE_ID", "MOVE_DATE", "QTY1"], "MOVE_DATE", lo, hi,
                          partition_column="MOVE_ID", lower_bound=0, upper_bound=10**10, num_partitions=4)
    want = moves.where(F.col("move_date").between(lo, hi))
    assert got.count() == want.count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ReadSchema" in plan


def test_event_log_scan_reads_a_half_open_range(spark):
    path = fresh("clicks_json")
    log = Tables(spark, sf_dir("sf0.001")).click_log.drop("loaded_at")
    log.write.json(path)
    lo, hi = dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1)
    got = scans.event_log_scan(spark, path, lo, hi)
    assert got.schema == scans.CLICK_DOCUMENT_SCHEMA
    assert got.count() == log.where((F.col("ts") >= lo) & (F.col("ts") < hi)).count() > 0
