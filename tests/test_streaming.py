import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_rows_equal, sf_dir
from threadmill.plans import engagement as E
from threadmill.sources.tables import Tables
from threadmill.streaming import clicks as S


def land(spark, log, landing, months):
    """Land the log in the given loaded_at months, one write per month, in order."""
    for m in months:
        part = log.where(F.date_format("loaded_at", "yyyy-MM") == m)
        part.coalesce(2).write.mode("append").parquet(landing)


def _months(log):
    return sorted(r[0] for r in log.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())


def test_archive_stream_survives_restart_and_equals_batch(spark):
    d = sf_dir("sf0.01")
    log = Tables(spark, d).click_log
    root = tempfile.mkdtemp(prefix="tm-stream-")
    landing, archive, ckpt = (os.path.join(root, x) for x in ("landing", "archive", "ckpt"))
    months = _months(log)
    land(spark, log, landing, months[:3])
    S.click_archive_stream(spark, landing, archive, ckpt, max_files_per_trigger=2)
    first = S.read_archive(spark, archive).count()
    land(spark, log, landing, months[3:])
    S.click_archive_stream(spark, landing, archive, ckpt, max_files_per_trigger=2)
    S.click_archive_stream(spark, landing, archive, ckpt)   # nothing new: nothing written
    got = [tuple(r) for r in S.read_archive(spark, archive).collect()]
    want = [tuple(r) for r in E.clean_clicks_job(spark, d).collect()]
    assert 0 < first < len(got)
    assert_rows_equal(got, want)
    parts = {p for p in os.listdir(archive) if p.startswith("local_month=")}
    assert len(parts) >= 6


def test_online_time_stream_counts_late_clicks_and_equals_batch(spark):
    d = sf_dir("sf0.01")
    t = Tables(spark, d)
    root = tempfile.mkdtemp(prefix="tm-stream-")
    landing, state, out, ckpt = (os.path.join(root, x) for x in ("landing", "state", "out", "ckpt"))
    months = _months(t.click_log)
    land(spark, t.click_log, landing, months[:2])
    S.online_time_stream(spark, landing, t.portal_users, state, out, ckpt, max_files_per_trigger=1)
    land(spark, t.click_log, landing, months[2:])
    S.online_time_stream(spark, landing, t.portal_users, state, out, ckpt, max_files_per_trigger=3)
    got = [tuple(r) for r in S.read_online_time(spark, out).collect()]
    want = [(r.customer_id, r.date, r.online_min)
            for r in E.customer_online_time_job(spark, d).collect()]
    assert_rows_equal(got, want)


def test_replayed_micro_batch_changes_nothing(spark):
    d = sf_dir("sf0.01")
    t = Tables(spark, d)
    root = tempfile.mkdtemp(prefix="tm-stream-")
    state, out = os.path.join(root, "state"), os.path.join(root, "out")
    upsert = S._upsert_online_time(t.portal_users, state, out)
    log = t.click_log
    first = log.where(F.col("loaded_at") < F.lit("2024-09-01"))
    rest = log.where(F.col("loaded_at") >= F.lit("2024-09-01"))
    upsert(first, 0)
    upsert(rest, 1)
    before = sorted(tuple(r) for r in S.read_online_time(spark, out).collect())
    upsert(rest, 1)          # the same batch again, as after a failure between commit steps
    after = sorted(tuple(r) for r in S.read_online_time(spark, out).collect())
    assert before == after
    want = [(r.customer_id, r.date, r.online_min) for r in E.customer_online_time_job(spark, d).collect()]
    assert_rows_equal(after, want)
