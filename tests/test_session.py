import os
import tempfile
from types import SimpleNamespace

import pytest

from threadmill.session import checkpoint_root, scratch_path


def test_scratch_folders_live_below_the_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="tm-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    assert checkpoint_root(spark) == root
    a, b = scratch_path(spark, "stage"), scratch_path(spark, "stage")
    assert a.startswith(os.path.join(root, "threadmill", "stage")) and a != b


def test_session_pins_utc_and_ansi(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: None), sparkContext=SimpleNamespace(
        master="spark://host:7077", getConf=lambda: SimpleNamespace(get=lambda key, default=None: None)))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
