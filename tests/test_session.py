"""Work folders come from the session's shared checkpoint folder, never from a local default."""

from types import SimpleNamespace

import pytest

from aerolake.session import shared_dir, table_path, work_folder


def stand_in(conf_value, context_value):
    """A minimal object shaped like a SparkSession for the two settings read."""
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: conf_value if key == "spark.checkpoint.dir" else default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: context_value),
    )


def test_work_folder_is_fresh_and_under_the_shared_folder():
    session = stand_in("hdfs://nn/shared/ckpt/", None)
    a, b = work_folder(session, "job"), work_folder(session, "job")
    assert a != b and a.startswith("hdfs://nn/shared/ckpt/aerolake/job-")


def test_context_checkpoint_dir_is_used_when_the_setting_is_absent():
    assert shared_dir(stand_in(None, "file:/shared/x")) == "file:/shared/x"


def test_no_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(stand_in(None, None))


def test_table_path():
    assert table_path("/lake/modelled/", "flights") == "/lake/modelled/flights.parquet"
