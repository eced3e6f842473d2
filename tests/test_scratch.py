"""Test that intermediate tables are written to the checkpoint directory shared by all executors."""

from types import SimpleNamespace

import pytest

from supplylake.scratch import CHECKPOINT_DIR_SETTING, materialize, get_checkpoint_dir


def make_fake_session(master: str, **conf) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", **{CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(make_fake_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_fake_session("yarn"))


def test_materialize_truncates_lineage_by_writing_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file://") in path
        for path in materialized_df.inputFiles()
    )
