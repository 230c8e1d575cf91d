"""Tests for session configuration, the shared working directory and concurrent jobs."""

import os
from unittest import mock

import pytest

from staylake.operators.sizing import materialize, scratch_space
from staylake.session import (
    FILE_LISTING_PARALLELISM_KEY,
    TUNING_SETTINGS,
    run_concurrently,
    tuned,
    working_folder,
)


def test_tuning_respects_user_settings_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set(FILE_LISTING_PARALLELISM_KEY, "3")
    original_conf = session.conf.getAll
    with tuned(session):
        assert session.conf.getAll == original_conf | TUNING_SETTINGS
    assert session.conf.getAll == original_conf


def test_working_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        working_folder(cluster_session, "rows")


def test_scratch_space_cleans_up_only_data_materialized_in_its_scope(spark, tmp_path):
    with mock.patch(
        "staylake.operators.sizing.working_folder",
        side_effect=[f"{tmp_path}/{name}" for name in "abc"],
    ):
        outer_df = materialize(spark.range(3))
        with scratch_space(spark):
            run_concurrently(spark, [lambda: materialize(spark.range(1))] * 2)
            assert sorted(os.listdir(tmp_path)) == ["a", "b", "c"]
    assert (os.listdir(tmp_path), outer_df.count()) == (["a"], 3)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
