"""Tests for the storage location of intermediate results and for scoped session settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from drawlake.scratch import CHECKPOINT_DIR, materialize, get_shared_folder
from drawlake.session import preferred_settings
from tests.helpers import temporary_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        path.startswith(f"file://{spark.conf.get(CHECKPOINT_DIR)}/") for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.test:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(stub_session)


def test_preferred_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    explicit_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    with temporary_settings(spark, {explicit_key: "1"}), preferred_settings(
        spark, {explicit_key: "2", unset_key: "2"}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("1", "2")
    assert (spark.conf.get(explicit_key, None), spark.conf.get(unset_key, None)) == (
        None,
        None,
    )
