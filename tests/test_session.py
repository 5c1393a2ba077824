"""Test that jobs preserve the caller's session state and write intermediate results to its shared folder."""

import time
from types import SimpleNamespace

import pytest

from feedworks.session import run_concurrently, using_settings
from feedworks.workspace import materialize_as_parquet, get_shared_folder


def test_settings_are_scoped_to_context_and_do_not_override_caller_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with using_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["8", "5"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_concurrent_actions_inherit_local_properties_and_finish_before_error_is_raised(
    spark,
):
    observed_teams = []

    def run_action(_name, seconds):
        time.sleep(seconds)
        observed_teams.append(spark.sparkContext.getLocalProperty("team"))
        return 1 / seconds

    spark.sparkContext.setLocalProperty("team", "billing")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_action, {"failing": 0, "slow": 0.2})
    assert observed_teams == ["billing", "billing"]


def test_scratch_tables_are_written_to_shared_folder(spark):
    (path,) = materialize_as_parquet(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
