"""Tests for the shared working directory and for moving staged files to their destination."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from chaincrew.sources.files import FileSystem
from chaincrew.sources.workspace import materialize, get_shared_folder
from tests.interruptions import read_file_contents


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    spark_context.setCheckpointDir.assert_not_called()


def test_local_session_sets_default_checkpoint_dir_only_when_unconfigured():
    spark_context = Mock(master="local[8]", **{"getCheckpointDir.return_value": None})
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "/shared"
    spark_context.setCheckpointDir.assert_not_called()

    get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    spark_context.setCheckpointDir.assert_called_once()


def test_move_into_place_overwrites_existing_file(spark, tmp_path):
    (tmp_path / "draft").write_text("new")
    (tmp_path / "chart").write_text("old")
    FileSystem(spark, str(tmp_path)).move_into_place(
        f"{tmp_path}/draft", f"{tmp_path}/chart"
    )
    assert read_file_contents(tmp_path) == {"chart": b"new"}
