"""Test the library's cluster requirements using mocks in place of a real cluster."""

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from touchline.models import strength
from touchline.operators import neighbours, selection
from touchline.session import get_shared_dir
from touchline.sources.database import Database


def mock_session(master, settings):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=Mock(get=settings.get, getAll=settings))


def test_shared_dir_uses_configured_checkpoint_dir():
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_local_fallbacks_apply_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(mock_session("local[4]", {})).startswith(str(tmp_path))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_dir(mock_session(master, {}))
        with pytest.raises(ValueError, match="touchline.jdbc.url"), Database.of_session(
            mock_session(master, {})
        ):
            pass


def test_executor_code_unpickles_without_the_package_installed():
    pickled = cloudpickle.dumps(
        [selection.knapsack, neighbours._find_nearest_in_tile, strength._solve_league]
    )
    script = "import pickle, sys; sys.modules['touchline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
