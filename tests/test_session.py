"""Test session defaults, concurrent actions and scratch space cleanup."""

import subprocess
import sys
import threading
from pathlib import Path

import pytest

from noonhouse.session import (
    SKEW_SETTINGS,
    get_shuffle_partitions,
    run_concurrently,
    tune_for_skew,
    using_shuffle_partitions,
)


def test_tune_for_skew_preserves_user_overrides(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(overridden_key, "1g")
    tune_for_skew(session)
    settings = {name: session.conf.get(name) for name in SKEW_SETTINGS}
    assert settings == SKEW_SETTINGS | {overridden_key: "1g"}


def test_shuffle_partitions_are_restored_after_error(spark):
    session = spark.newSession()
    original_partitions = get_shuffle_partitions(session)
    with pytest.raises(OSError), using_shuffle_partitions(
        session, original_partitions + 1
    ):
        assert get_shuffle_partitions(session) == original_partitions + 1
        raise OSError
    assert get_shuffle_partitions(session) == original_partitions


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail() -> None:
        failure_event.set()
        raise OSError

    def finish_after_failure() -> None:
        failure_event.wait()
        results.append(spark.range(3).count())

    with pytest.raises(OSError):
        run_concurrently(spark, fail, finish_after_failure)
    assert results == [3]


def test_application_exit_deletes_only_intermediate_tables(tmp_path):
    (tmp_path / "unrelated").mkdir()
    script = (
        "from noonhouse.session import build_session;"
        "from noonhouse.sources.scratch import written;"
        f"spark = build_session('local[1]', {{'spark.checkpoint.dir': {str(tmp_path)!r}}});"
        "print(*written(spark.range(1)).inputFiles())"
    )
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, text=True
    )
    assert f"{tmp_path}/rows-" in stdout
    assert not list(tmp_path.glob("rows-*")) and (tmp_path / "unrelated").exists()
