from __future__ import annotations

import os
from contextlib import contextmanager
from unittest import mock

import pytest

from kerbside.session import build_session
from kerbside.settings import IntSetting
from kerbside.sources.filesystem import FileSystemClient
from tests.made_up import make_training_tables, make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(setting: IntSetting | str, value: object) -> None:
        key = setting.key if isinstance(setting, IntSetting) else setting
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_city() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd-town"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def busy_town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("busy-town"), **make_training_tables())


@pytest.fixture(scope="session")
def ghost_town(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("ghost-town"))


@pytest.fixture
def stop_once():
    """Return a context manager that injects a failure just before or after a table commit."""
    original_publish = FileSystemClient.publish

    @contextmanager
    def inject_failure(table: str, after_commit: bool = False):
        def failing_publish(fs: FileSystemClient, location: str, line: str) -> None:
            is_target_commit = f"/{table}/_commits/" in location
            if after_commit or not is_target_commit:
                original_publish(fs, location, line)
            if is_target_commit:
                raise OSError("stopped by the test")

        with mock.patch.object(FileSystemClient, "publish", failing_publish):
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
