"""Test that FileSystemClient uses the Spark session's file system configuration."""

from __future__ import annotations

from kerbside.sources.filesystem import FileSystemClient


def test_unqualified_path_resolves_to_default_file_system(spark, configure):
    assert (
        FileSystemClient(spark).qualified("/data/all tokens") == "file:/data/all tokens"
    )

    # The NameNode address is a placeholder and is never contacted.
    configure("fs.defaultFS", "hdfs://localhost:1")
    assert (
        FileSystemClient(spark).qualified("/data/tokens")
        == "hdfs://localhost:1/data/tokens"
    )
    assert FileSystemClient(spark).qualified("file:/data/tokens") == "file:/data/tokens"
