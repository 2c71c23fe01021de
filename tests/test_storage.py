from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfit.session import run_concurrently
from tallyfit.sources.file_system import FileSystem
from tallyfit.sources.versions import VersionedFolder
from tallyfit.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    new_work_folder,
    checkpoint_df,
    ensure_shared_folder,
    temporary_work_folder,
)
from tests.support import column


def make_stub_session(master: str, conf: dict):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first, second = (new_work_folder(cluster_session, "job") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs:///shared/tallyfit/job-")
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_only_local_session_falls_back_to_temporary_folder():
    local_session = make_stub_session("local[2]", {})
    assert (
        ensure_shared_folder(local_session)
        == ensure_shared_folder(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
            ensure_shared_folder(make_stub_session(master, {}))


def test_temporary_folder_is_deleted_on_failure_without_affecting_siblings(spark):
    sibling_folder = new_work_folder(spark, "job")
    spark.range(1).write.parquet(sibling_folder)
    with pytest.raises(OSError, match="stopped"), temporary_work_folder(
        spark, "job"
    ) as folder:
        spark.range(1).write.parquet(folder)
        raise OSError("stopped")
    fs = FileSystem(spark, folder)
    assert fs.matching(sibling_folder) and not fs.matching(folder)


def test_checkpointed_df_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before\n")
    checkpointed_df = checkpoint_df(spark.read.text(str(source)))
    source.write_text("after!\n")
    assert column(checkpointed_df) == ["before"]


def test_readers_ignore_partially_written_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("a")
    folder.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("long"))
    with pytest.raises(Exception, match="stopped"):
        folder.publish({"a": spark.range(5, 6), "b": failing_df})
    assert column(folder.read("a")) == [0]

    VersionedFolder(spark, str(tmp_path)).publish({"a": spark.range(9, 10)})
    assert list(folder.versions()) == [0, 1]
    assert column(folder.read("a")) == [9]
    assert sorted(column(folder.read_all("a"))) == [0, 9]


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).publish({"a": spark.range(1)})
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        folder.publish({"a": spark.range(1)})
    folder.drop_superseded(keep=1)
    assert list(folder.versions()) == [0, 3]
    assert folder.folder_of(0) in folder.superseded(keep=1)
    assert folder.folder_of(3) not in folder.superseded(keep=1)


def test_numbered_versions_are_written_and_read_without_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(FileSystem, "matching")
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(2):
        folder.publish({"a": spark.range(version, version + 1)}, version)
    assert [folder.has(version) for version in range(3)] == [True, True, False]
    assert column(folder.read("a", 0)) == [0]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(5)], 3) == [
        0,
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
