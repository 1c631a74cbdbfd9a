"""Versioned table updates are atomic and rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor

from offblock.sinks.versioned import RETAINED_VERSIONS, VersionedTable
from tests.support import SuddenStop, assert_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, value string")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), floor(col("id") / 10))
    table.append(pairs((1, "old"), (2, "old"), (-11, "old")))
    unaffected_files = table.read([-2]).inputFiles()
    table.upsert(pairs((2, "new"), (25, "new")), ["id"])
    assert table.read([-2]).inputFiles() == unaffected_files
    assert_rows(
        VersionedTable(spark, str(tmp_path)).read(),
        [(1, "old"), (2, "new"), (-11, "old"), (25, "new")],
    )


def test_uncommitted_update_is_not_visible(
    spark, tmp_path, pairs, stop_before_publishing
):
    VersionedTable(spark, str(tmp_path)).append(pairs((1, "old")), {"batch": 0})
    stop_before_publishing(1)
    with pytest.raises(SuddenStop):
        VersionedTable(spark, str(tmp_path)).replace(pairs((1, "new")), {"batch": 1})
    table = VersionedTable(spark, str(tmp_path))
    assert_rows(table.read(), [(1, "old")])
    assert table.note == {"batch": 0}
    assert len(table.unused_folders()) == 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path, pairs):
    writer_a = VersionedTable(spark, str(tmp_path))
    writer_b = VersionedTable(spark, str(tmp_path))
    writer_a.append(pairs((1, "first")))
    with pytest.raises(FileExistsError):
        writer_b.append(pairs((1, "second")))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(1, "first")])


def test_writer_removes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).append(spark.range(1))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path))
    for row_count in range(RETAINED_VERSIONS + 2):
        table.replace(spark.range(row_count))
    assert len(list((tmp_path / "data").iterdir())) == RETAINED_VERSIONS + 1
    assert previous_run_dir in map(Path, table.unused_folders())


def test_read_raises_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
