"""Test output publishing, versioned tables and ordered text files."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cloakroom.sinks.tables import VersionedTable
from cloakroom.sinks.text_files import write_text_file, write_text_files
from cloakroom.storage import Location, shared_folder
from tests.support import row_multiset, content, table


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Location(
        spark, tmp_path / "out"
    ).publishing() as staging_dir:
        (staging_dir / "half").write_text("written")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


def test_existing_output_is_never_overwritten(spark, tmp_path):
    target = Location(spark, tmp_path / "out")
    target.write_text("first")
    with pytest.raises(FileExistsError):
        target.write_text("second")
    with pytest.raises(FileExistsError), target.publishing():
        pass
    assert target.read_text() == "first"


def test_location_rejects_path_traversal(spark, tmp_path):
    assert str(Location(spark, tmp_path) / "/a//./b/") == f"{tmp_path}/a/b"
    with pytest.raises(ValueError, match="leads out"):
        Location(spark, tmp_path) / "a/../../b"


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert str(shared_folder(spark)) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_named_writes_are_idempotent_and_reads_are_snapshots(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "table", "id bigint")
    assert versioned_table.read().isEmpty()
    versioned_table.append(spark.range(2), "first")
    snapshot_df = versioned_table.read()
    versioned_table.append(spark.range(5), "first")
    versioned_table.append(spark.range(1), "second")
    counts_df = (
        snapshot_df.groupBy().count().union(versioned_table.read().groupBy().count())
    )
    assert row_multiset(counts_df) == row_multiset([(2,), (3,)])


def test_failed_replace_keeps_current_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "table", "id bigint")
    versioned_table.append(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        versioned_table.replace(
            versioned_table.read().filter(
                F.assert_true(F.col("id") < 2, "stopped").isNull()
            ),
            "second",
        )
    assert versioned_table.read().count() == 3
    versioned_table.replace(versioned_table.read().filter("id = 1"), "second")
    assert versioned_table.read().collect() == [(1,)]


@pytest.mark.parametrize("count", [0, 1, 9000])
def test_output_is_ordered_part_files_for_any_row_count(spark, tmp_path, count):
    lines_df = (
        spark.range(count)
        .repartition(5)
        .selectExpr("id", "rpad(id, 1000, ' ') AS line")
    )
    write_text_file(lines_df, Location(spark, tmp_path / "out.txt"), ["id"])
    part_files = list((tmp_path / "out.txt").glob("part-*"))
    assert part_files and (len(part_files) > 1) == (count > 1)
    assert content(tmp_path / "out.txt") == "".join(
        f"{i:<1000}\n" for i in range(count)
    )


def test_multiple_outputs_are_written_in_one_job_and_never_overwritten(spark, tmp_path):
    lines_df = (
        spark.range(403)
        .repartition(5)
        .selectExpr("id", "id div 400 AS file", "concat(' ', id, '\"') AS line")
    )
    filenames_df = table(
        spark,
        "file bigint, name string",
        enumerate(["large.txt", "deep/small.txt", "empty.txt"]),
    )
    write_text_files(
        lines_df,
        Location(spark, tmp_path),
        filenames_df,
        key="file",
        order_by=["id"],
        header="head",
    )
    assert len(list((tmp_path / "large.txt").glob("part-*"))) > 1
    with pytest.raises(FileExistsError):
        write_text_files(
            lines_df,
            Location(spark, tmp_path),
            filenames_df,
            key="file",
            order_by=["id"],
        )
    assert content(tmp_path / "large.txt") == "head\n" + "".join(
        f' {i}"\n' for i in range(400)
    )
    assert content(tmp_path / "deep/small.txt") == 'head\n 400"\n 401"\n 402"\n'
    assert content(tmp_path / "empty.txt") == "head\n"


def test_staged_data_is_cleaned_up_when_job_is_killed(tmp_path):
    script = (
        "import os, sys; from cloakroom.session import get_session; from cloakroom.storage import Location\n"
        "with Location(get_session(), sys.argv[1]).staging() as scratch:\n"
        "    (scratch / 'values').write_text('clear'); print('staged', flush=True); os.kill(os.getpid(), 9)"
    )
    # Capturing output blocks until EOF, so this also waits for the job's JVM to exit.
    result = subprocess.run(
        [sys.executable, "-c", script, tmp_path],
        capture_output=True,
        cwd=Path(__file__).parents[1],
    )
    assert b"staged" in result.stdout and list(tmp_path.iterdir()) == []
