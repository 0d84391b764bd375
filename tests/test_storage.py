"""Tests for output folders, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from tests.support import create_df, collect_sorted
from touchline.errors import ConfigurationError, OutputNotReady
from touchline.session import session_settings
from touchline.sources import scratch
from touchline.sources.keyed_table import KeyedTable


def _create_key_value_df(spark, *rows):
    return create_df(spark, "key string, n long", rows)


def _interrupt_write(write_fn, spark):
    """Call ``write_fn`` with a DataFrame that raises partway through evaluation."""
    failing_df = spark.range(8).select(
        lit("a").alias("key"), expr("if(id < 7, id, raise_error('stop')) AS n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_fn(failing_df)


def test_write_overwrites_table_and_partial_write_is_not_readable(spark, outputs):
    outputs.write("table", _create_key_value_df(spark, ("a", 1)))
    assert collect_sorted(
        outputs.write("table", _create_key_value_df(spark, ("b", 2)))
    ) == [("b", 2)]
    _interrupt_write(lambda df: outputs.write("table", df), spark)
    with pytest.raises(OutputNotReady):
        outputs.read("table")


def test_empty_partitioned_table_preserves_schema(spark, outputs):
    assert outputs.write(
        "table", _create_key_value_df(spark), partition_by=["key"]
    ).dtypes == [("key", "string"), ("n", "bigint")]


def test_each_write_records_row_count_and_unique_version(spark, outputs):
    source_df = _create_key_value_df(spark, ("a", 1), ("b", 2), ("b", 3))
    versions = set()
    for df, expected_count in (
        (source_df, 3),
        (source_df.groupBy("key").count(), 2),
        (source_df.join(source_df.limit(0), "key", "semi"), 0),
    ):
        outputs.write("table", df, partition_by=["key"])
        versions.add(outputs.version("table"))
        assert outputs.row_count("table") == expected_count
    outputs.write_split("small", "large", source_df, col("n") < 3)
    assert (len(versions), outputs.row_count("small"), outputs.row_count("large")) == (
        3,
        2,
        1,
    )


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(OutputNotReady):
        table.read()
    table.replace(
        _create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
    )
    table.upsert(
        _create_key_value_df(spark, ("a", 6), (None, 7)),
        clear=_create_key_value_df(spark, ("a", 0), ("b", 0), ("c", 0)),
    )
    table.upsert(_create_key_value_df(spark, ("c", 8), ("c", 9)))
    assert collect_sorted(table.read()) == [("a", 6), ("c", 8), ("c", 9), (None, 7)]


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(_create_key_value_df(spark, ("a", 1)))
    _interrupt_write(table.replace, spark)
    _interrupt_write(table.upsert, spark)
    assert (table.version(), collect_sorted(table.read())) == (0, [("a", 1)])
    table.upsert(_create_key_value_df(spark, ("b", 2)))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_merge_is_idempotent_per_version(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
    for version in (0, 1, 1):
        before_df, after_df = table.merge(
            _create_key_value_df(spark, ("a", 5)), sum_by_key, version
        )
    assert (
        collect_sorted(before_df),
        collect_sorted(after_df),
        collect_sorted(table.read()),
    ) == ([("a", 5)], [("a", 10)], [("a", 10)])


def test_compaction_deletes_only_folders_written_by_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(
        _create_key_value_df(spark, ("old", 0))
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
    for n in range(1, 6):
        table.upsert(_create_key_value_df(spark, ("new", n)))
    assert collect_sorted(table.read()) == [("new", 5), ("old", 0)]
    assert sorted({int(folder.name[:12]) for folder in tmp_path.iterdir()}) == [
        0,
        2,
        3,
        4,
        5,
    ]


def test_small_batches_are_rolled_up_until_snapshot_threshold_is_reached(
    spark, tmp_path
):
    def list_versions(folder_type):
        return sorted(
            int(folder.name[:12]) for folder in tmp_path.glob(f"*-{folder_type}")
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
    expected = {str(n): n for n in range(100)}
    table.replace(_create_key_value_df(spark, *expected.items()))
    for n in range(1, 9):
        table.upsert(
            _create_key_value_df(spark, (str(n), -n)),
            clear=_create_key_value_df(spark, (str(2 * n), 0)),
        )
        expected[str(n)] = -n
        del expected[str(2 * n)]
    assert (list_versions("snapshot"), list_versions("rollup")) == ([0], [6, 8])
    assert (
        dict(collect_sorted(table.read())),
        collect_sorted(table.replaced_in(8)),
    ) == (expected, [("16", 16)])

    for n in (9, 10):
        table.upsert(
            _create_key_value_df(spark, *[(f"new {n} {m}", m) for m in range(10)])
        )
    assert (list_versions("snapshot"), table.read().count()) == (
        [0, 10],
        len(expected) + 20,
    )


def test_superseded_folders_from_previous_runs_are_listed_for_expiry(spark, tmp_path):
    for n in range(4):
        table = KeyedTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
        table.upsert(_create_key_value_df(spark, ("a", n)))
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"{n:012d}-changes" for n in (0, 1)
    ]


def test_single_key_merge_avoids_full_table_scan(spark, tmp_path):
    def get_bytes_read():
        statistics = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(
            statistics.get(index).getBytesRead() for index in range(statistics.size())
        )

    table = KeyedTable(spark, str(tmp_path), ["key"])
    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    with session_settings(
        spark,
        {
            "parquet.hadoop.vectored.io.enabled": "false",
            "parquet.page.row.count.limit": "2000",
        },
    ):
        table.replace(
            spark.range(600_000).selectExpr("md5(string(id)) AS key", "id AS n")
        )
        baseline_bytes = get_bytes_read()
        key = table.read().agg(max_by("key", "n")).first()[0]
        full_scan_bytes = get_bytes_read() - baseline_bytes
        _, after_df = table.merge(
            _create_key_value_df(spark, (key, 1)),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            1,
        )
        assert collect_sorted(after_df, "n") == [600_000]
        assert (
            get_bytes_read() - baseline_bytes - full_scan_bytes < full_scan_bytes / 20
        )


def test_workspace_deletes_tables_on_drop_and_exit(spark):
    with scratch.workspace(spark) as workspace:
        first_df, second_df = (
            workspace.store(_create_key_value_df(spark, ("a", n))) for n in (1, 2)
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        workspace.drop(first_df)
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_workspace_deletes_replaced_table_and_retains_kept_table(spark):
    with scratch.Workspace(spark) as workspace:
        first_df = workspace.store(_create_key_value_df(spark, ("a", 1)))
        first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
        final_df = workspace.keep(
            workspace.replace(first_df, first_df.withColumn("n", col("n") + 1))
        )
        assert not first_file.exists()
    assert collect_sorted(final_df) == [("a", 2)]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            materialized_df = scratch.materialize(_create_key_value_df(spark, ("a", 1)))
    assert Path(materialized_df.inputFiles()[0].removeprefix("file://")).is_relative_to(
        tmp_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(session)
