"""Scalability tests for landing zones with high file counts and large files."""

import os
import tracemalloc

from pyarrow import fs
from pyspark.sql.functions import length, spark_partition_id

from tests.support import create_df, collect_rows
from touchline.sources import folders, landing


def _create_flat_folder(root, n_files):
    root.mkdir()
    for i in range(n_files):
        os.mknod(root / f"{'._x'[i % 3]}{i}.json")
    return str(root)


def test_flat_folder_listing_uses_bounded_memory(spark, tmp_path):
    root = _create_flat_folder(tmp_path / "flat", 200_000)
    tracemalloc.start()
    n_listed = sum(
        1
        for _ in folders.expand_folders(
            fs.LocalFileSystem(), [folders.FileEntry(root, True)], at_any_depth=True
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_listed, peak_bytes < 100_000) == (200_000, True)

    partition_counts_df = (
        landing.list_files(spark, root)
        .filter("size_bytes = 0")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = collect_rows(partition_counts_df, "count")
    assert (sum(counts), len(counts)) == (
        200_000,
        spark.sparkContext.defaultParallelism,
    )


def test_listing_is_consistent_across_filesystems(tmp_path):
    _create_flat_folder(tmp_path / "a", 3)
    _create_flat_folder(tmp_path / "a" / "b", 2)
    (tmp_path / "a" / "broken link").symlink_to(tmp_path / "nowhere")

    def list_file_stats(filesystem, root):
        files = folders.stat_files(
            filesystem,
            list(
                folders.expand_folders(
                    filesystem, [folders.FileEntry(root, True)], at_any_depth=True
                )
            ),
        )
        return sorted(
            (file.path.removeprefix(root), file.size_bytes, file.modified_ns)
            for file in files
        )

    local_stats = list_file_stats(fs.LocalFileSystem(), str(tmp_path / "a"))
    assert len(local_stats) == 5
    assert (
        list_file_stats(fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "a")
        == local_stats
    )


def test_batch_respects_size_limit_unless_single_file_exceeds_it():
    sizes = [4, 4, 4, 30, 0, 1, 9, 10]
    assert [sizes[batch_slice] for batch_slice in folders.batch_by_size(sizes, 10)] == [
        [4, 4],
        [4],
        [30],
        [0, 1, 9],
        [10],
    ]


def test_file_balancer_balances_by_bytes_not_file_count():
    sizes = [100, *[1] * 200, 100]
    assignments = folders.FileBalancer(4, first=3).deal(sizes)
    assert [
        sum(
            size
            for size, assigned_task in zip(sizes, assignments)
            if assigned_task == task
        )
        for task in range(4)
    ] == [100] * 4
    assert assignments[0] == 3


def test_large_documents_are_read_in_size_bounded_batches(spark, tmp_path, monkeypatch):
    sizes = [400_000 if i % 3 == 0 else 10 for i in range(240)]
    for i, size in enumerate(sizes):
        (tmp_path / f"{i}.json").write_text("x" * size)
    manifest_df = create_df(
        spark,
        landing.MANIFEST_SCHEMA,
        [{"doc_id": i, "file_path": f"{i}.json"} for i in range(240)],
    )
    original_map_in_arrow = type(manifest_df).mapInArrow

    def map_in_arrow_with_size_limit(df, func, schema):
        def enforce_size_limit(batches):
            for batch in func(batches):
                if batch.nbytes > 1_010_000:
                    raise MemoryError(batch.nbytes)
                yield batch

        return original_map_in_arrow(df, enforce_size_limit, schema)

    monkeypatch.setattr(type(manifest_df), "mapInArrow", map_in_arrow_with_size_limit)
    documents_df = landing.read_documents(
        manifest_df, str(tmp_path), batch_bytes=1_000_000
    )
    assert sorted(collect_rows(documents_df.select("doc_id", length("body")))) == list(
        enumerate(sizes)
    )
