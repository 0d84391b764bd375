"""Tests for releases: atomic switching, crash recovery, idempotent reruns and cross-process reads."""

import json
import shutil
import subprocess
import sys
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows, run_named_sql, collect_sorted
from touchline.errors import OutputNotReady, ReleaseConflict
from touchline.queries.releases import release_switch
from touchline.sources.filesystem import StoragePath
from touchline.sources.outputs import OutputFolder
from touchline.sources.releases import APPEND, OVERWRITE, ReleaseStore, View

TABLES = ["goals", "cards"]
VIEWS = {"most_goals": View("goals", "SELECT max(n) AS n FROM {table}")}


@pytest.fixture(scope="module")
def builds(spark, tmp_path_factory):
    """Create three builds in which every table has a single row containing the build number."""
    folders = {
        n: OutputFolder(spark, str(tmp_path_factory.mktemp("build"))) for n in (1, 2, 3)
    }
    for n, folder in folders.items():
        for name in TABLES:
            folder.write(name, spark.range(n, n + 1, numPartitions=1).toDF("n"))
    return folders


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, str(tmp_path / "published"))


def _publish(store, build, mode=OVERWRITE):
    return store.switch(store.stage(build, TABLES, VIEWS, mode))


def _read_current_release(store):
    """Return the current release number and the rows of each table and view, as seen by a new reader."""
    release = ReleaseStore(store.spark, store.location).current()
    return release.record.number, [
        collect_sorted(release.read(name)) for name in (*TABLES, *VIEWS)
    ]


def _list_data_files(store):
    return set(Path(store.location.removeprefix("file:")).rglob("*.parquet"))


def test_reading_unpublished_release_or_table_raises(store, builds):
    store.stage(builds[1], TABLES, VIEWS)
    with pytest.raises(OutputNotReady):
        store.current()
    with pytest.raises(OutputNotReady, match="has no fouls"):
        _publish(store, builds[1]).read("fouls")


def test_existing_reader_is_isolated_from_later_releases(store, builds):
    old_release = _publish(store, builds[1])
    goals = old_release.read("goals")
    for n in (2, 3):
        _publish(store, builds[n])
    assert (
        collect_sorted(goals),
        collect_sorted(old_release.read("cards")),
        _read_current_release(store),
    ) == ([1], [1], (3, [[3]] * 3))


@pytest.mark.parametrize("has_written", [False, True])
@pytest.mark.parametrize("step", range(len(TABLES) + 1))
def test_publish_is_atomic_when_interrupted_at_any_step(
    store, builds, monkeypatch, step, has_written
):
    _publish(store, builds[1])
    step_counter = count()
    original_create_text = StoragePath.create_text

    def interrupt_at_step(path, text):
        should_interrupt = next(step_counter) == step
        if has_written or not should_interrupt:
            original_create_text(path, text)
        if should_interrupt:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoragePath, "create_text", interrupt_at_step)
        _publish(store, builds[2])
    expected_release = 2 if step == len(TABLES) and has_written else 1
    assert _read_current_release(store) == (expected_release, [[expected_release]] * 3)
    _publish(store, builds[2])
    assert _read_current_release(store) == (2, [[2]] * 3)


def test_rerun_reuses_staged_tables_from_same_build_only(store, builds):
    store.stage(builds[1], TABLES, VIEWS)
    store.stage(builds[2], TABLES, VIEWS)
    staged_files = _list_data_files(store)
    _publish(store, builds[2])
    assert (_read_current_release(store), _list_data_files(store)) == (
        (1, [[2]] * 3),
        staged_files,
    )


def test_append_publish_is_idempotent(store, builds):
    _publish(store, builds[1])
    for _ in range(2):
        _publish(store, builds[2], APPEND)
    assert _read_current_release(store) == (2, [[1, 2], [1, 2], [2]])


def test_concurrent_publish_raises_conflict_for_stale_release(store, builds):
    stale_release = store.stage(builds[1], TABLES, VIEWS)
    _publish(store, builds[2])
    with pytest.raises(ReleaseConflict):
        store.switch(stale_release)
    assert _read_current_release(store) == (1, [[2]] * 3)


def test_restore_and_expiry_retain_data_for_recent_releases(store, builds, tmp_path):
    for build in builds.values():
        _publish(store, build)
    store.restore(1)
    assert collect_rows(store.history(), "made_by", "is_current")[2:] == [
        (OVERWRITE, False),
        ("restoring 1", True),
    ]

    [expired_folder] = (Path(folder).name for folder in store.superseded_folders())
    mirror_dir = shutil.copytree(
        tmp_path / "published",
        tmp_path / "mirror",
        ignore=shutil.ignore_patterns(expired_folder),
    )
    mirror_store = ReleaseStore(store.spark, str(mirror_dir))
    assert (
        _read_current_release(mirror_store),
        collect_sorted(mirror_store.release(3).read("goals")),
    ) == ((4, [[1]] * 3), [3])


def test_separate_process_reads_release_given_only_its_location(store, builds):
    _publish(store, builds[2])
    reader_script = f"""
from touchline.session import build_session
from touchline.sources.releases import ReleaseStore
release = ReleaseStore(build_session("local[1]"), {store.location!r}).current()
print([release.read(name).first().n for name in {[*TABLES, *VIEWS]}])
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", reader_script], cwd=Path(__file__).parents[1]
    )
    assert json.loads(stdout.splitlines()[-1]) == [2, 2, 2]


def test_release_switch_serves_previous_release_until_rerun_completes(
    spark, hostile_dir, tmp_path
):
    previous_dir = shutil.copytree(hostile_dir, tmp_path / "earlier")
    for name, column in (
        ("event_log", "ingestion_timestamp"),
        ("ingestion_runs", "started_at"),
    ):
        before_cutoff = pc.field(column) < datetime(2025, 1, 1, tzinfo=UTC)
        pq.write_table(
            pq.read_table(previous_dir / f"{name}.parquet", filters=before_cutoff),
            previous_dir / f"{name}.parquet",
        )
    counts_by_release = {
        1: run_named_sql("publish_tables", str(previous_dir)),
        2: run_named_sql("publish_tables", hostile_dir),
    }
    assert counts_by_release[1] != counts_by_release[2]
    assert collect_sorted(release_switch(spark, hostile_dir)) == sorted(
        (phase, row["object_name"], release_number, row["row_count"])
        for phase, release_number in ((1, 1), (2, 1), (3, 2))
        for row in counts_by_release[release_number].to_pylist()
    )
