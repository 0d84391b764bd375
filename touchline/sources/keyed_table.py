"""Upserts and deletes on plain Parquet, for jobs that update a table incrementally instead of rebuilding it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from touchline.errors import OutputNotReady
from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.sources.filesystem import StoragePath
from touchline.sources.layouts import ROWS_PER_PAGE, TableLayout
from touchline.sources.outputs import (
    is_complete,
    read_complete_table,
    get_row_count,
    write_table,
)
from touchline.sources.scratch import cached

Transform = Callable[[DataFrame], DataFrame]

_CHANGES = "changes"
_ROLLUP = "rollup"
_SNAPSHOT = "snapshot"
# Each bucket column is a prefix of the same hash, so a single sort order clusters all of them.
_BUCKET_BITS = {"_coarse_bucket": 12, "_middle_bucket": 17, "_fine_bucket": 22}
# Cap the number of buckets in a filter to bound the data collected to the driver.
_MAX_FILTER_VALUES = 20_000
_LAYOUT = TableLayout(is_looked_up=True)


class KeyedTable:
    """A single-writer, merge-on-read table stored as versioned folders: a snapshot plus subsequent change sets.

    A change set contains only the rows of the affected keys, and a key may have multiple rows. Files are immutable, so
    an interrupted write leaves the previous version readable. Upserting an already committed version is a no-op, which
    makes retries and replayed micro-batches idempotent.

    Files are sorted by a hash bucket of ``lookup_keys``, which are some or all of the keys. Lookups push down a filter
    on the required buckets so Parquet can skip the rest of the table. Larger tables filter on finer buckets, from four
    thousand up to four million, so the lookup cost per key does not grow with the table.

    Change sets are compacted every ``changes_per_snapshot`` versions. A new snapshot is written only once they reach
    ``rewrite_share`` of the snapshot's row count; until then, all changes since the snapshot are merged into one rollup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
        changes_per_snapshot: int = 8,
        rewrite_share: float = 0.25,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._lookup_keys = list(lookup_keys or keys)
        self._changes_per_snapshot = changes_per_snapshot
        self._rewrite_share = rewrite_share
        self._own_folders: list[str] = []

    def version(self, before: int | None = None) -> int:
        """Return the latest committed version, optionally ``before`` a recent version, or -1 if there is none."""
        folders = self._live_folders(before)
        return _version_of(folders[-1]) if folders else -1

    def read(self) -> DataFrame:
        return self._assemble(self._live_folders())

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose lookup keys appear in ``keys_df``, which is evaluated twice.

        If ``before`` is a recent version, read the table as of just before it, without scanning that version's changes.
        """
        folders = self._live_folders(before)
        return self._matching(
            folders, keys_df, self._lookup_keys, self._in_buckets_of(keys_df, folders)
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of ``lookup`` using only bucket pruning. Saves a join if the caller joins on the keys anyway."""
        folders = self._live_folders()
        return self._assemble(folders, self._in_buckets_of(keys_df, folders))

    def superseded_folders(self) -> list[str]:
        """Return folders superseded before the latest compaction. No reader or replay needs them, so they can expire."""
        live_folders = self._live_folders()
        compaction_version = max(
            (_version_of(name) for name in live_folders if not name.endswith(_CHANGES)),
            default=0,
        )
        retained = {*live_folders, *self._live_folders(before=compaction_version)}
        names = StoragePath(self._spark, self._path).child_names()
        return [
            f"{self._path}/{name}"
            for name in names
            if _version_of(name) < compaction_version and name not in retained
        ]

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by the upsert at a recent ``version``."""
        return self._assemble([_folder_name(version, _CHANGES)])

    def replaced_in(self, version: int) -> DataFrame:
        """Return the rows replaced or deleted by the upsert at a recent ``version``."""
        if not (prior_folders := self._live_folders(before=version)):
            return self.written_in(version).limit(0)
        keys_df = self.keys_changed_in(version)
        return self._matching(
            prior_folders,
            keys_df,
            self._keys,
            self._in_buckets_of(keys_df, prior_folders),
        )

    def keys_changed_in(self, version: int) -> DataFrame:
        """Return the keys written or deleted by the upsert at a recent ``version``."""
        return read_complete_table(
            self._spark, f"{self._path}/{_folder_name(version, _CHANGES)}"
        ).select(*self._keys)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot version."""
        self._write(self.version() + 1, _SNAPSHOT, df)

    def upsert(
        self,
        df: DataFrame,
        *,
        clear: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or replace the rows for each key in ``df``, and delete any other keys listed in ``clear``."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        change_dfs = [df.withColumn("_deleted", lit(False))]
        if clear is not None:
            change_dfs.append(clear.select(*self._keys, lit(True).alias("_deleted")))
        self._write(version, _CHANGES, union_all(change_dfs))
        self._compact_if_due(version)

    def merge(
        self,
        incoming_df: DataFrame,
        combine: Transform,
        version: int,
        reopen: Transform = lambda df: df,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``combine`` to the incoming rows and the existing rows with the same keys, then upsert the result.

        Return the rows for those keys before and after the merge. ``reopen`` converts existing rows to the incoming
        schema if the two differ.
        """
        prior_folders = self._live_folders(before=version)
        with cached(incoming_df) if prior_folders else nullcontext():
            bucket_filter = (
                self._in_buckets_of(incoming_df, prior_folders)
                if prior_folders
                else None
            )
            existing_dfs = (
                [
                    reopen(
                        self._matching(
                            prior_folders, incoming_df, self._keys, bucket_filter
                        )
                    )
                ]
                if prior_folders
                else []
            )
            self.upsert(
                combine(union_all([*existing_dfs, incoming_df])), version=version
            )
        after_df = self.written_in(version)
        return (
            self._matching(prior_folders, after_df, self._keys, bucket_filter)
            if prior_folders
            else after_df.limit(0)
        ), after_df

    def refresh(
        self,
        stale_df: DataFrame,
        source: KeyedTable,
        transform: Transform,
        version: int,
    ) -> None:
        """Recompute the keys in ``stale_df`` from their rows in ``source``. Keys that produce no rows are deleted."""
        with cached(
            stale_df.select(*self._keys).dropna().distinct()
        ) as keys_df, cached(source.lookup(keys_df)) as source_df:
            self.upsert(transform(source_df), clear=keys_df, version=version)

    def _buckets(self) -> dict[str, Column]:
        key_hash = xxhash64(*self._lookup_keys)
        return {
            name: shiftrightunsigned(key_hash, 64 - bits).cast("int")
            for name, bits in _BUCKET_BITS.items()
        }

    def _in_buckets_of(self, keys_df: DataFrame, folders: list[str]) -> Column:
        """Build a filter on the buckets of ``keys_df``. Skip pruning if there are too many buckets for it to help."""
        n_pages = self._rows_in(folders) // ROWS_PER_PAGE
        if not (max_buckets := min(n_pages // 2, _MAX_FILTER_VALUES)):
            return lit(True)
        *coarser_cols, finest_col = _BUCKET_BITS
        bucket_col = next(
            (name for name in coarser_cols if 2 ** _BUCKET_BITS[name] >= n_pages),
            finest_col,
        )
        buckets = [
            str(bucket)
            for [bucket] in keys_df.select(self._buckets()[bucket_col])
            .distinct()
            .take(max_buckets + 1)
        ]
        if len(buckets) > max_buckets:
            return lit(True)
        return (
            expr(f"{bucket_col} IN ({', '.join(buckets)})") if buckets else lit(False)
        )

    def _rows_in(self, folders: list[str]) -> int:
        return sum(
            get_row_count(self._spark, f"{self._path}/{name}") for name in folders
        )

    def _matching(
        self,
        folders: list[str],
        keys_df: DataFrame,
        join_keys: list[str],
        bucket_filter: Column,
    ) -> DataFrame:
        existing_df = self._assemble(folders, bucket_filter)
        return skew_aware_join(
            existing_df,
            keys_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            nulls_match=True,
        )

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the latest committed snapshot, the latest rollup after it and any later change sets, oldest first."""
        folders: list[str] = []
        kinds = (_CHANGES, _ROLLUP, _SNAPSHOT)
        for name in reversed(StoragePath(self._spark, self._path).child_names()):
            is_candidate = name.endswith(kinds) and (
                before is None or _version_of(name) < before
            )
            if is_candidate and is_complete(self._spark, f"{self._path}/{name}"):
                folders.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
                if name.endswith(_ROLLUP):
                    kinds = (_SNAPSHOT,)
        return folders

    def _assemble(
        self, folders: list[str], bucket_filter: Column | str = "true"
    ) -> DataFrame:
        df = self._newest(folders, bucket_filter)
        return (
            df.filter("_deleted IS NOT TRUE").drop("_deleted")
            if "_deleted" in df.columns
            else df
        )

    def _newest(
        self, folders: list[str], bucket_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the latest rows or tombstone for each key. Only changed keys need to be aggregated."""
        if not folders:
            raise OutputNotReady(f"{self._path} has not been written yet")
        base_df, *change_dfs = [
            read_complete_table(self._spark, f"{self._path}/{name}")
            .filter(bucket_filter)
            .withColumn("_version", lit(_version_of(name)))
            for name in folders
        ]
        df = union_all([base_df, *change_dfs])
        if change_dfs:
            latest_versions_df = (
                union_all(change_dfs)
                .groupBy(*self._keys)
                .agg(F.max("_version").alias("_newest"))
            )
            df = skew_aware_join(
                df, latest_versions_df, self._keys, nulls_match=True
            ).filter("_newest IS NULL OR _newest = _version")
        return df.drop("_version", "_newest", *_BUCKET_BITS)

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        name = _folder_name(version, kind)
        clustered_df = df.withColumns(self._buckets()).hint(
            "rebalance", "_coarse_bucket"
        )
        write_table(
            clustered_df.sortWithinPartitions(*_BUCKET_BITS, *self._keys),
            f"{self._path}/{name}",
            _LAYOUT,
        )
        self._own_folders.append(name)

    def _compact_if_due(self, version: int) -> None:
        """Compact the change sets if due, then delete folders from this run that an earlier compaction superseded."""
        folders = self._live_folders()
        if (
            sum(name.endswith(_CHANGES) for name in folders)
            < self._changes_per_snapshot
        ):
            return
        superseded = [name for name in self._own_folders if name not in folders]
        snapshot = [name for name in folders if name.endswith(_SNAPSHOT)]
        changes = folders[len(snapshot) :]
        if self._rows_in(changes) < self._rewrite_share * self._rows_in(snapshot):
            self._write(version, _ROLLUP, self._newest(changes))
        else:
            self._write(version, _SNAPSHOT, self._assemble(folders))
        for name in superseded:
            self._own_folders.remove(name)
            StoragePath(self._spark, f"{self._path}/{name}").remove()


def _folder_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"


def _version_of(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
