"""Executor-side helpers to list, stat, load-balance and read landing zone files in bounded memory."""

import heapq
import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileEntry(NamedTuple):
    """A file or directory. Use ``stat_files`` to populate the metadata of files listed without a size."""

    path: str
    is_folder: bool
    size_bytes: int | None = None
    modified_ns: int | None = None


def children(filesystem: fs.FileSystem, directory: str) -> Iterator[FileEntry]:
    """Yield a directory's entries, including hidden and empty files. A missing directory yields nothing.

    Local and mounted directories are listed lazily. Arrow loads an object store listing all at once.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(directory) as entries:
            yield from (FileEntry(entry.path, entry.is_dir()) for entry in entries)
    else:
        yield from map(
            _to_file_entry,
            filesystem.get_file_info(fs.FileSelector(directory, allow_not_found=True)),
        )


def expand_folders(
    filesystem: fs.FileSystem, entries: Iterable[FileEntry], at_any_depth: bool
) -> Iterator[FileEntry]:
    """Yield the entries with each directory replaced by its contents, recursively if ``at_any_depth`` is set."""
    for entry in entries:
        if not entry.is_folder:
            yield entry
        elif at_any_depth:
            yield from expand_folders(
                filesystem, children(filesystem, entry.path), at_any_depth
            )
        else:
            yield from children(filesystem, entry.path)


def stat_files(
    filesystem: fs.FileSystem, files: Sequence[FileEntry]
) -> list[FileEntry]:
    """Fill in missing file sizes and modification times, skipping files found to be deleted since listing."""
    file_infos = filesystem.get_file_info(
        [file.path for file in files if file.size_bytes is None]
    )
    return [file for file in files if file.size_bytes is not None] + [
        _to_file_entry(info) for info in file_infos if info.is_file
    ]


def read_text(filesystem: fs.FileSystem, path: str) -> str | None:
    """Return a file's contents, or None if it no longer exists."""
    with suppress(FileNotFoundError), filesystem.open_input_stream(
        path, compression=None
    ) as file:
        return file.readall().decode(errors="replace")
    return None


def batch_by_size(sizes: Sequence[int], max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive files totaling at most ``max_bytes``. An oversized file gets its own batch."""
    start = batch_bytes = 0
    for index, size in enumerate(sizes):
        if batch_bytes + size > max_bytes and index > start:
            yield slice(start, index)
            start, batch_bytes = index, 0
        batch_bytes += size
    yield slice(start, len(sizes))


class FileBalancer:
    """Greedily assigns files, largest first, to the least-loaded task.

    Ties are broken starting from task ``first``, so independent balancers can each start on a different task.
    """

    def __init__(self, n_tasks: int, first: int):
        self._loads = [
            (0, offset, (first + offset) % n_tasks) for offset in range(n_tasks)
        ]

    def deal(self, sizes: Sequence[int]) -> list[int]:
        task_ids = [0] * len(sizes)
        for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
            load, offset, task_ids[index] = self._loads[0]
            heapq.heapreplace(
                self._loads, (load + sizes[index], offset, task_ids[index])
            )
        return task_ids


def _to_file_entry(info: fs.FileInfo) -> FileEntry:
    return FileEntry(info.path, not info.is_file, info.size, info.mtime_ns)
