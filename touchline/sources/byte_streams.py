"""Byte-range readers for JSON arrays and multiline CSV files, which Spark's built-in readers cannot split.

Whether a comma or line break ends a record depends on all preceding bytes, but only through two values: the quote state
and the bracket depth. Each range is therefore first reduced to a ``RangeSummary`` of its effect on those values.
Accumulating the summaries gives each range its initial ``ParserState``, so it can be read independently. A range owns
the records that follow its separators, and reads past its end offset to complete the last one.
"""

import codecs
import csv
import io
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scanning a chunk uses many times its size in memory to store the offsets of its structural characters.
_CHUNK_BYTES = 1 << 20
_PEEK_BYTES = 16 << 10
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_JSON_STRUCTURAL_MASK = bytes(byte in b'[]{},"' for byte in range(256))
_QUOTE = ord('"')


class ParserState(NamedTuple):
    quoted: bool = False
    depth: int = 0


class ByteRange(NamedTuple):
    """The byte range ``[start, end)`` and the parser state at ``start``. ``end`` is None for the last range."""

    start: int = 0
    end: int | None = None
    state: ParserState = ParserState()


class RangeSummary(NamedTuple):
    """The final parser state of a range entered at depth 0, when starting ``outside`` or ``inside`` quotes."""

    outside: ParserState
    inside: ParserState


class FormatSyntax(NamedTuple):
    """Format-specific rules for finding record boundaries.

    ``scan`` takes a chunk, the preceding byte and the parser state, and returns the separator offsets and the new state.
    A ``sticky`` byte needs lookahead to interpret, so chunks and ranges are never split directly after one.
    """

    scan: Callable[[bytes, bytes, ParserState], tuple[np.ndarray, ParserState]]
    sticky: bytes


def _scan_json(
    chunk: bytes, _: bytes, state: ParserState
) -> tuple[np.ndarray, ParserState]:
    masked = chunk.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(
        np.frombuffer(masked.translate(_JSON_STRUCTURAL_MASK), bool)
    )
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    quoted = np.logical_xor.accumulate(np.append(state.quoted, tokens == _QUOTE))
    offsets = offsets[~quoted[1:]]
    tokens = tokens[~quoted[1:]]
    depth = np.cumsum(np.append(state.depth, _DEPTH_DELTA[tokens]))
    return offsets[(depth[1:] == 1) & (tokens == ord(","))], ParserState(
        bool(quoted[-1]), int(depth[-1])
    )


def _scan_csv(
    chunk: bytes, before: bytes, state: ParserState
) -> tuple[np.ndarray, ParserState]:
    """Return the offsets of unquoted line breaks and the parser state after the chunk.

    Only odd-length runs of quotes affect the state. Where a field can start, such a run toggles it. Elsewhere the run
    either closes a field or is a literal quote, as in ``5" studs``; in both cases the following bytes are unquoted.
    """
    data = np.frombuffer(before + chunk, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_run_starts = starts[(ends - starts) % 2 == 1]
    toggles = np.concatenate(
        [[False, state.quoted], np.isin(data[odd_run_starts - 1], list(b",\r\n"))]
    )
    toggle_counts = np.cumsum(toggles)
    quoted = (
        toggle_counts - np.maximum.accumulate(np.where(toggles, 0, toggle_counts))
    )[1:] % 2 == 1
    line_breaks = np.flatnonzero((data[1:] == ord("\n")) | (data[1:] == ord("\r")))
    return line_breaks[
        ~quoted[np.searchsorted(odd_run_starts, line_breaks + 1)]
    ], ParserState(bool(quoted[-1]))


JSON_ARRAY = FormatSyntax(_scan_json, b"\\")
CSV = FormatSyntax(_scan_csv, b'"')


class _RangeCursor:
    """Reads a byte range in chunks. Adjacent ranges adjust their shared boundary identically, leaving no gap."""

    def __init__(self, stream: pa.NativeFile, part: ByteRange, syntax: FormatSyntax):
        self.position = (
            stream.seek(part.start - 1) if part.start > len(codecs.BOM_UTF8) else 0
        )
        self._reader = io.BufferedReader(stream, _PEEK_BYTES)
        self._syntax = syntax
        self._end = part.end
        self._before = b"\n"
        if self.position == 0 and self._reader.peek().startswith(codecs.BOM_UTF8):
            self.position = len(self._reader.read(len(codecs.BOM_UTF8)))
        elif part.start:
            self.read(part.start - self.position)

    def is_past_end(self) -> bool:
        return self._end is not None and self.position >= self._end

    def read(self, size: int) -> bytes:
        """Read about ``size`` bytes, stopping at the end of the range. Reads past the end use small chunks."""
        if self._end is not None:
            size = min(
                size, _PEEK_BYTES if self.is_past_end() else self._end - self.position
            )
        pieces = [self._reader.read(size)]
        while pieces[-1].endswith(self._syntax.sticky):
            pieces.append(self._reader.read(1))
        chunk = b"".join(pieces)
        self.position, self._before = self.position + len(chunk), chunk[-1:]
        return chunk

    def chunks(self, size: int) -> Iterator[tuple[bytes, bytes, bool]]:
        """Yield each chunk until EOF, with the preceding byte and whether the chunk is past the end of the range."""
        while True:
            before = self._before
            is_past_end = self.is_past_end()
            if not (chunk := self.read(size)):
                return
            yield chunk, before, is_past_end


def summarize_range(
    stream: pa.NativeFile,
    part: ByteRange,
    syntax: FormatSyntax,
    chunk_bytes: int = _CHUNK_BYTES,
) -> RangeSummary:
    states = ParserState(quoted=False), ParserState(quoted=True)
    for chunk, before, is_past_end in _RangeCursor(stream, part, syntax).chunks(
        chunk_bytes
    ):
        if is_past_end:
            break
        transitions = {
            state: syntax.scan(chunk, before, state)[1] for state in set(states)
        }
        states = [transitions[state] for state in states]
    return RangeSummary(*states)


def iter_array_elements(
    stream: pa.NativeFile,
    chunk_bytes: int = _CHUNK_BYTES,
    part: ByteRange = ByteRange(),
) -> Iterator[list[bytes | None]]:
    """Yield the raw JSON array elements in a byte range, one batch per chunk.

    Input that is not a single complete array produces a None element. Only brackets and commas outside strings are
    inspected; validating each element is left to the JSON parser.
    """
    cursor = _RangeCursor(stream, part, JSON_ARRAY)
    may_be_empty = part.start == 0
    if part.start == 0:
        while (first_byte := cursor.read(1)).isspace():
            pass
        if first_byte != b"[":
            yield [None]
            return
        part = part._replace(state=ParserState(depth=1))
    for elements, is_eof in _records(cursor, part, JSON_ARRAY, chunk_bytes):
        if not is_eof:
            yield elements
        elif not (last := elements[0].rstrip()).endswith(b"]"):
            yield [None]
        elif last[:-1].strip() or not may_be_empty:
            yield [last[:-1]]
        may_be_empty = False


def csv_rows(
    open_file: Callable[[], pa.NativeFile],
    names: Sequence[str],
    part: ByteRange = ByteRange(),
    chunk_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.Table]:
    """Yield the CSV records in a byte range as tables of binary columns, selecting ``names`` by the file's header.

    Empty or missing values are null, extra values are ignored, and empty lines are skipped.
    """
    header, header_break_offset = _read_header(open_file())
    has_header = part.start <= header_break_offset
    for lines, _ in _records(
        _RangeCursor(open_file(), part, CSV), part, CSV, chunk_bytes
    ):
        lines = list(filter(None, lines))
        if has_header and lines:
            lines, has_header = lines[1:], False
        if lines:
            yield _parse_csv(header, lines, names)


def _read_header(stream: pa.NativeFile) -> tuple[bytes, int]:
    """Return the first non-empty record and the offset of the preceding line break (0 if there is none)."""
    cursor = _RangeCursor(stream, ByteRange(), CSV)
    start = cursor.position
    batches = _records(cursor, ByteRange(), CSV, _PEEK_BYTES)
    for n_empty, line in enumerate(line for lines, _ in batches for line in lines):
        if line:
            return line, start + n_empty - 1 if n_empty else 0
    return b"", 0


def _records(
    cursor: _RangeCursor, part: ByteRange, syntax: FormatSyntax, chunk_bytes: int
) -> Iterator[tuple[list[bytes], bool]]:
    """Yield ``(records, is_eof)`` batches owned by a range. The file's last record is yielded alone with the flag set."""
    state = part.state
    owns_pending = part.start == 0
    pending = []
    for chunk, before, is_past_end in cursor.chunks(chunk_bytes):
        if is_past_end and not owns_pending:
            return
        separators, state = syntax.scan(chunk, before, state)
        boundaries = separators[: 1 if is_past_end else None].tolist()
        if boundaries:
            completed = (
                [b"".join([*pending, chunk[: boundaries[0]]])] if owns_pending else []
            )
            if records := completed + [
                chunk[start + 1 : end] for start, end in pairwise(boundaries)
            ]:
                yield records, False
            if is_past_end:
                return
            owns_pending = True
            pending = [chunk[boundaries[-1] + 1 :]]
        elif owns_pending:
            pending.append(chunk)
    if owns_pending:
        yield [b"".join(pending)], True


def _parse_csv(header: bytes, lines: list[bytes], names: Sequence[str]) -> pa.Table:
    def parse(records: list[bytes]) -> pa.Table:
        text = b"\n".join([header, *records, b""])
        return arrow_csv.read_csv(
            pa.BufferReader(text),
            arrow_csv.ReadOptions(use_threads=False, block_size=len(text)),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.binary()),
                include_columns=names,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )

    try:
        return parse(lines)
    except pa.ArrowInvalid:
        return parse([_pad_or_truncate_records(header, lines)])


def _pad_or_truncate_records(header: bytes, lines: list[bytes]) -> bytes:
    """Pad or truncate each record to the header's column count, because Arrow rejects ragged rows."""
    csv.field_size_limit(2**31 - 1)
    # Latin-1 round-trips every byte, regardless of the actual encoding.
    columns, *records = csv.reader(line.decode("latin-1") for line in [header, *lines])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        (row + [""] * len(columns))[: len(columns)] for row in records
    )
    return buffer.getvalue().encode("latin-1")
