"""Generate corrupted copies of the input tables for robustness tests. All corrupted text below is synthetic.

Only the tables' guaranteed invariants are preserved: required columns stay non-null, row numbers stay unique, and
records that share a record number remain exact duplicates.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.tables import INPUT_SCHEMAS

_EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\t",
    "nan",
    " NaN ",
    "null",
    "None",
    "NA",
    "a",
    "1.0",
    "Zoë 😀",
    'a,"b"\\\r\nc',
    "Ａ",
)
_EDGE_CASE_INTEGERS = (None, -1, 0, 7, 2**31 - 1)
_EDGE_CASE_TIMESTAMPS = (
    "2026-02-30T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-03-01T10:00:00Z\n",
    "2021-02-29",
    "2020-1-5",
)
_MALFORMED_JSON = (
    "",
    "null",
    "[]",
    "{}",
    "7",
    '{"match_id": "M-0"} trailing',
    '{"team_id": "ORV0"',
    "{'team_id': 'X'}",
)
_EDGE_CASE_JSON_VALUES = (None, 7, "n/a", " None ", [], {}, [[1]], "\xa0padded\n")
_ENVELOPE_COLUMNS = (
    "event_id",
    "entity_id",
    "entity_type",
    "event_type",
    "batch_id",
    "schema_version",
    "source_name",
)
_PRESERVED_COLUMNS = {
    "event_log": _ENVELOPE_COLUMNS,
    "knockout_log": _ENVELOPE_COLUMNS,
    "landed_documents": ("source_name", "dataset", "doc_kind", "file_path"),
    "ingestion_runs": ("run_id", "batch_id", "source_name", "status"),
}
_HOT_KEYS = {
    "feed_match_events": ("match_id", "M-7"),
    "feed_fixtures": ("home_team_id", "ORV0"),
    "archive_matches": ("away_team_id", "T-1"),
}


def write_corrupted_tables(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    for table_name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        if "record_no" in table.column_names:
            rows = list({row["record_no"]: row for row in rows}.values())
        corrupted_rows = [
            _corrupt_row(table_name, row, rows, table.schema, rng) for row in rows
        ]
        if table_name.startswith(("feed_", "event_log")):
            corrupted_rows += rng.choices(
                corrupted_rows, k=len(corrupted_rows) // 10
            ) + [corrupted_rows[3]] * (len(corrupted_rows) // 4)
        rng.shuffle(corrupted_rows)
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_row(
    table_name: str,
    original_row: dict,
    rows: list[dict],
    schema: pa.Schema,
    rng: Random,
) -> dict:
    row = dict(original_row)
    for field in schema:
        column = field.name
        if column == "payload_json":
            row[column] = _corrupt_payload(row[column], rng.choice(rows)[column], rng)
        elif column == "body":
            row[column] = _corrupt_body(row[column], rng)
        elif column in _PRESERVED_COLUMNS.get(table_name, ()) or rng.random() > 0.06:
            continue
        elif field.type == pa.int32():
            row[column] = rng.choice(_EDGE_CASE_INTEGERS)
        elif field.type == pa.string():
            edge_cases = (
                _EDGE_CASE_TIMESTAMPS
                if column.endswith(("date", "timestamp"))
                else _EDGE_CASE_STRINGS
            )
            padded = f" {row[column]}\t"
            row[column] = rng.choice(
                [rng.choice(edge_cases), rng.choice(rows)[column], padded]
            )
    if table_name in _HOT_KEYS and rng.random() < 1 / 3:
        row.update([_HOT_KEYS[table_name]])
    if table_name == "event_log" and rng.random() < 0.2:
        column = rng.choice(
            [
                "event_id",
                "source_name",
                "entity_id",
                "ingestion_timestamp",
                "event_type",
            ]
        )
        row[column] = rng.choice(rows)[column]
    return row


def _corrupt_payload(payload_json: str, other_json: str, rng: Random) -> str:
    """Return malformed JSON, or the payload with random fields dropped, corrupted or copied from another payload."""
    payload = _try_parse_json(payload_json)
    other_payload = _try_parse_json(other_json) or {}
    if payload is None or rng.random() < 0.03:
        return rng.choice(_MALFORMED_JSON)
    for key in list(payload):
        random_value = rng.random()
        if random_value < 0.02:
            del payload[key]
        elif random_value < 0.05:
            payload[key] = rng.choice(
                (*_EDGE_CASE_INTEGERS, "2", 2.5)
                if type(payload[key]) is int
                else _EDGE_CASE_STRINGS
            )
        elif random_value < 0.1:
            payload[key] = other_payload.get(key, payload[key])
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _corrupt_body(body_json: str, rng: Random) -> str:
    def corrupt_node(node: object) -> object:
        if rng.random() < 0.02:
            return rng.choice(_EDGE_CASE_JSON_VALUES)
        if isinstance(node, dict):
            return {key: corrupt_node(value) for key, value in node.items()}
        return (
            [corrupt_node(element) for element in node]
            if isinstance(node, list)
            else node
        )

    body = _try_parse_json(body_json)
    return (
        rng.choice(_MALFORMED_JSON)
        if body is None or rng.random() < 0.1
        else json.dumps(corrupt_node(body))
    )


def _try_parse_json(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None
