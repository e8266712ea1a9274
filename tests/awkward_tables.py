"""Copies of the sample tables with skew and edge cases injected, within their key constraints.

A single store, buyer, meter, file and price each account for a third of the rows, every table is split across
several files, and edge-case values are injected at random. All anomalies, including corrupted text, are synthetic.
"""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. The first is identical across duplicates of a row and seeds that row's RNG.
REQUIRED_COLUMNS = {
    "purchases": ["purchase_id", "received_at"],
    "purchase_changes": ["change_id", "changed_at", "purchase_id"],
    "export_lines": ["line_id", "file_name", "line_no", "raw_line"],
    "stores": ["store_id"],
    "survey_responses": ["response_id", "submitted_at", "wave"],
    "survey_relaunch": ["response_id", "submitted_at", "wave"],
    "meter_readings": ["received_at", "meter_id", "read_at"],
    "deliveries": ["delivery_id"],
    "sheet_columns": ["column_id", "sheet_id", "uploaded_on"],
    "sheet_cells": ["row_no", "column_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "events": ["event_id"],
    "documents": ["doc_id"],
}
HOT_VALUES = {
    "purchases": {"store_id": 7, "buyer_id": 1, "precio": 9.99},
    "purchase_changes": {"purchase_id": 1007},
    "meter_readings": {"meter_id": 1},
    "export_lines": {"file_name": "busy.csv"},
}
# DST transitions in America/New_York: the first timestamp is nonexistent and the second is ambiguous.
EDGE_CASE_TIMESTAMPS = [
    dt.datetime(2024, 3, 10, 2, 30, 0, 500),
    dt.datetime(2024, 11, 3, 1, 30),
]
EDGE_CASE_VALUES = {
    pa.float64(): [math.nan, math.inf, -math.inf, -0.0, 0.0, -999.0],
    pa.string(): [
        "",
        " ",
        "ÉXITO",
        "éxito",
        " Bueno\t",
        " alto",
        "🙂",
        "～",
        'it\'s \\ "so"',
    ],
    pa.timestamp("us"): EDGE_CASE_TIMESTAMPS,
}
EDGE_CASE_STRINGS = {
    "raw_line": [
        " ",
        ";;;;",
        "1e3;1;a;b;",
        "+1;1;a;b;",
        "-0.0;-0;a;b;2024-03-10 02:30:00",
        "1.;1;a;b;",
        "1;9223372036854775807;a;b;",
        "1;9223372036854775808;a;b;",
        "1;1;a;b;2023-02-29 00:00:00",
        "1;1;a;b;2024-01-01 00:00:00\n",
        "1;١;a;b;",
    ],
    "payload": [
        '{"fee": 1, "fee": "x"}',
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        ' {"": null} ',
        "{}",
        "7",
        "{'a': 1}",
    ],
}
FILES_PER_TABLE = 3


def _inject_edge_cases(row: dict, table_name: str, schema: pa.Schema) -> dict:
    rng = random.Random(f"{table_name} {row[REQUIRED_COLUMNS[table_name][0]]}")
    for field in schema:
        edge_cases = EDGE_CASE_STRINGS.get(
            field.name, EDGE_CASE_VALUES.get(field.type, [])
        )
        if field.name not in REQUIRED_COLUMNS[table_name]:
            edge_cases = [*edge_cases, None]
        if edge_cases and rng.random() < (
            0.2 if field.name in EDGE_CASE_STRINGS else 0.04
        ):
            row[field.name] = rng.choice(edge_cases)
    return row | {
        column: value
        for column, value in HOT_VALUES.get(table_name, {}).items()
        if rng.random() < 1 / 3
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables in ``source_dir`` to ``target_dir`` with edge cases injected, and return ``target_dir``."""
    for name in REQUIRED_COLUMNS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            _inject_edge_cases(row, name, table.schema) for row in table.to_pylist()
        ]
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema),
                table_dir / f"{part}.parquet",
            )
    return target_dir


def write_empty_tables(source_dir: Path, target_dir: Path) -> Path:
    """Write empty tables to ``target_dir`` using the schemas in ``source_dir``, and return ``target_dir``."""
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return target_dir
