"""Generate a copy of the raw tables with synthetic data quality issues for testing.

Nulls are injected into nullable columns, including nested values. Rows are duplicated or assigned the wrong key,
a hot key holds a third of each table, and every table is written as several files with rows in random order.
Some fields inside API responses, CSV files and workbooks are also corrupted.
"""

from __future__ import annotations

import io
import random
import re
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: the non-nullable columns, and the skewed columns whose values a third of the rows will share.
REQUIRED_AND_SKEWED_COLUMNS = {
    "lab_analyses": ("ligne_id date_livraison", "cd_site cd_parametre cd_support"),
    "level_readings": ("code_bss date_mesure received_at timestamp_mesure", "code_bss"),
    "bio_results": ("code_indice code_station_hydrobio", "code_station_hydrobio"),
    "bathing_samples": ("", "site_code"),
    "algae_sheets": ("feuille", "nom_site num_geo"),
    "fish_operations": ("ope_id pop_id ope_date", "sta_code_sandre"),
    "fish_lots": ("lop_id ope_id", "ope_id"),
    "api_pages": ("request_id endpoint page page_size status fetched_at", "request_id"),
    "delivery_files": (
        "file_path family folder file_name period_start received_at content",
        "folder",
    ),
    "monitoring_sites": ("site_id code typesite", "coord_x coord_y"),
    "code_lists": ("ref_id liste code", ""),
    "territory_shapes": ("feature_id couche code epsg geometrie", ""),
}
TABLES_WITHOUT_UNIQUE_ID = (
    "level_readings",
    "bio_results",
    "bathing_samples",
    "algae_sheets",
    "api_pages",
)
NULL_RATE = 0.06
MISFILED_RATE = 0.03
CORRUPTION_RATE = 0.03
FILES_PER_TABLE = 3
# Map the regex that matches a field to its corrupted replacement.
JSON_CORRUPTIONS = {
    rb'("code_bss": ?)"[^"]*"': rb'\1{"a":1}',
    rb'("code_param": ?)"[^"]*"': rb"\1[1]",
    rb'("resultat": ?)[-+.e\d]+': rb'\1"12d"',
    rb'("limite_quantification": ?)[-+.e\d]+': rb'\1"Infinity"',
}
CSV_CORRUPTIONS = {
    rb'(?m)^"?[\w-]*\d[\w-]*"?;': rb";",
    rb';"?(7613|8050)"?;': rb";NA;",
    rb"\d\d/\d\d/(\d{4})": rb"31/02/\1",
}
SHEET_CORRUPTIONS = {rb'(s="1"[^>]*><v>)\d+': rb"\g<1>20200615"}


def _corrupt_bytes(
    data: bytes, corruptions: dict[bytes, bytes], rng: random.Random
) -> bytes:
    for pattern, template in corruptions.items():
        data = re.sub(
            pattern,
            lambda match: (
                match.expand(template) if rng.random() < CORRUPTION_RATE else match[0]
            ),
            data,
        )
    return data


def _corrupt_payload(row: dict, rng: random.Random) -> dict:
    if row.get("endpoint") == "qualite_nappes/analyses" and row["body"]:
        return row | {
            "body": _corrupt_bytes(row["body"].encode(), JSON_CORRUPTIONS, rng).decode()
        }
    if row.get("family") in ("indices", "pressions"):
        return (
            row | {"content": _corrupt_bytes(row["content"], CSV_CORRUPTIONS, rng)}
            if rng.random() < 0.3
            else row
        )
    if "content" not in row or not zipfile.is_zipfile(io.BytesIO(row["content"])):
        return row
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(row["content"])) as source_zip, zipfile.ZipFile(
        buffer, "w"
    ) as target_zip:
        for member in source_zip.namelist():
            target_zip.writestr(
                member, _corrupt_bytes(source_zip.read(member), SHEET_CORRUPTIONS, rng)
            )
    return row | {"content": buffer.getvalue()}


def _inject_nulls(value, rng: random.Random):
    if rng.random() < NULL_RATE:
        return None
    if isinstance(value, list):
        return [_inject_nulls(item, rng) for item in value + value[: rng.randint(0, 1)]]
    if isinstance(value, dict):
        return {name: _inject_nulls(item, rng) for name, item in value.items()}
    return value


def write_dirty_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    corruption_rng = random.Random(seed + 1)
    for name, (required_cols, skewed_cols) in REQUIRED_AND_SKEWED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        source_rows = [
            _corrupt_payload(row, corruption_rng) for row in table.to_pylist()
        ]
        hot_key = {column: source_rows[1][column] for column in skewed_cols.split()}
        rows = []
        for row in source_rows:
            if rng.random() < 1 / 3:
                row = row | hot_key
            elif rng.random() < MISFILED_RATE:
                row = row | {
                    column: rng.choice(source_rows)[column] for column in hot_key
                }
            row = {
                key: (
                    value if key in required_cols.split() else _inject_nulls(value, rng)
                )
                for key, value in row.items()
            }
            rows += [row] * (
                rng.choice([1] * 8 + [2, 3]) if name in TABLES_WITHOUT_UNIQUE_ID else 1
            )
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema),
                table_dir / f"part-{part}.parquet",
            )
