"""Check that files split across tasks yield the same rows for any split size, using synthetic edge cases."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from aquifold.plans.intake.jobs import land_territory_files
from aquifold.sinks.store import Store
from aquifold.sources.delimited import read_delimited
from tests.comparison import assert_rows_equal, collect_rows

CSV_SCHEMA = "note string, id int, other string"
# Maps each raw CSV field to its expected parsed value.
PARSED_VALUE_BY_FIELD = {
    "": None,
    '""': "",
    "Élorn": "Élorn",
    '5" pipe': '5" pipe',
    '"a;b"': "a;b",
    '"one\n2;two\n"': "one\n2;two\n",
    '""""""': '""',
    '"""\n"";"""': '"\n";"',
    f'"{"long line " * 9}\n\n."': f"{'long line ' * 9}\n\n.",
}


def write_csv(
    path, seed: int, line_ending: str = "\n", encoding: str = "utf-8", blank: str = ""
) -> list[tuple]:
    rng = Random(seed)
    records = [
        (
            rng.choice(list(PARSED_VALUE_BY_FIELD)),
            row_id,
            rng.choice(list(PARSED_VALUE_BY_FIELD)),
        )
        for row_id in range(40)
    ]
    lines = [
        '"note";id;other',
        "",
        *(f"{blank}{note};{row_id};{blank}{other}" for note, row_id, other in records),
    ]
    path.write_bytes("\n".join(lines).replace("\n", line_ending).encode(encoding))
    return [
        (PARSED_VALUE_BY_FIELD[note], row_id, PARSED_VALUE_BY_FIELD[other])
        for note, row_id, other in records
    ]


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 10**6])
def test_csv_rows_are_independent_of_split_size(spark, tmp_path, range_bytes):
    expected = write_csv(tmp_path / "a b%.csv", 0) + write_csv(
        tmp_path / "windows.csv", 1, "\r\n", "utf-8-sig"
    )
    (tmp_path / "small.csv").write_text("note;id;other\nx;-1;\n")
    df = read_delimited(spark, str(tmp_path), CSV_SCHEMA, range_bytes=range_bytes)
    assert_rows_equal(df, [*expected, ("x", -1, None)])
    assert (df.select(F.spark_partition_id()).distinct().count() > 3) == (
        range_bytes < 10**6
    )


def test_split_files_support_padded_fields_and_non_utf8_encoding(spark, tmp_path):
    expected = write_csv(tmp_path / "a.csv", 2, encoding="iso-8859-1", blank="  ")
    df = read_delimited(
        spark,
        str(tmp_path),
        CSV_SCHEMA,
        trim=True,
        encoding="ISO-8859-1",
        range_bytes=5,
    )
    assert_rows_equal(df, expected)


def test_detects_malformed_lines_and_mismatched_headers_in_split_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note;id;other\n"x\ny";one;z\nx;2;z\n')
    df = read_delimited(
        spark, str(tmp_path), CSV_SCHEMA, malformed="bad", range_bytes=4
    )
    assert_rows_equal(df.select("id", "bad"), [(None, '"x\ny";one;z'), (2, None)])
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(spark, str(tmp_path), CSV_SCHEMA, range_bytes=4).collect()
    (tmp_path / "b.csv").write_text("other;id;note\nz;3;x\n")
    with pytest.raises(Exception, match="another CSV header"):
        read_delimited(spark, str(tmp_path), CSV_SCHEMA, malformed="bad", range_bytes=4)


def test_geojson_shapes_are_independent_of_split_size(spark, tmp_path):
    polygon = {"type": "Polygon", "coordinates": [[[0, 0], [4.5, 0], [0, 4], [0, 0]]]}
    labels = ['"]}, {"features": [', "ends in \\", '\\"{', "Élorn", ""]
    features = [
        {
            "properties": {"code": str(index), "libelle": label, "features": [{}]},
            "geometry": polygon,
        }
        for index, label in enumerate(labels * 3)
    ]
    crs = {"properties": {"name": "urn:ogc:def:crs:EPSG::2154"}}
    feature_collection = {
        "links": [{"a": {}}] * 9,
        "features": [*features, {"geometry": None}],
        "crs": crs,
        "name": "SAGE",
    }
    files = {
        "late header.json": "\ufeff"
        + json.dumps(feature_collection | {"more": [{}, {}]}, ensure_ascii=False),
        "indented.json": json.dumps({"features": features}, indent=1),
        "none.json": json.dumps({"links": [{}] * 50, "features": []}),
        "cut.json": json.dumps({"features": features})[:-2],
        "garbled.json": json.dumps({"features": features}).replace('"7"', "7x"),
    }
    (tmp_path / "layers").mkdir()
    for name, text in files.items():
        (tmp_path / "layers" / name).write_text(text, encoding="utf-8")

    def ingest_layers(range_bytes: int) -> tuple[list, list]:
        target = str(tmp_path / str(range_bytes))
        shapes_df = land_territory_files(
            spark, str(tmp_path / "layers"), target, range_bytes=range_bytes
        )
        quarantined_df = (
            Store(spark, target)
            .table("unreadable_features")
            .read()
            .select("file_path", "problem")
        )
        return sorted(collect_rows(shapes_df)), sorted(collect_rows(quarantined_df))

    shapes, quarantined = ingest_layers(10**6)
    assert (len(shapes), len(quarantined)) == (2 * len(features), 3)
    assert ingest_layers(3) == ingest_layers(400) == (shapes, quarantined)
