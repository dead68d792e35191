"""Transformations from provider source data to the raw tables that jobs read.

The ``land_*`` jobs write these tables. Database tables come from :mod:`aquifold.sinks.database`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.functions.arguments import quote_identifier
from aquifold.functions.numbers import parse_number
from aquifold.operators.columns import normalize_headers, select_matching
from aquifold.operators.joins import join_natural
from aquifold.operators.ranking import batch_codes
from aquifold.operators.sets import union_all
from aquifold.plans.algae.areas import MUDFLATS, REINFORCED, SANDY, SITE_LIST
from aquifold.sources.api import Endpoint, explode_records, parse_pages, read_records
from aquifold.sources.tables import SCHEMAS
from aquifold.sources.workbooks import read_cells, pivot_cells_to_table
from aquifold.workspace import materialize

LEVEL_ENDPOINT = "niveaux_nappes/chroniques"
BIOLOGY_ENDPOINT = "hydrobio/indices"

# The name substring that identifies each algae sheet.
_ALGAE_SHEETS = {
    SITE_LIST: "liste_sites",
    REINFORCED: "suivis_renf_",
    SANDY: "sableux__sf_3inv_",
    MUDFLATS: "vasières_max_",
}
_ALGAE_HEADER_REPLACEMENTS = {
    r"\W": "_",
    "^nom_du_site$": "nom_site",
    "^numgeo$": "num_geo",
}
_ALGAE_LABEL_COLUMNS = ("nom_site", "num_geo", "nature_site", "sites_plav")
_ALGAE_MEASURE_PATTERN = "^(occ|sf|cumul|max|moyenne)_"


def build_sharded_requests(
    keys: DataFrame,
    endpoint: str,
    parameter: str,
    batch_size: int,
    fixed_params: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build requests covering every value of the ``parameter`` column, in batches of ``batch_size``.

    Batching is needed because APIs cap the records per request. ``fixed_params``, such as a date range, are added to
    every request. Request IDs are hashes of the parameters, so responses from different runs can share a table.
    """
    fixed_literals = [
        F.lit(text) for pair in (fixed_params or {}).items() for text in pair
    ]
    names_and_values = [F.lit(parameter), F.col("codes"), *fixed_literals]
    return batch_codes(keys, parameter, batch_size).select(
        F.xxhash64(*names_and_values).alias("request_id"),
        F.lit(endpoint).alias("endpoint"),
        F.create_map(*names_and_values).alias("parameters"),
    )


def _column_types(table: str) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(SCHEMAS[table])
    }


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match the schema of the raw table ``table``."""
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type})"
            for name, data_type in _column_types(table).items()
        )
    )


def level_endpoint() -> Endpoint:
    return Endpoint(LEVEL_ENDPOINT, _column_types("level_readings"))


def biology_endpoint() -> Endpoint:
    return Endpoint(BIOLOGY_ENDPOINT, _column_types("bio_results"))


def extract_level_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract readings from parsed pages, defaulting a null ``received_at`` to the page's fetch time."""
    records = explode_records(parsed_pages, "fetched_at")
    return records.withColumn(
        "received_at", F.coalesce("received_at", "fetched_at")
    ).drop("fetched_at")


def level_readings(pages: DataFrame) -> DataFrame:
    """Parse level records from API responses."""
    return extract_level_records(parse_pages(pages, level_endpoint()))


def bio_results(pages: DataFrame) -> DataFrame:
    """Parse biological index records from API responses."""
    return read_records(pages, biology_endpoint())


def fish_operations(operations: DataFrame, *details: DataFrame) -> DataFrame:
    """Denormalize a relational dump by joining operations to the point, station, protocol and score tables.

    Join keys have the same name in every table of the dump, so natural joins are used.
    """
    return conform_to_schema(join_natural(operations, *details), "fish_operations")


def algae_sheets(workbooks: DataFrame) -> DataFrame:
    """Combine the four wide-format algae sheets into one table covering all campaigns in the workbooks."""
    return pivot_algae_cells(read_algae_cells(workbooks))


def read_algae_cells(workbooks: DataFrame) -> DataFrame:
    """Read the cells of the four algae sheets; unreadable workbooks produce a row with ``error`` set."""
    sheet_pattern = re.compile("|".join(_ALGAE_SHEETS.values()))
    return materialize(
        read_cells(workbooks.select("file_path", "content"), [sheet_pattern])
    )


def pivot_algae_cells(cells: DataFrame) -> DataFrame:
    """Pivot :func:`read_algae_cells` output into rows with all label columns and any measures found in the headers."""
    raw_rows = union_all(*(_extract_algae_sheet(cells, name) for name in _ALGAE_SHEETS))
    label_exprs = (
        name if name in raw_rows.columns else f"string(NULL) AS {name}"
        for name in _ALGAE_LABEL_COLUMNS
    )
    measures = select_matching(raw_rows, _ALGAE_MEASURE_PATTERN).columns
    numbers = F.transform(F.array(*measures), lambda text: parse_number(text))
    measure_exprs = (
        f"try_cast(numbers[{index}] AS {'int' if measure.startswith('occ') else 'double'}) AS {quote_identifier(measure)}"
        for index, measure in enumerate(measures)
    )
    return raw_rows.withColumn("numbers", numbers).selectExpr(
        "feuille", *label_exprs, *measure_exprs
    )


def _extract_algae_sheet(cells: DataFrame, name: str) -> DataFrame:
    table = pivot_cells_to_table(
        cells.where(F.col("sheet_name").contains(_ALGAE_SHEETS[name]))
    )
    table = normalize_headers(
        table.toDF(*map(str.lower, table.columns)), _ALGAE_HEADER_REPLACEMENTS
    )
    return table.withColumn("feuille", F.lit(name))
