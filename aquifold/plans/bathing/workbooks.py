"""Layouts and readers for the four sheets of the yearly bathing water workbook."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aquifold.sources.deliveries import filter_unambiguous_files, filter_usable_files
from aquifold.sources.workbooks import SheetLayout, read_sheets

BATHING_FAMILY = "baignade"

# Sheet names, header rows and column headers as they appear in the health agency's workbooks.
_SITE_CODE_HEADER = {"site_code": "SIT - Code national"}
SITE_SHEET = SheetLayout(
    "sites",
    re.compile("Liste des sites BZH$"),
    header_row=1,
    texts={
        **_SITE_CODE_HEADER,
        "site_name": "SIT - Nom",
        "commune": "PSV - Commune - Nom",
        "x": "PSV - Coordonnées Lambert II - X",
        "y": "PSV - Coordonnées Lambert II - Y",
        "water_type": "SIT - Type d'eau CEE - Libellé",
        "comment": "Observations",
    },
)
TOXIN_SHEET = SheetLayout(
    "toxins",
    re.compile("Cyanos_Toxines$"),
    header_row=8,
    texts={
        **_SITE_CODE_HEADER,
        "plv_code": "PLV - Code",
        "colonies_pct": re.escape("Colonies de cyanobactéries (%)"),
        "cyano_cell_ml": re.escape("Cyanobactéries (cell./ml)"),
        "toxinogenes_cell_ml": re.escape("Cyanobactéries toxinogènes (cell./ml)"),
        "toxinogenes_mm3_l": re.escape("Cyanobactéries toxinogènes (mm3/L)"),
        "microcystines": re.escape("Microcystines (µg/L)"),
        "anatoxine_a": re.escape("Anatoxine A (µg/L)"),
        "cylindrospermopsine": re.escape("Cylindrospermopsine (µg/L)"),
        "saxitoxine": re.escape("Saxitoxine (µg/L)"),
    },
    dates={"plv_date": "PLV - Date"},
    header_noise=" TOTALE",
)
COUNT_SHEET = SheetLayout(
    "counts",
    re.compile("Dénombrements Cyanos$"),
    header_row=5,
    texts={**_SITE_CODE_HEADER, "plv_code": "PLV - Code", "cell_count": ".*traduite.*"},
    dates={"plv_date": "PLV - Date"},
)
BAN_SHEET = SheetLayout(
    "bans",
    re.compile("(Interdictions|Fermetures) Détail$"),
    header_row=5,
    texts={
        **_SITE_CODE_HEADER,
        "ban_type": "INT - Type - Libellé",
        "comment": "INT - Commentaires",
    },
    dates={"start_date": "INT - Date de début", "end_date": "INT - Date de fin"},
)


def filter_unambiguous_workbooks(
    files: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the bathing workbooks that are the only usable file in their delivery, with the delivery ``year``."""
    workbooks = filter_unambiguous_files(
        filter_usable_files(files, BATHING_FAMILY, years=years)
    )
    return workbooks.selectExpr(
        "file_path", "folder", "period_start", "year(period_start) AS year", "content"
    )


def select_sheet_rows(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Select one sheet's rows and columns from the combined output of :func:`read_sheets`."""
    return rows.where(f"sheet = '{layout.name}'").select(
        "file_path", "year", *layout.texts, *layout.dates
    )


def read_sheet(files: DataFrame, layout: SheetLayout) -> DataFrame:
    """Read one sheet from every unambiguous workbook in ``files``."""
    return select_sheet_rows(
        read_sheets(filter_unambiguous_workbooks(files), layout), layout
    )
