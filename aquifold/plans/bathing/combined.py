"""Combine cell counts, bloom days and toxin results into one long-format table of named series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aquifold.functions.text import recode
from aquifold.operators.joins import get_code_list, join_dimension
from aquifold.operators.sets import union_distinct
from aquifold.plans.bathing.samples import decode_all_series

# The published name of each series code.
SERIES_NAMES = {
    "3206_pourcentage": "Part des cyanobactéries",
    "3206_nombre": "Nombre de cellules de cyanobactéries",
    "7742_nombre": "Nombre de cellules de cyanobactéries toxinogènes",
    "7742_biovolume": "Biovolume de cyanobactéries toxinogènes",
    "6278_concentration": "Concentration en SOMME DES MICROCYSTINES",
    "7550_concentration": "Concentration en ANATOXINE A",
    "7552_concentration": "Concentration en CYLINDROSPERMOPSINE",
    "7551_concentration": "Concentration en SAXITOXINE",
    "toxine_presence": "Présence de toxine",
    "3084_nombre": "Flore Totale (cell./ml)",
}

_SAMPLE_KEY = ("site_code", "sample_date", "sample_code")


def build_combined_series(
    exceedances: DataFrame, samples: DataFrame, codes: DataFrame
) -> DataFrame:
    """Unpivot each cell count into two series and each toxin sample into ten, add units, and deduplicate."""
    count_series = exceedances.selectExpr(
        *_SAMPLE_KEY,
        f"""stack(2,
            '{SERIES_NAMES["3206_nombre"]}', double(cell_count), 'n(cellules)/mL',
            'nbjours_Sup_100000', double(days_above), 'nb jours'
        ) AS (series, result, unit)""",
    )
    toxins = join_dimension(
        decode_all_series(samples, _SAMPLE_KEY),
        get_code_list(codes, "serie"),
        {"series_code": "code"},
        "unite_id",
    )
    toxins = join_dimension(
        toxins, get_code_list(codes, "unite"), {"unite_id": "ref_id"}, "symbole AS unit"
    )
    toxin_series = toxins.withColumn("series", recode("series_code", SERIES_NAMES))
    return union_distinct(count_series, toxin_series.select(*count_series.columns))
