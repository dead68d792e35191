"""Parse the index calculator's two families of semicolon-delimited files: index results and pressures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import DAY_FIRST, parse_date
from aquifold.functions.numbers import parse_number
from aquifold.functions.text import build_label, pad_code
from aquifold.operators.joins import get_code_list, join_dimension
from aquifold.plans.sites.register import join_site_attributes
from aquifold.sources.delimited import parse_delimited_files, field
from aquifold.sources.deliveries import filter_usable_files

INDICES, PRESSURES = "indices", "pressions"
INDEX_COLUMNS = (
    "file_path",
    "delivery_year",
    "operation_code",
    "site_code",
    "sample_date",
    "parameter_code",
    "series",
    "result",
    "comment",
)
PRESSURE_COLUMNS = (
    "operation_code",
    "site_code",
    "site_label",
    "sample_date",
    "pressure_code",
    "pressure_type",
    "series",
    "result",
)

_BANNER_LINES = 1
# In a pressure file, the station, date and operation columns precede the probabilities.
_FIRST_PROBABILITY_INDEX = 4


def read_records(
    files: DataFrame, *families: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Parse the given file families into one row per record, with the common operation, site and date columns."""
    usable_files = filter_usable_files(files, *families, years=years).drop("file_name")
    return parse_delimited_files(usable_files, banner_lines=_BANNER_LINES).withColumns(
        {
            "delivery_year": F.year("period_start"),
            "operation_code": field("CODE_OPERATION"),
            "site_code": pad_code(field("CODE_STATION")),
            "sample_date": parse_date(field("DATE"), DAY_FIRST),
        }
    )


def join_labelled_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``site_label``, dropping rows whose site is unregistered or has no label."""
    return join_site_attributes(
        df, sites.where("libelle IS NOT NULL"), "site_code", "site_label", how="inner"
    )


def index_results(records: DataFrame) -> DataFrame:
    """Return the index records with their parameter code, ``series`` name, numeric ``result`` and comment."""
    columns = {
        "parameter_code": field("CODE_PAR"),
        "series": build_label(
            "{code} - {label}", code=field("CODE_PAR"), label=field("LIB_PAR")
        ),
        "result": parse_number(field("RESULTAT")),
        "comment": field("COMMENTAIRES"),
    }
    return (
        records.where(f"family = '{INDICES}'")
        .withColumns(columns)
        .drop("header", "fields")
    )


def pressure_records(records: DataFrame) -> DataFrame:
    """Return the pressure records with a ``probabilities`` array pairing each numeric value with its header code."""

    def parse_probability(header: Column, text: Column) -> Column:
        return F.struct(
            header.alias("pressure_code"), parse_number(text).alias("result")
        )

    entries = F.slice(
        F.zip_with("header", "fields", parse_probability),
        _FIRST_PROBABILITY_INDEX,
        F.size("header"),
    )
    valid_entries = F.filter(
        entries,
        lambda entry: entry["pressure_code"].isNotNull() & entry["result"].isNotNull(),
    )
    return (
        records.where(f"family = '{PRESSURES}'")
        .withColumn("probabilities", valid_entries)
        .drop("header", "fields")
    )


def unpivot_pressure_results(records: DataFrame) -> DataFrame:
    """Unpivot the pressure records to one row per probability, with its ``pressure_code`` and ``result``."""
    return pressure_records(records).selectExpr(
        "* EXCEPT (probabilities)", "inline(probabilities)"
    )


def label_pressure_results(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the pressure type and ``series`` name to the output of :func:`unpivot_pressure_results`."""
    labels = "groupe AS pressure_type", "libelle AS series"
    return join_dimension(
        unpivot_pressure_results(records),
        get_code_list(codes, "pression"),
        {"pressure_code": "code"},
        *labels,
    )
