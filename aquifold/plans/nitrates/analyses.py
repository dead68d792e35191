"""Groundwater analyses from the API and the nitrate indicators derived from them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import date_key, parse_timestamp
from aquifold.functions.measurements import bin_label
from aquifold.functions.projection import to_lambert93
from aquifold.functions.text import build_label
from aquifold.operators.columns import drop_provenance
from aquifold.operators.joins import resolve_constant_ids, resolve_surrogate_keys
from aquifold.operators.sets import count_copies, union_all
from aquifold.operators.spatial import filter_within_region
from aquifold.plans.sites.register import (
    TERRITORY_KEY,
    explode_territories,
    join_site_attributes,
)
from aquifold.sources.api import Endpoint

ANALYSES = Endpoint(
    "qualite_nappes/analyses",
    {
        "code_bss": "string",
        "code_param": "string",
        "date_debut_prelevement": "string",
        "resultat": "double",
        "code_remarque": "string",
        "limite_quantification": "double",
        "nom_commune_actuel": "string",
        "num_departement": "string",
        "longitude": "double",
        "latitude": "double",
        "reseau": "struct<code string, nom string>",
    },
)
# Parsing dominates the cost of computing the indicators, which need only half of the fields.
_COMMON_FIELDS = (
    "code_bss",
    "code_param",
    "date_debut_prelevement",
    "longitude",
    "latitude",
)
RESULTS = ANALYSES.with_fields(*_COMMON_FIELDS, "resultat")
SAMPLES = ANALYSES.with_fields(*_COMMON_FIELDS, "nom_commune_actuel")
QUALITY_STATIONS = Endpoint(
    "qualite_nappes/stations",
    {
        "code_bss": "string",
        "libelle_pe": "string",
        "nom_commune": "string",
        "num_departement": "string",
        "longitude": "double",
        "latitude": "double",
    },
)

NITRATES = "1340"
SAMPLE_CODE_TEMPLATE = "{code_bss}_{sampled_text}"
STATION_LABEL_TEMPLATE = (
    "Piézomètre de {libelle_pe} ({nom_commune} - {num_departement})"
)
# Concentrations in mg/l: the good status threshold and the quality class boundaries.
GOOD_STATUS_LIMIT = 50
CLASS_BREAKS = (-math.inf, 10, 20, 50, 100, math.inf)
CLASS_LABELS = ("Très bon", "Bon", "Moyen", "Médiocre", "Mauvais")

SAMPLE_KEY = ("year", "code_bss", "sample_code")
CHANGE_TYPES = ("unchanged", "added", "revised", "withdrawn")
# Natural key of an analysis. It is stable across runs even if the surrogate keys of its codes change.
FACT_KEY = (*SAMPLE_KEY, "network_code", "remark_code", "result", "loq")

_IS_GOOD_STATUS = f"round(mean_result, 6) < {GOOD_STATUS_LIMIT}"
# The published name, unit expression and value expression of each annual series.
_ANNUAL_SERIES = (
    ("Concentration minimale", "'mg/l'", "min_result"),
    ("Concentration maximale", "'mg/l'", "max_result"),
    ("Concentration moyenne", "'mg/l'", "mean_result"),
    ("Nombre de prélèvements", "NULL", "nullif(samples, 0)"),
    (
        "Nombre de prélèvements > 50mg/l",
        "NULL",
        "IF(samples > 0, samples_over_50, NULL)",
    ),
    ("Stations suivies", "NULL", "1"),
    ("Stations évaluées (DCE)", "NULL", "IF(samples > 0, 1, 0)"),
    ("Station en bon état (DCE)", "NULL", f"IF({_IS_GOOD_STATUS}, 1, 0)"),
)
# Codes that every nitrate fact shares: groundwater, water, nitrates.
_FIXED_CODES = {
    "medium_id": ("milieu", "4"),
    "support_id": ("support", "3"),
    "parameter_id": ("parametre", NITRATES),
}


def conform_analyses(records: DataFrame) -> DataFrame:
    """Rename any API fields present to their stored column names. ``sampled_text`` keeps the raw timestamp string."""
    renamed_df = records.withColumnsRenamed(
        {
            "date_debut_prelevement": "sampled_at",
            "resultat": "result",
            "code_remarque": "remark_code",
            "limite_quantification": "loq",
            "nom_commune_actuel": "commune",
            "num_departement": "department",
            "reseau_code": "network_code",
            "reseau_nom": "network_name",
        }
    )
    return renamed_df.withColumns(
        {
            "sampled_at": parse_timestamp("sampled_at"),
            "sampled_text": F.col("sampled_at"),
        }
    )


def to_candidate_sites(records: DataFrame) -> DataFrame:
    """Convert station records to candidate sites for the register."""
    labelled_records = records.withColumn(
        "libelle", build_label(STATION_LABEL_TEMPLATE)
    )
    return labelled_records.selectExpr(
        "code_bss AS code", "libelle", "longitude AS x", "latitude AS y"
    )


def filter_nitrates_in_areas(analyses: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the nitrate analyses within ``areas`` that have a station code and a timestamp."""
    nitrates = analyses.where(
        f"code_param = '{NITRATES}' AND code_bss IS NOT NULL AND sampled_at IS NOT NULL"
    )
    return filter_within_region(nitrates, *to_lambert93("longitude", "latitude"), areas)


def nitrate_facts(nitrates: DataFrame, sites: DataFrame, codes: DataFrame) -> DataFrame:
    """Build deduplicated fact rows, including their natural key, from analyses with a non-null result.

    Unknown codes resolve to null surrogate keys.
    """
    key_lookups = {
        "network_id": ("rdd", "network_code"),
        "remark_id": ("remarque", "remark_code"),
    }
    sample_columns = {
        "date_id": date_key("sampled_at"),
        "sample_code": build_label(SAMPLE_CODE_TEMPLATE),
    }
    fact_columns = (
        *sample_columns,
        "network_id",
        *_FIXED_CODES,
        "result",
        "remark_id",
        "loq",
    )
    facts = (
        resolve_surrogate_keys(nitrates.where("result IS NOT NULL"), codes, key_lookups)
        .withColumns(sample_columns | resolve_constant_ids(codes, _FIXED_CODES))
        .select(
            "code_bss",
            *fact_columns,
            "network_code",
            "remark_code",
            F.year("sampled_at").alias("year"),
        )
        .distinct()
    )
    return join_site_attributes(facts, sites, "code_bss", "site_id").select(
        "code_bss", "site_id", *facts.columns[1:]
    )


def to_published_facts(facts: DataFrame) -> DataFrame:
    """Drop provenance and key-only columns, then deduplicate. Facts that differ only in unknown codes are merged."""
    return drop_provenance(facts).drop("network_code", "remark_code", "year").distinct()


def detect_sample_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``change`` type of every sample in either snapshot.

    A sample present in both is revised if any of its records were added or removed. Analyses without a station code
    or a timestamp are ignored.
    """
    record_counts = count_copies(previous, current).where(
        "code_bss IS NOT NULL AND sampled_at IS NOT NULL"
    )
    change_expr = """CASE
        WHEN sum(stored_copies) = 0 THEN 'added'
        WHEN sum(fresh_copies) = 0 THEN 'withdrawn'
        WHEN min(least(stored_copies, fresh_copies)) = 0 THEN 'revised'
        ELSE 'unchanged'
    END AS change"""
    return (
        record_counts.withColumn("sample_code", build_label(SAMPLE_CODE_TEMPLATE))
        .groupBy(*SAMPLE_KEY)
        .agg(F.expr(change_expr))
    )


def summarize_refresh(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Count samples by change type and stored ``facts`` (including those from other runs) per station and year."""
    combined_df = union_all(
        changes.select("code_bss", "year", "change"), facts.select("code_bss", "year")
    )
    change_counts = (
        F.count_if(F.col("change") == change).alias(change) for change in CHANGE_TYPES
    )
    return combined_df.groupBy("code_bss", "year").agg(
        *change_counts, F.expr("count_if(change IS NULL) AS facts")
    )


def count_sampling_by_year(nitrates: DataFrame) -> DataFrame:
    """Return exact distinct counts of sampling times, samples, stations and communes per year."""
    return nitrates.groupBy(F.year("sampled_at").alias("year")).agg(
        F.count_distinct("sampled_at").alias("sampling_times"),
        F.count_distinct("code_bss", "sampled_at").alias("samples"),
        F.count_distinct("code_bss").alias("stations"),
        F.count_distinct("commune").alias("communes"),
    )


def _deduplicate_measurements(nitrates: DataFrame) -> DataFrame:
    """Deduplicate on station, timestamp and result, since overlapping requests return duplicate records."""
    return nitrates.select("code_bss", "sampled_at", "result").distinct()


def compute_daily_concentration(nitrates: DataFrame) -> DataFrame:
    """Compute the measurement count and mean concentration per station and day."""
    return (
        _deduplicate_measurements(nitrates.where("result IS NOT NULL"))
        .groupBy("code_bss", F.to_date("sampled_at").alias("day"))
        .agg(F.count("*").alias("samples"), F.avg("result").alias("concentration"))
    )


def compute_annual_indicators(nitrates: DataFrame) -> DataFrame:
    """Compute counts, range, mean and quality class per station and year; ``samples`` is 0 if all results are null."""
    return (
        _deduplicate_measurements(nitrates)
        .groupBy("code_bss", F.year("sampled_at").alias("year"))
        .agg(
            F.count("result").alias("samples"),
            F.count_if(F.col("result") > GOOD_STATUS_LIMIT).alias("samples_over_50"),
            F.min("result").alias("min_result"),
            F.max("result").alias("max_result"),
            F.avg("result").alias("mean_result"),
        )
        .withColumn(
            "quality_class",
            bin_label("max_result", CLASS_BREAKS, CLASS_LABELS, right=False),
        )
    )


def build_territory_series(nitrates: DataFrame, sites: DataFrame) -> DataFrame:
    """Unpivot annual indicators and daily concentrations into named series, exploded by each station's territories.

    A year with only null results produces just the three station count series.
    """
    stack_args = ", ".join(
        f"'{name}', {unit}, double({value})" for name, unit, value in _ANNUAL_SERIES
    )
    annual = compute_annual_indicators(nitrates).selectExpr(
        "code_bss",
        "string(year) AS period",
        f"stack({len(_ANNUAL_SERIES)}, {stack_args}) AS (series, unit, result)",
    )
    daily = compute_daily_concentration(nitrates).selectExpr(
        "code_bss",
        "string(day) AS period",
        "'Concentration' AS series",
        "'mg/l' AS unit",
        "concentration AS result",
    )
    site_columns = ("site_label", "longitude", "latitude")
    series_with_sites = join_site_attributes(
        annual.dropna(subset="result").unionByName(daily),
        sites,
        "code_bss",
        *site_columns,
        "territoires",
    )
    return explode_territories(series_with_sites).selectExpr(
        "code_bss AS station_code",
        *site_columns,
        *TERRITORY_KEY,
        "territory_label",
        "period",
        "series",
        "unit",
        "result",
    )


def compute_territory_status(indicators: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the stations monitored, assessed and in good status (by annual mean) per territory and year."""
    site_indicators = join_site_attributes(
        indicators, sites, "code_bss", "territoires", how="inner"
    )
    return (
        explode_territories(site_indicators, labels=False, keep_unlinked=False)
        .groupBy(*TERRITORY_KEY, "year")
        .agg(
            F.expr("count(*) AS monitored"),
            F.expr("count_if(samples > 0) AS assessed"),
            F.expr(f"count_if({_IS_GOOD_STATUS}) AS good_status"),
        )
    )
