"""Transformations for bathing samples, whose eight measures arrive as raw laboratory strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import date_key
from aquifold.functions.measurements import any_above, decode_censored, total_flora
from aquifold.functions.numbers import parse_number
from aquifold.functions.text import recode, sample_key
from aquifold.operators.aggregates import count_distinct_where
from aquifold.operators.joins import (
    get_code_list,
    resolve_constant_ids,
    join_dimension,
    resolve_surrogate_keys,
)
from aquifold.operators.reshape import to_long
from aquifold.plans.sites.register import join_site_attributes

# Series codes for each measure and for the two derived series. Each is prefixed with its parameter code.
MEASURED_SERIES = {
    "colonies_pct": "3206_pourcentage",
    "cyano_cell_ml": "3206_nombre",
    "toxinogenes_cell_ml": "7742_nombre",
    "toxinogenes_mm3_l": "7742_biovolume",
    "microcystines": "6278_concentration",
    "anatoxine_a": "7550_concentration",
    "cylindrospermopsine": "7552_concentration",
    "saxitoxine": "7551_concentration",
}
DERIVED_SERIES = {"flora": "3084_nombre", "toxin_present": "toxine_presence"}

# Health alert thresholds: level 1 on biovolume in mm3/L, level 2 on toxins in µg/L.
ALERT_1_LIMITS = {"toxinogenes_mm3_l": 1}
ALERT_2_LIMITS = {
    "microcystines": 0.3,
    "anatoxine_a": 0,
    "cylindrospermopsine": 42,
    "saxitoxine": 30,
}
TOXINS = tuple(ALERT_2_LIMITS)

# Codes shared by all bathing facts.
BATHING_NETWORK = ("rdd", "0000000024")
_FIXED_CODES = {
    "network_id": BATHING_NETWORK,
    "medium_id": ("milieu", "3.2"),
    "support_id": ("support", "11"),
    "fraction_id": ("fraction", "23"),
}
_UNKNOWN_PARAMETER = "0"


def toxin_detected() -> Column:
    """Return true if any toxin was quantified, null if none was but a toxin value is non-numeric, else false."""
    return any_above(dict.fromkeys(TOXINS, 0))


def alert_level() -> Column:
    """Return the sample's health alert level: 2, 1, or 0 for no alert."""
    return (
        F.when(any_above(ALERT_2_LIMITS), 2)
        .when(any_above(ALERT_1_LIMITS), 1)
        .otherwise(0)
    )


def sample_code() -> Column:
    """Return the laboratory's sample code, falling back to one built from the site and date."""
    return sample_key("plv_code", "{site_code}{plv_date:yyMMdd}")


def _with_sample_keys(samples: DataFrame) -> DataFrame:
    return samples.withColumns(
        {"sample_date": F.col("plv_date"), "sample_code": sample_code()}
    )


def decode_series(samples: DataFrame) -> DataFrame:
    """Unpivot each sample into eight rows, decoding each value into result, remark and quantification limit."""
    id_columns = ["site_code", "sample_date", "sample_code"]
    long_df = to_long(
        _with_sample_keys(samples),
        id_columns,
        MEASURED_SERIES,
        name="series_code",
        value="cell",
    )
    return long_df.withColumns(decode_censored("cell")).drop("cell")


def decode_all_series(samples: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot each sample into ten decoded rows. The two derived series are cast to string to share the decoder."""
    wide_df = _with_sample_keys(samples).withColumns(
        {
            "flora": total_flora(
                parse_number("colonies_pct"), parse_number("cyano_cell_ml")
            ).cast("string"),
            "toxin_present": toxin_detected().cast("int").cast("string"),
        }
    )
    long_df = to_long(
        wide_df,
        id_columns,
        MEASURED_SERIES | DERIVED_SERIES,
        name="series_code",
        value="cell",
    )
    return long_df.withColumns(decode_censored("cell"))


def build_analysis_facts(
    samples: DataFrame, sites: DataFrame, codes: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Build ten fact rows per sample, resolving all codes to surrogate keys. Unknown codes get a null key."""
    keyed = join_site_attributes(samples, sites, "site_code", "site_id").withColumn(
        "date_id", date_key("plv_date")
    )
    id_columns = [*carried, "site_code", "site_id", "date_id", "sample_code"]
    parameter_code = recode(
        F.substring_index("series_code", "_", 1), {"toxine": _UNKNOWN_PARAMETER}
    )
    decoded = decode_all_series(keyed, id_columns).withColumn(
        "parameter_code", parameter_code
    )
    measure_columns = (
        "series_code",
        "series_id",
        "parameter_id",
        "result",
        "unit_id",
        "remark_id",
        "loq",
    )
    return _with_surrogate_keys(decoded, codes).select(
        *id_columns, *measure_columns, *_FIXED_CODES
    )


def _with_surrogate_keys(facts: DataFrame, codes: DataFrame) -> DataFrame:
    series = get_code_list(codes, "serie")
    facts = join_dimension(
        facts,
        series,
        {"series_code": "code"},
        "ref_id AS series_id",
        "unite_id AS unit_id",
    )
    code_lookups = {
        "parameter_id": ("parametre", "parameter_code"),
        "remark_id": ("remarque", "remark_code"),
    }
    return resolve_surrogate_keys(facts, codes, code_lookups).withColumns(
        resolve_constant_ids(codes, _FIXED_CODES)
    )


def summarize_alerts(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Count sites, samples, toxin detections and rows above each alert threshold, per sampling year."""
    flagged = join_site_attributes(
        _with_sample_keys(samples), sites, "site_code", "site_id"
    ).withColumns(
        {
            "detected": toxin_detected(),
            "alert1": any_above(ALERT_1_LIMITS),
            "alert2": any_above(ALERT_2_LIMITS),
        }
    )
    return flagged.groupBy(F.year("sample_date").alias("year")).agg(
        F.count_distinct("site_code").alias("sites"),
        F.count_distinct("site_id").alias("known_sites"),
        F.count_distinct("sample_code").alias("samples"),
        F.max("sample_date").alias("last_date"),
        F.count_if("detected").alias("detections"),
        count_distinct_where("detected", "site_code").alias("sites_with_detection"),
        F.count_if("alert1").alias("alert1_rows"),
        F.count_if("alert2").alias("alert2_rows"),
    )
