"""Clean, deduplicate and reconcile raw laboratory analyses for the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import date_key
from aquifold.functions.text import sample_key
from aquifold.operators.aggregates import (
    deduplicate_by_key,
    first_per_key,
    build_duplicate_filter,
)
from aquifold.operators.bloom import BloomFilter
from aquifold.operators.joins import resolve_surrogate_keys
from aquifold.operators.sets import compare_groups, diff_tables, union_all
from aquifold.plans.sites.register import join_site_attributes
from aquifold.workspace import checkpoint, materialize_with_metric, input_fits_within

# Lines that match on these columns are duplicates of the same analysis.
DEDUP_KEY = (
    "date_prelevement",
    "cd_prelevement",
    "resultat",
    "rq_analyse",
    "cd_parametre",
    "cd_rdd",
    "cd_site",
    "cd_support",
    "cd_fraction",
    "cd_unite",
)
# A selective subset of the key: lines that match on these columns are almost always duplicates.
_DEDUP_HASH_COLUMNS = ("date_prelevement", "cd_site", "cd_parametre", "resultat")
UNKNOWN_NETWORK = "0000000000"
# Stored sample codes format 2 January 2020 as 202001m02d.
SAMPLE_CODE_TEMPLATE = "{date_prelevement:yyyyMM'm'dd'd'}{cd_site}"
# Up to this size, scanning a table three times costs more than shuffling it once.
SMALL_TABLE_BYTES = 16 * 2**20

# Maps each surrogate key of the fact table to its code list and source code column.
CODE_LOOKUPS = {
    "network_id": ("rdd", "cd_rdd"),
    "medium_id": ("milieu", "cd_milieu"),
    "support_id": ("support", "cd_support"),
    "fraction_id": ("fraction", "cd_fraction"),
    "parameter_id": ("parametre", "cd_parametre"),
    "unit_id": ("unite", "cd_unite"),
    "remark_id": ("remarque", "remark_code"),
}
DIMENSIONS = {"site": ("cd_site", "site_id")} | {
    id_column.removesuffix("_id"): (code_column, id_column)
    for id_column, (_, code_column) in CODE_LOOKUPS.items()
}
FACT_COLUMNS = (
    "ligne_id",
    "site_id",
    "date_id",
    "sample_code",
    *CODE_LOOKUPS,
    "result",
    "loq",
)


def filter_by_sampling_year(raw: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Keep the analyses sampled in ``years``, or all if ``None``. The date range predicate enables file skipping."""
    if years is None:
        return raw
    sample_date = F.col("date_prelevement")
    return raw.where(
        sample_date.between(date(min(years), 1, 1), date(max(years), 12, 31))
        & F.year(sample_date).isin(*years)
    )


def fill_lab_defaults(
    analyses: DataFrame, sample_code: str = SAMPLE_CODE_TEMPLATE
) -> DataFrame:
    """Fill missing quantification limits, sample codes and networks.

    The limit defaults to 0 for a valid result (remark 1). With any other remark the result is reported at its limit.
    """
    implied_limit = F.expr(
        "CASE WHEN rq_analyse = 1 THEN 0 WHEN rq_analyse <> 1 THEN resultat END"
    )
    return analyses.withColumns(
        {
            "lq_analyse": F.coalesce("lq_analyse", implied_limit),
            "cd_prelevement": sample_key("cd_prelevement", sample_code),
            "cd_rdd": F.coalesce("cd_rdd", F.lit(UNKNOWN_NETWORK)),
        }
    )


def build_duplicate_line_filter(raw: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the lines that may have a duplicate in ``raw``."""
    return build_duplicate_filter(_filter_complete_lines(raw), _DEDUP_HASH_COLUMNS)


def standardize_analyses(
    raw: DataFrame, written_by: str | None = None, resent: BloomFilter | None = None
) -> DataFrame:
    """Drop lines missing a result or date, add ``year``, deduplicate keeping the first line, and fill defaults.

    Defaults are filled last so that they cannot turn distinct lines into duplicates. Subsets of a table can share its
    :func:`build_duplicate_line_filter` through ``resent``; deduplication still applies only within each subset.
    """
    lines = _filter_complete_lines(raw)
    deduplicated = deduplicate_by_key(
        lines,
        DEDUP_KEY,
        "ligne_id",
        telling=_DEDUP_HASH_COLUMNS,
        written_by=written_by,
        repeated=resent,
    )
    return fill_lab_defaults(deduplicated)


def standardize_by_year(raw: DataFrame) -> DataFrame:
    """Return the same rows as :func:`standardize_analyses`, distributed for a write partitioned by year.

    A large table is written by the tasks that read it. For a small table that would produce many small files, so it is
    repartitioned by year and deduplicated in the same shuffle.
    """
    if not input_fits_within(raw, SMALL_TABLE_BYTES):
        return standardize_analyses(raw, written_by="year")
    repartitioned = (
        _filter_complete_lines(raw)
        .repartition("year")
        .withColumn("_hash", F.xxhash64(*_DEDUP_HASH_COLUMNS))
    )
    return fill_lab_defaults(
        first_per_key(repartitioned, ["_hash", "year", *DEDUP_KEY], ["ligne_id"]).drop(
            "_hash"
        )
    )


def _filter_complete_lines(raw: DataFrame) -> DataFrame:
    complete_lines = raw.where("resultat IS NOT NULL AND date_prelevement IS NOT NULL")
    return complete_lines.selectExpr(
        "ligne_id", "year(date_prelevement) AS year", "* EXCEPT (ligne_id)"
    )


def count_lines_by_outcome(raw: DataFrame, kept_count: int) -> DataFrame:
    """Return one row with the received, incomplete, duplicate and kept line counts, given ``kept_count``."""
    return raw.selectExpr(
        "count(*) AS received",
        "count(*) - count(resultat, date_prelevement) AS dropped_incomplete",
        f"count(resultat, date_prelevement) - {kept_count} AS dropped_repeated",
        f"{kept_count}L AS kept",
    )


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare two tables of standardized analyses per year and site, counting total and unmatched rows on each side.

    A first pass computes row counts and checksums, which resolves the groups that match or exist on one side only. Only
    years with unresolved groups are rescanned for a row-level diff. In ``fresh``, each sampling date must fall within
    the row's ``year``, as in the output of :func:`standardize_analyses`.
    """
    stored, fresh, keys = (
        stored.drop("ligne_id"),
        fresh.drop("ligne_id"),
        ["year", "cd_site"],
    )
    is_unresolved = "NOT agrees AND stored_rows > 0 AND fresh_rows > 0 AS is_open"
    unresolved_metric = "struct(collect_set(IF(is_open, year, NULL)), nvl(sum(IF(is_open, stored_rows + fresh_rows, 0)), 0))"
    groups = compare_groups(stored, fresh, keys).selectExpr("*", is_unresolved)
    groups, (years, unresolved_row_count) = materialize_with_metric(
        checkpoint, groups, unresolved_metric
    )

    stored = stored.where(F.col("year").isin(years))
    has_date_range = years and MINYEAR <= min(years) and max(years) <= MAXYEAR
    fresh = (
        filter_by_sampling_year(fresh, years)
        if has_date_range
        else fresh.where(F.col("year").isin(years))
    )
    unresolved_filter = BloomFilter.of(
        groups.where("is_open").select(F.xxhash64(*keys).alias("_hash")), "_hash"
    )
    differences = diff_tables(
        *(unresolved_filter.passing(df, F.xxhash64(*keys)) for df in (stored, fresh)),
        suspects=unresolved_row_count,
    )

    # Bloom filter false positives let some resolved groups through, so use the row-level diff only for unresolved ones.
    surplus = differences.selectExpr(
        *keys, "stored_copies - fresh_copies AS surplus"
    ).where("surplus > 0")
    count_columns = "stored_rows", "fresh_rows", "surplus"
    only_stored = (
        "CASE WHEN is_open THEN surplus WHEN fresh_rows = 0 THEN stored_rows ELSE 0 END"
    )
    return (
        union_all(groups, surplus)
        .groupBy(*keys)
        .agg(
            *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in count_columns),
            F.bool_or("is_open").alias("is_open"),
        )
        .selectExpr(
            "year",
            "cd_site AS site_code",
            "stored_rows",
            "fresh_rows",
            f"{only_stored} AS only_stored",
        )
        .selectExpr("*", "fresh_rows - (stored_rows - only_stored) AS only_fresh")
        .selectExpr("*", "only_stored + only_fresh = 0 AS reconciled")
    )


def build_keyed_analyses(
    raw: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return standardized analyses in the fact schema, keeping the business codes alongside their surrogate keys."""
    without_labels = raw.select("ligne_id", *DEDUP_KEY, "lq_analyse", "cd_milieu")
    analyses = (
        standardize_analyses(without_labels)
        .withColumns(
            {
                "date_id": date_key("date_prelevement"),
                "remark_code": F.col("rq_analyse").cast("string"),
            }
        )
        .withColumnsRenamed(
            {"cd_prelevement": "sample_code", "resultat": "result", "lq_analyse": "loq"}
        )
    )
    keyed = resolve_surrogate_keys(
        join_site_attributes(analyses, sites, "cd_site", "site_id"), codes, CODE_LOOKUPS
    )
    return keyed.select(
        *FACT_COLUMNS, *(code_column for code_column, _ in DIMENSIONS.values())
    )
