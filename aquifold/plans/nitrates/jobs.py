"""Entry points for nitrates in groundwater."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.functions.projection import WGS84
from aquifold.functions.text import build_label
from aquifold.operators.columns import with_provenance
from aquifold.plans.intake.refresh import fetch_pages_for_refresh
from aquifold.plans.nitrates import analyses
from aquifold.plans.sites.register import (
    GROUNDWATER,
    register_new_sites,
    get_or_create_register,
)
from aquifold.plans.sites.territories import PLANNING_AREAS, layer
from aquifold.plans.withdrawals.jobs import DEPARTMENTS
from aquifold.sinks.loads import (
    Target,
    upsert_by_key,
    filter_new_rows,
    open_table,
    reload_table,
    replace_groups,
    replace_where,
    load_or_compute,
    read_matching_partitions,
)
from aquifold.sinks.store import Store
from aquifold.sources.api import (
    Endpoint,
    find_missing_page_ranges,
    explode_records,
    parse_pages,
    read_records,
)
from aquifold.sources.fetch import PagedApi, resolve_paged_api
from aquifold.sources.sharding import CODE_PARAMETERS, FetchScope, ShardingConfig
from aquifold.sources.tables import RawTables
from aquifold.workspace import materialize

SOURCE = "groundwater quality API"


def _filter_to_planning_areas(records: DataFrame, raw: RawTables) -> DataFrame:
    return analyses.filter_nitrates_in_areas(
        analyses.conform_analyses(records),
        layer(raw["territory_shapes"], PLANNING_AREAS),
    )


def _read_regional_nitrates(
    raw: RawTables, endpoint: Endpoint = analyses.RESULTS
) -> DataFrame:
    return _filter_to_planning_areas(read_records(raw["api_pages"], endpoint), raw)


def api_sharded_read(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read and deduplicate the groundwater analyses, which were requested in overlapping batches.

    Missing pages are listed in the ``analysis_missing_pages`` table.
    """
    parsed_pages = materialize(
        parse_pages(RawTables(spark, source)["api_pages"], analyses.ANALYSES)
    )
    Store(spark, target).table("analysis_missing_pages").replace(
        find_missing_page_ranges(parsed_pages)
    )
    return (
        analyses.conform_analyses(explode_records(parsed_pages))
        .drop("sampled_text")
        .distinct()
    )


def land_nitrate_analyses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    service: PagedApi | str | None = None,
    departments: Sequence[str] = DEPARTMENTS,
    start: date | None = None,
    end: date | None = None,
    row_limit: int = 20_000,
    day_parameters: Sequence[str] = ("date_debut_mesure", "date_fin_mesure"),
    code_parameters: Sequence[str] = CODE_PARAMETERS,
) -> DataFrame:
    """Re-fetch the nitrate analyses for the given departments and date range, and sync the stored facts.

    Requests are sharded by department, then date, then station code range, until each is within ``row_limit``.
    ``code_parameters`` names the API parameters for the bounds of a code range, if supported. The fetched records
    overwrite ``nitrate_records`` for those departments from ``start`` (inclusive) to ``end`` (exclusive).
    ``nitrate_facts`` is updated to match, removing withdrawn or superseded analyses. Files with no rows in that scope
    are not rewritten. Both tables are updated atomically, and only if every record was fetched.
    ``nitrate_sample_changes`` lists the changed samples.

    Returns counts of unchanged, added, revised and withdrawn samples, and of stored facts, per station and year.
    """
    api = resolve_paged_api(spark, service)
    raw = RawTables(spark, source)
    store = Store(spark, target)
    landing_table, fact_table = (
        store.table(name, partition_by="year")
        for name in ("nitrate_records", "nitrate_facts")
    )
    fixed_parameters = {"code_param": analyses.NITRATES}
    sharding = ShardingConfig(
        "num_departement",
        tuple(day_parameters),
        row_limit,
        fixed_parameters,
        "code_bss",
        tuple(code_parameters),
    )
    scope = FetchScope(departments, start, end)
    is_in_scope = scope.holds(F.col("department"), F.col("sampled_at"))
    with fetch_pages_for_refresh(
        api, analyses.ANALYSES, scope.batch(spark), sharding, landing_table, whole=True
    ) as pages:
        fetched_records = analyses.conform_analyses(explode_records(pages)).withColumn(
            "year", F.year("sampled_at")
        )
        current = materialize(fetched_records.where(is_in_scope).distinct())
        previous = (
            landing_table.read().where(is_in_scope)
            if landing_table.exists()
            else current.limit(0)
        )
        changes = materialize(analyses.detect_sample_changes(previous, current))
        replace_where(current, landing_table, is_in_scope)

        # A sample may also have records in a department outside the requested scope.
        sample_keys = changes.select(*analyses.SAMPLE_KEY)
        records = read_matching_partitions(
            sample_keys, landing_table, ["year"]
        ).withColumn("sample_code", build_label(analyses.SAMPLE_CODE_TEMPLATE))
        records = records.join(sample_keys, sample_keys.columns, "left_semi")
        nitrates = analyses.filter_nitrates_in_areas(
            records, layer(raw["territory_shapes"], PLANNING_AREAS)
        )
        facts = analyses.nitrate_facts(
            nitrates, raw["monitoring_sites"], raw["code_lists"]
        )
        store.publish(
            lambda: replace_groups(
                with_provenance(facts, SOURCE),
                fact_table,
                sample_keys,
                analyses.SAMPLE_KEY,
            ),
            lambda: store.table("nitrate_sample_changes").replace(
                changes.where("change <> 'unchanged'")
            ),
        )
    return analyses.summarize_refresh(changes, fact_table.read())


def nitrate_analyses_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the nitrate analyses within the planning areas into the fact table.

    Surrogate keys are backfilled for stored facts whose codes have since been registered. The upsert reads only the
    partitions for the incoming ``years``. Parsed pages are saved, so a restart does not parse them again. The tables
    ``analysis_missing_pages`` and ``unregistered_nitrate_stations`` report data quality issues.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    fact_table = store.table("nitrate_facts", partition_by="year")
    extract_table = store.table("analysis_extract")
    parsed_pages = load_or_compute(
        extract_table,
        raw.fingerprint("api_pages"),
        lambda: parse_pages(raw["api_pages"], analyses.ANALYSES),
    )
    nitrates = _filter_to_planning_areas(explode_records(parsed_pages), raw)
    if years is not None:
        nitrates = nitrates.where(F.year("sampled_at").isin(*years))
    facts = materialize(
        analyses.nitrate_facts(nitrates, raw["monitoring_sites"], raw["code_lists"])
    )
    unregistered_stations = facts.where("site_id IS NULL").groupBy("code_bss").count()
    changed_facts = with_provenance(
        filter_new_rows(facts, fact_table, facts.columns), SOURCE
    )
    store.publish(
        lambda: upsert_by_key(changed_facts, fact_table, analyses.FACT_KEY),
        lambda: store.table("analysis_missing_pages").replace(
            find_missing_page_ranges(parsed_pages)
        ),
        lambda: store.table("unregistered_nitrate_stations").replace(
            unregistered_stations
        ),
    )
    return analyses.to_published_facts(fact_table.read())


def nitrate_sampling_by_year(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize yearly sampling effort in the planning areas and write the sampled communes to ``nitrate_communes``."""
    nitrates = _read_regional_nitrates(RawTables(spark, source), analyses.SAMPLES)
    samples = materialize(nitrates.select("code_bss", "sampled_at", "commune"))
    Store(spark, target).table("nitrate_communes").replace(
        samples.select("commune").dropna().distinct()
    )
    return analyses.count_sampling_by_year(samples)


def nitrate_daily_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily nitrate concentration of each station in the planning areas."""
    return analyses.compute_daily_concentration(
        _read_regional_nitrates(RawTables(spark, source))
    )


def nitrate_site_indicators(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Store the annual nitrate indicators and quality class of each station."""
    measurements = _read_regional_nitrates(RawTables(spark, source)).where(
        "result IS NOT NULL"
    )
    indicators = analyses.compute_annual_indicators(measurements)
    return reload_table(
        indicators, open_table(spark, target, "nitrate_indicators"), SOURCE
    )


def nitrate_territory_status(spark: SparkSession, source: str) -> DataFrame:
    """Count the stations monitored, assessed and in good status, per territory and year."""
    raw = RawTables(spark, source)
    return analyses.compute_territory_status(
        analyses.compute_annual_indicators(_read_regional_nitrates(raw)),
        raw["monitoring_sites"],
    )


def nitrate_territory_series(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the dashboard table of named nitrate series per station and territory."""
    raw = RawTables(spark, source)
    nitrates = materialize(
        _read_regional_nitrates(raw).select("code_bss", "sampled_at", "result")
    )
    series = analyses.build_territory_series(nitrates, raw["monitoring_sites"])
    return reload_table(series, open_table(spark, target, "nitrate_series"), SOURCE)


def groundwater_site_registration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register new groundwater quality stations within the planning areas."""
    raw = RawTables(spark, source)
    stations = analyses.to_candidate_sites(
        read_records(raw["api_pages"], analyses.QUALITY_STATIONS)
    )
    register = get_or_create_register(Store(spark, target), raw["monitoring_sites"])
    areas = layer(raw["territory_shapes"], PLANNING_AREAS)
    return register_new_sites(stations, WGS84, GROUNDWATER, areas, register, SOURCE)
