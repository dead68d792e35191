"""Extract water withdrawal facilities ("works") and their withdrawn volumes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.functions.dates import parse_date
from aquifold.functions.projection import to_lambert93
from aquifold.operators.aggregates import first_per_key
from aquifold.operators.joins import left_join_skewed
from aquifold.operators.spatial import spatial_join
from aquifold.plans.intake.refresh import fetch_pages_for_refresh
from aquifold.plans.sites.territories import read_all_layers
from aquifold.sinks.loads import replace_where
from aquifold.sinks.store import Store
from aquifold.sources.api import (
    Endpoint,
    find_missing_page_ranges,
    explode_records,
    parse_pages,
    read_records,
)
from aquifold.sources.fetch import PagedApi, resolve_paged_api
from aquifold.sources.sharding import (
    CODE_PARAMETERS,
    FetchScope,
    ShardingConfig,
    batch_keys,
)
from aquifold.sources.tables import RawTables
from aquifold.workspace import checkpoint, run_concurrently

WORKS = Endpoint(
    "prelevements/ouvrages",
    {
        "code_ouvrage": "string",
        "nom_ouvrage": "string",
        "nom_commune": "string",
        "code_departement": "string",
        "longitude": "double",
        "latitude": "double",
    },
)
VOLUMES = Endpoint(
    "prelevements/chroniques",
    {
        "code_ouvrage": "string",
        "date_prelevement": "string",
        "volume": "double",
        "usage": "struct<code string>",
    },
)

# The region's departments, followed by those that share catchments with it.
DEPARTMENTS = ("22", "29", "35", "56", "44", "49", "50", "53")


def filter_works_by_department(
    records: DataFrame, departments: Sequence[str]
) -> DataFrame:
    """Return the works in ``departments``, deduplicated by code, keeping the first record by name and location."""
    works = records.selectExpr(
        "code_ouvrage AS works_code",
        "nom_ouvrage AS works_name",
        "nom_commune AS commune",
        "code_departement AS department",
        "longitude",
        "latitude",
    ).where(
        F.col("works_code").isNotNull()
        & F.col("department").isin(*map(str, departments))
    )
    return first_per_key(
        works,
        ["works_code"],
        ["works_name", "commune", "department", "longitude", "latitude"],
    )


def filter_withdrawals_by_period(
    records: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the distinct withdrawals in ``[start, end)``, or all with a non-null date if either bound is omitted."""
    withdrawals = records.select(
        F.col("code_ouvrage").alias("works_code"),
        parse_date("date_prelevement").alias("withdrawal_date"),
        "volume",
        "usage_code",
    )
    day = F.col("withdrawal_date")
    return withdrawals.where(
        (day >= start) & (day < end) if start and end else day.isNotNull()
    ).distinct()


def withdrawals_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    departments: Sequence[str] = DEPARTMENTS,
    start: date = date(2019, 1, 1),
    end: date = date(2020, 1, 1),
) -> DataFrame:
    """Extract the works in ``departments`` with their withdrawals in a period; works without any keep one row.

    Missing API pages are listed in the table ``withdrawal_missing_pages``.
    """
    pages = RawTables(spark, source)["api_pages"]
    works_pages, volume_pages = run_concurrently(
        spark,
        lambda: checkpoint(parse_pages(pages, WORKS)),
        lambda: checkpoint(parse_pages(pages, VOLUMES)),
    )
    Store(spark, target).table("withdrawal_missing_pages").replace(
        find_missing_page_ranges(works_pages, volume_pages)
    )
    works = filter_works_by_department(explode_records(works_pages), departments)
    return left_join_skewed(
        works,
        filter_withdrawals_by_period(explode_records(volume_pages), start, end),
        ["works_code"],
    )


def land_withdrawals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    service: PagedApi | str | None = None,
    departments: Sequence[str] = DEPARTMENTS,
    start: date | None = None,
    end: date | None = None,
    row_limit: int = 20_000,
    works_per_request: int = 50,
    day_parameters: Sequence[str] = ("date_debut_mesure", "date_fin_mesure"),
    code_parameters: Sequence[str] = CODE_PARAMETERS,
) -> DataFrame:
    """Ingest the works in ``departments`` from the API, then their withdrawals in a period.

    ``withdrawal_works`` is overwritten for those departments, and ``withdrawal_volumes`` for their dates in
    ``[start, end)``, so history can be backfilled or corrected period by period. Each table is updated only if all its
    records were fetched. ``source`` is unused. Returns every stored withdrawal of these works; works without
    withdrawals keep one row.

    Requests for a department with more than ``row_limit`` works are sharded by code range. ``code_parameters`` names
    the API parameters for the range bounds, if the API supports them.
    """
    api = resolve_paged_api(spark, service)
    store = Store(spark, target)
    department = F.col("department")
    region = FetchScope(departments)
    period = FetchScope(departments, start, end)
    works_table = store.table("withdrawal_works")
    volumes_table = store.table("withdrawal_volumes", partition_by="year")

    sharding = ShardingConfig(
        "code_departement",
        row_limit=row_limit,
        code_field="code_ouvrage",
        code_parameters=tuple(code_parameters),
    )
    with fetch_pages_for_refresh(
        api, WORKS, region.batch(spark), sharding, works_table, whole=True
    ) as pages:
        replace_where(
            filter_works_by_department(explode_records(pages), departments),
            works_table,
            region.holds(department),
        )
    works = works_table.read().where(region.holds(department))

    batches = period.dated(batch_keys(works, "works_code", works_per_request))
    sharding = ShardingConfig("code_ouvrage", tuple(day_parameters), row_limit)
    with fetch_pages_for_refresh(
        api, VOLUMES, batches, sharding, volumes_table, whole=True
    ) as pages:
        day = F.col("withdrawal_date")
        withdrawals = filter_withdrawals_by_period(explode_records(pages)).join(
            works.select("works_code", "department"), "works_code"
        )
        replace_where(
            withdrawals.withColumn("year", F.year(day)),
            volumes_table,
            period.holds(department, day),
        )
    stored_withdrawals = (
        volumes_table.read().where(region.holds(department)).drop("department", "year")
    )
    return left_join_skewed(works, stored_withdrawals, ["works_code"])


def withdrawals_by_territory(
    spark: SparkSession, source: str, *, departments: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Sum the volumes withdrawn per territory, year and usage.

    Each facility counts in full in every shape that contains it, or once under a null shape if none does. Withdrawals
    are pre-aggregated per facility, and each facility is spatially joined only once.
    """
    raw = RawTables(spark, source)
    works = filter_works_by_department(
        read_records(raw["api_pages"], WORKS), departments
    )
    works_territories = spatial_join(
        works,
        *to_lambert93("longitude", "latitude"),
        read_all_layers(raw["territory_shapes"]),
        "left",
    )
    aggregates = {
        "withdrawals": "count(*)",
        "missing_volumes": "count_if(volume IS NULL)",
        "volume": "sum(volume)",
    }
    return (
        filter_withdrawals_by_period(read_records(raw["api_pages"], VOLUMES))
        .groupBy("works_code", F.year("withdrawal_date").alias("year"), "usage_code")
        .agg(*(F.expr(expr).alias(name) for name, expr in aggregates.items()))
        .join(works_territories, "works_code")
        .groupBy(
            "feature_id",
            "year",
            "usage_code",
            "layer",
            "territory_code",
            "territory_label",
        )
        .agg(
            F.count("*").alias("works"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
