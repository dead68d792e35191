"""Load the warehouse's index and pressure tables in one transaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.columns import with_provenance
from aquifold.operators.sets import union_all
from aquifold.plans.invertebrates.records import index_results, label_pressure_results
from aquifold.sinks.catalog import CatalogSchema
from aquifold.sinks.loads import Target, append_newer
from aquifold.workspace import materialize_with_metric, materialize

ApprovalCallback = Callable[[Mapping[str, DataFrame]], bool]

_RESULT_COLUMNS = (
    "delivery_year",
    "site_code",
    "site_label",
    "sample_date",
    "series",
    "result",
)
COLUMNS = {
    "indices": _RESULT_COLUMNS,
    "pressures": (*_RESULT_COLUMNS, "operation_code", "pressure_code", "pressure_type"),
}


def load_yearly(results: DataFrame, table: Target, years: Iterable[int]) -> None:
    """Load each delivery year in order, appending only dates after the high-water mark and within that year."""
    for year in sorted(years):
        year_results = results.where(f"delivery_year = {year}")
        append_newer(
            year_results,
            table,
            "sample_date",
            floor=date(year, 1, 1),
            ceiling=date(year, 12, 31),
        )


def load_atomically(
    records: DataFrame,
    codes: DataFrame,
    schema: CatalogSchema,
    source: str,
    approve: ApprovalCallback | None = None,
) -> None:
    """Load the records of both families year by year and commit both tables atomically.

    ``approve`` receives both tables as they would be after the commit; if it returns false, both are rolled back.
    """
    records, years = materialize_with_metric(
        materialize, records, "collect_set(delivery_year)"
    )
    results_by_table = {
        "indices": index_results(records),
        "pressures": label_pressure_results(records, codes),
    }
    tables = {
        name: schema.table(name, partition_by="delivery_year") for name in COLUMNS
    }
    with schema.transaction():
        for name, table in tables.items():
            results = with_provenance(
                results_by_table[name].select(*COLUMNS[name]), source
            )
            load_yearly(results, table, years)
            if not table.exists():
                table.replace(results.limit(0))
        if approve and not approve(
            {name: table.read() for name, table in tables.items()}
        ):
            schema.rollback()


def summarize_by_site(schema: CatalogSchema) -> DataFrame:
    """Return the row count, latest sample date and sum of results per published table and site."""
    empty_df = schema.spark.createDataFrame(
        [], "table_name string, site_code string, sample_date date, result double"
    )
    tables = {name: table for name in COLUMNS if (table := schema.table(name)).exists()}
    combined_df = union_all(
        empty_df,
        *(
            table.read().withColumn("table_name", F.lit(name))
            for name, table in tables.items()
        ),
    )
    return combined_df.groupBy("table_name", "site_code").agg(
        F.count("*").alias("row_count"),
        F.max("sample_date").alias("last_date"),
        F.sum("result").alias("result_sum"),
    )
