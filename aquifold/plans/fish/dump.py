"""Ingestion of the national fish database, which is delivered as a relational dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.joins import semi_join_null_safe, anti_join_null_safe
from aquifold.operators.sets import union_all
from aquifold.plans.intake import landing
from aquifold.sinks.loads import write_audit_publish
from aquifold.sinks.store import Store

# The tables that describe an operation, in foreign key join order.
OPERATION_TABLES = ("operations", "points", "stations", "protocols", "scores")
LOTS_TABLE = "lots"


def read_dump(spark: SparkSession, dump_dir: str) -> dict[str, DataFrame]:
    """Read the dump tables from a snapshot, falling back to ``<name>.parquet`` in ``dump_dir`` for each."""
    tables = map(Store(spark, dump_dir).table, (*OPERATION_TABLES, LOTS_TABLE))
    return {
        t.name: (
            t.read()
            if t.exists()
            else spark.read.parquet(f"{dump_dir}/{t.name}.parquet")
        )
        for t in tables
    }


def ingest_dump(dump: dict[str, DataFrame], store: Store) -> None:
    """Atomically replace ``fish_operations``, ``fish_lots`` and ``fish_orphan_lots`` (lots with no operation).

    The dump is rejected if a duplicate join key would produce more than one row per operation.
    """
    operations_table = store.table("fish_operations")
    raw_operations = dump["operations"]
    denormalized = landing.fish_operations(*map(dump.get, OPERATION_TABLES))
    lots = landing.conform_to_schema(dump[LOTS_TABLE], "fish_lots")
    write_audit_publish(
        store,
        [
            lambda: operations_table.replace(denormalized),
            lambda: store.table("fish_lots").replace(
                semi_join_null_safe(lots, raw_operations, ["ope_id"])
            ),
            lambda: store.table("fish_orphan_lots").replace(
                anti_join_null_safe(lots, raw_operations, ["ope_id"])
            ),
        ],
        {
            "one row per operation": lambda: operations_table.read()
            .groupBy("ope_id")
            .count()
            .where("count > 1")
            .isEmpty()
        },
    )


def summarize_operation_outcomes(store: Store) -> DataFrame:
    """Return each ingested operation's lot count, atlas row count and outcome (published, or why it was excluded).

    Operation ids referenced only by orphan lots are included.
    """
    count_column_by_table = {
        "fish_lots": "lots",
        "fish_orphan_lots": "lots",
        "regional_operations": "in_scope",
        "fish_atlas": "atlas_rows",
    }
    flags = union_all(
        *(
            store.table(name).read().selectExpr("ope_id", f"1 AS {column}")
            for name, column in count_column_by_table.items()
        )
    )
    counts = flags.groupBy("ope_id").agg(
        *(F.count(column).alias(column) for column in flags.columns[1:])
    )
    outcome = """CASE
        WHEN is_landed IS NULL THEN 'orphan'
        WHEN in_scope = 0 THEN 'out_of_scope'
        WHEN sta_code_sandre IS NULL THEN 'uncoded'
        WHEN atlas_rows = 0 THEN 'no_catch'
        ELSE 'published'
    END AS outcome"""
    operations = (
        store.table("fish_operations").read().withColumn("is_landed", F.lit(True))
    )
    detail_columns = (
        "pop_id",
        "sta_code_sandre AS station_code",
        "pro_libelle AS protocol",
        "ipr AS score",
    )
    joined = operations.join(counts, "ope_id", "full").fillna(0, flags.columns[1:])
    return joined.selectExpr("ope_id", *detail_columns, "lots", "atlas_rows", outcome)
