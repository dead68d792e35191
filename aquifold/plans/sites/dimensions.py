"""Build the site register and code list dimensions from a warehouse's flat tables.

Jobs join facts to these two tables without checking for duplicate keys, and store their ids in the facts. Keys are
therefore validated only here: they must be non-null and unique, and the mapping from id to code must never change.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aquifold.operators.columns import with_provenance
from aquifold.operators.joins import anti_join_null_safe
from aquifold.operators.sets import union_all
from aquifold.sinks.loads import AuditFailedError, Target
from aquifold.sinks.store import Store
from aquifold.sources.delimited import read_delimited
from aquifold.sources.tables import SCHEMAS

SOURCE = "warehouse dimensions"
# The detail rows of a site or code are nested in a single array. A load that exceeds this limit fails, never truncates.
MAX_DETAILS = 10_000


@dataclass(frozen=True)
class Dimension:
    """A raw ``table`` built from the flat table ``entries``; ``details`` maps nested columns to flat detail tables."""

    table: str
    entries: str
    id: str
    code: tuple[str, ...]
    details: Mapping[str, str]
    partition_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(SCHEMAS[self.table])

    def is_list(self, column: str) -> bool:
        return isinstance(self.schema[column].dataType, ArrayType)

    def flat_schemas(self) -> dict[str, StructType]:
        """Return each flat table's schema: non-nested columns for entries, the id and nested fields for details."""
        schema = self.schema
        schemas = {
            self.entries: StructType(
                [column for column in schema if column.name not in self.details]
            )
        }
        for column, name in self.details.items():
            dtype = schema[column].dataType
            schemas[name] = StructType(
                [
                    schema[self.id],
                    *(dtype.elementType if self.is_list(column) else dtype),
                ]
            )
        return schemas


DIMENSIONS = (
    Dimension(
        "monitoring_sites",
        "sites",
        "site_id",
        ("code",),
        {"territoires": "site_links"},
        "typesite",
    ),
    Dimension(
        "code_lists",
        "codes",
        "ref_id",
        ("liste", "code"),
        {
            "classes": "quality_classes",
            "espece": "species",
            "abondances": "expected_abundances",
        },
    ),
)


def read_flat_tables(
    spark: SparkSession, tables: str | Mapping[str, Target]
) -> dict[str, DataFrame]:
    """Read each flat table, cast it to its declared schema and deduplicate it.

    ``tables`` is either a mapping from table names to catalog or database tables, or a directory. In a directory, each
    name resolves to a published table, a semicolon-delimited ``<name>.csv`` or ``<name>.parquet``, in that order.
    """
    store = None if isinstance(tables, Mapping) else Store(spark, tables)

    def read_table(name: str, schema: StructType) -> DataFrame:
        if not store or store.table(name).exists():
            return (store.table(name) if store else tables[name]).read()
        if f"{name}.csv" in store.files.names(store.root):
            return read_delimited(spark, f"{store.root}/{name}.csv", schema.toDDL())
        return spark.read.parquet(f"{store.root}/{name}.parquet")

    schemas = {
        name: schema
        for dimension in DIMENSIONS
        for name, schema in dimension.flat_schemas().items()
    }
    return {
        name: read_table(name, schema)
        .select(*(F.col(field.name).cast(field.dataType) for field in schema))
        .distinct()
        for name, schema in schemas.items()
    }


def replace_dimensions(
    flat_tables: Mapping[str, DataFrame], store: Store, max_details: int = MAX_DETAILS
) -> DataFrame:
    """Publish both raw tables together with ``dimension_orphans`` and ``dimension_changes``, and return the latter."""
    tables = {
        dimension.table: store.table(dimension.table, dimension.partition_by)
        for dimension in DIMENSIONS
    }
    violations, orphans, snapshots, writes = [], [], [], []
    for dimension in DIMENSIONS:
        table = tables[dimension.table]
        new_df = _nest_details(dimension, flat_tables)
        previous_df = (
            table.read().select(*new_df.columns) if table.exists() else new_df.limit(0)
        )
        violations.append(
            _find_violations(dimension, flat_tables, previous_df, max_details)
        )
        orphans += [
            _find_orphans(dimension, flat_tables, name)
            for name in dimension.details.values()
        ]
        snapshots.append((dimension, previous_df))
        writes.append(partial(table.replace, with_provenance(new_df, SOURCE)))

    # One row per violation type. Validate before writing, so that an oversized array is never built.
    summary = (
        union_all(*violations)
        .groupBy("fault")
        .agg(F.count("*"), F.min("example"))
        .orderBy("fault")
        .collect()
    )
    if summary:
        reasons = (
            f"{violation} ({count}, such as {example})"
            for violation, count, example in summary
        )
        raise AuditFailedError(f"nothing was published; found: {', '.join(reasons)}")
    with store.transaction():
        store.publish(
            *writes,
            lambda: store.table("dimension_orphans").replace(union_all(*orphans)),
        )
        changes = (
            _detect_changes(dim, previous_df, tables[dim.table].read())
            for dim, previous_df in snapshots
        )
        store.table("dimension_changes").replace(union_all(*changes))
    return store.table("dimension_changes").read()


def _nest_details(
    dimension: Dimension, flat_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join details to their entries as structs or sorted arrays. A nested column is null if no detail rows match."""
    entries = flat_tables[dimension.entries]
    for column, name in dimension.details.items():
        details = flat_tables[name].selectExpr(
            dimension.id, f"struct(* EXCEPT ({dimension.id})) AS {column}"
        )
        if dimension.is_list(column):
            details = details.groupBy(dimension.id).agg(
                F.sort_array(F.collect_list(column)).alias(column)
            )
        entries = entries.join(details, dimension.id, "left")
    return entries.select(*dimension.schema.names)


def _find_violations(
    dimension: Dimension,
    flat_tables: Mapping[str, DataFrame],
    previous_df: DataFrame,
    max_details: int,
) -> DataFrame:
    """Return one row per constraint violation, with its type in ``fault`` and the offending key in ``example``."""

    def build_check(
        df: DataFrame, keys: tuple[str, ...], max_count: int, message: str
    ) -> DataFrame:
        example = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
        return df.select(
            F.lit(message).alias("fault"),
            example.alias("example"),
            F.lit(max_count).alias("most"),
        )

    name = dimension.entries
    entries = flat_tables[dimension.entries]
    keys = (dimension.id, *dimension.code)
    has_null_key = " OR ".join(
        f"{column} IS NULL" for column in (*keys, dimension.partition_by) if column
    )
    # Include previous (id, code) pairs missing from this load, so that another entry cannot reuse the id or the code.
    id_code_pairs = union_all(
        entries.select(*keys),
        anti_join_null_safe(previous_df.select(*keys), entries, keys),
    )
    occurrences = union_all(
        build_check(entries.where(has_null_key), keys, 0, f"{name} with an empty key"),
        build_check(id_code_pairs, keys[:1], 1, f"ids of several {name}"),
        build_check(id_code_pairs, keys[1:], 1, f"codes of several {name}"),
        *(
            build_check(
                flat_tables[table],
                keys[:1],
                max_details if dimension.is_list(column) else 1,
                f"ids with too many {table}",
            )
            for column, table in dimension.details.items()
        ),
    )
    return (
        occurrences.groupBy("fault", "example", "most")
        .count()
        .where("count > most")
        .select("fault", "example")
    )


def _find_orphans(
    dimension: Dimension, flat_tables: Mapping[str, DataFrame], name: str
) -> DataFrame:
    orphans = anti_join_null_safe(
        flat_tables[name], flat_tables[dimension.entries], [dimension.id]
    )
    return orphans.selectExpr(
        f"'{name}' AS table_name", f"{dimension.id} AS id", "to_json(struct(*)) AS row"
    )


def _detect_changes(
    dimension: Dimension, previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Classify each entry of either snapshot as added, changed, removed or unchanged, and count its ``details``."""
    size_exprs = {
        column: f"size({column})" if dimension.is_list(column) else "1"
        for column in dimension.details
    }
    detail_count = " + ".join(
        f"nvl2({column}, {size}, 0)" for column, size in size_exprs.items()
    )
    summary_fields = f"concat_ws('/', {', '.join(dimension.code)}) AS code, libelle AS label, {detail_count} AS details"
    entry_struct = f"struct({summary_fields}, struct({', '.join(dimension.schema.names)}) AS whole)"
    before, after = (
        df.selectExpr(f"{dimension.id} AS id", f"{entry_struct} AS {version}")
        for version, df in (("before", previous_df), ("after", current_df))
    )
    change_type = """CASE
        WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' WHEN before = after THEN 'unchanged'
        ELSE 'changed'
    END AS change"""
    joined = before.join(after, "id", "full").selectExpr(
        "id", "coalesce(after, before) AS e", change_type
    )
    return joined.selectExpr(
        f"'{dimension.entries}' AS table_name",
        "id",
        "e.code",
        "e.label",
        "e.details",
        "change",
    )
