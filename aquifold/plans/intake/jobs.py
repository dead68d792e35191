"""Entry points that land API responses and delivered files as raw tables, and audit them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.filesystem import FileSystem
from aquifold.operators.aggregates import first_per_key
from aquifold.operators.sets import union_all
from aquifold.plans.bathing.workbooks import BATHING_FAMILY
from aquifold.plans.groundwater.bulletins import CUMULATIVE, MONTHLY
from aquifold.plans.intake.pages import land_pages
from aquifold.sinks.loads import filter_new_rows, record_run
from aquifold.sinks.store import Store
from aquifold.sources.api import audit_requests, missing_pages, parse_pages
from aquifold.sources.deliveries import (
    DELIVERY_KEY,
    IS_LOCK_FILE,
    scan_deliveries,
    filter_usable_files,
)
from aquifold.sources.fetch import PagedApi, Transport, http_get
from aquifold.sources.files import list_files, read_files
from aquifold.sources.shapes import NOT_A_COLLECTION, read_geojson
from aquifold.sources.splitting import RANGE_BYTES, split_geojson
from aquifold.sources.tables import RawTables
from aquifold.sources.workbooks import SheetSelector, read_cells, unreadable_workbooks
from aquifold.workspace import materialize_with_metric, materialize

WORKBOOK_FAMILIES = (BATHING_FAMILY, CUMULATIVE, MONTHLY)


def land_api_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    address: str = "",
    connections: int = PagedApi.connections,
    attempts: int | None = PagedApi.attempts,
    first_pause_seconds: float = PagedApi.first_pause_seconds,
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch all pages for the requests in the Parquet table ``source`` from the API at ``address``.

    Each request has a ``request_id`` and an ``endpoint``, with optional ``parameters`` and ``page_size``. Pages landed
    successfully by an earlier run are skipped, and failed pages are recorded in ``api_failed_pages``. With
    ``attempts=None``, a page is retried until it succeeds or fails with a non-retryable error.
    """
    api = PagedApi(
        address,
        PagedApi.page_size,
        connections,
        attempts,
        first_pause_seconds,
        transport,
    )
    return land_pages(api, spark.read.parquet(source), Store(spark, target))


def land_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the new files under ``source/<family>/<sender>/`` to the raw table ``delivery_files``.

    Only new files are read, and each is tagged with the ``run`` that landed it. Empty, undated and lock files are
    stored too, and flagged in ``delivery_remarks``. Files outside a sender folder are flagged there but not stored.
    """
    store = Store(spark, target)
    listing = scan_deliveries(spark, source)
    table = store.table("delivery_files")
    new_files = read_files(
        filter_new_rows(listing.where("family IS NOT NULL"), table, ["file_path"]),
        source,
    )
    remarks = f"""array_compact(array(
        IF(family IS NULL, 'misplaced', NULL), IF(size_bytes = 0, 'empty', NULL),
        IF(period_start IS NULL, 'undated', NULL), IF({IS_LOCK_FILE}, 'lock file', NULL)))"""
    files_with_run = new_files.drop("size_bytes").withColumn(
        "run", F.lit(len(table.runs()) + 1)
    )
    store.publish(
        lambda: record_run(table, table.append(files_with_run)),
        lambda: store.table("delivery_remarks").replace(
            listing.selectExpr("file_path", f"explode({remarks}) remark")
        ),
    )
    return table.read()


def land_territory_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    code: str = "code",
    label: str = "libelle",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Overwrite the raw table ``territory_shapes`` with the polygons from the GeoJSON files under ``source``.

    ``code`` and ``label`` are GeoJSON property names. Rejected files and features go to ``unreadable_features``.
    Files larger than ``range_bytes`` are read in parallel in splits of about that size, with the same result.
    """
    store = Store(spark, target)
    listing = list_files(spark, source)
    is_large = F.col("size_bytes") > range_bytes
    collections = read_files(listing.where(~is_large), source)
    root = FileSystem(spark, source).qualified(source)
    if not (
        large := listing.where(is_large).withColumn(
            "path", F.concat(F.lit(f"{root}/"), "file_path")
        )
    ).isEmpty():
        collections = union_all(collections, split_geojson(large, range_bytes))
    is_rejected = f"problem <=> '{NOT_A_COLLECTION}'"
    features, any_rejected = materialize_with_metric(
        materialize, read_geojson(collections, code, label), f"any({is_rejected})"
    )
    if any_rejected:
        # Reject the whole file if any of its splits is rejected.
        rejected = first_per_key(features.where(is_rejected), ["file_path"], [])
        features = (
            features.join(rejected, "file_path", "left_anti")
            .unionByName(rejected)
            .select(*features.columns)
        )
    is_readable = F.col("problem").isNull()
    table = store.table("territory_shapes")
    store.publish(
        lambda: table.replace(features.where(is_readable).drop("file_path", "problem")),
        lambda: store.table("unreadable_features").replace(
            features.where(~is_readable).drop("geometrie")
        ),
    )
    return table.read()


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Return the file count, lock file count, total size and validation status of each delivery.

    A bathing delivery is a single yearly workbook, so a second file makes it ambiguous.
    """
    file_stats = files.selectExpr(
        *DELIVERY_KEY, f"{IS_LOCK_FILE} AS is_lock", "length(content) AS bytes"
    )
    errors = unreadable_workbooks(
        filter_usable_files(files, *WORKBOOK_FAMILIES).select(
            *DELIVERY_KEY, "file_path", "content"
        )
    )
    status_sql = f"""CASE
        WHEN files = 0 THEN 'missing'
        WHEN files > 1 AND family = '{BATHING_FAMILY}' THEN 'ambiguous'
        WHEN errors > 0 THEN 'unreadable'
        ELSE 'accepted'
    END AS status"""
    return (
        union_all(file_stats, errors)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("count_if(NOT is_lock) AS files"),
            F.expr("count_if(is_lock) AS lock_files"),
            F.expr("sum(IF(NOT is_lock, bytes, 0)) AS total_bytes"),
            F.expr("count(error) AS errors"),
        )
        .selectExpr("* EXCEPT (errors)", status_sql)
    )


def delivery_discovery(spark: SparkSession, source: str) -> DataFrame:
    """List the deliveries of every sender and period as accepted, missing, ambiguous or unreadable."""
    return validate_deliveries(RawTables(spark, source)["delivery_files"])


def workbook_cells_read(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    sheets: Sequence[SheetSelector] | None = None,
    rows: range | None = None,
    columns: range | None = None,
) -> DataFrame:
    """Parse all delivered workbooks into one table of typed cells.

    Workbooks that fail to open are recorded in ``unreadable_workbooks``.
    """
    workbooks = filter_usable_files(
        RawTables(spark, source)["delivery_files"], *WORKBOOK_FAMILIES
    )
    cells = materialize(
        read_cells(workbooks.select("file_path", "content"), sheets, rows, columns)
    )
    unreadable = cells.where("error IS NOT NULL").select("file_path", "error")
    Store(spark, target).table("unreadable_workbooks").replace(unreadable)
    return cells.where("error IS NULL").drop("error")


def api_page_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check whether all expected pages and records were received for each API request."""
    return audit_requests(parse_pages(RawTables(spark, source)["api_pages"]))


def api_missing_pages(spark: SparkSession, source: str) -> DataFrame:
    """List the pages that need to be refetched, across all endpoints."""
    return missing_pages(
        materialize(parse_pages(RawTables(spark, source)["api_pages"]))
    )
