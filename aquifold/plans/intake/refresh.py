"""Re-fetch all API records for a set of keys and load them only if every page was fetched."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aquifold.operators.sets import union_all
from aquifold.sinks.store import StoredTable
from aquifold.sources.api import (
    REQUEST_KEY,
    Endpoint,
    explode_page_numbers,
    parse_pages,
)
from aquifold.sources.fetch import PagedApi
from aquifold.sources.sharding import FITS, TOO_LARGE, ShardingConfig, plan_requests
from aquifold.workspace import broadcast_if_small, materialize_with_metric, materialize

log = logging.getLogger(__name__)

PAGES_PER_BATCH = 20_000
# Each saved page is one row. Cap the row group size: a task decodes a whole group at once, however well it compresses.
RECORDS_PER_ROW_GROUP = 100_000
# Maximum age of the saved pages that can be reused when resuming an interrupted run.
RESUME_WINDOW = timedelta(days=1)

_PAGE_KEY = [*REQUEST_KEY, "page"]


class IncompleteFetchError(Exception):
    """Raised when pages are missing or incomplete. The target table is left unchanged."""


@contextmanager
def fetch_pages_for_refresh(
    api: PagedApi,
    endpoint: Endpoint,
    batches: DataFrame,
    sharding: ShardingConfig,
    table: StoredTable,
    whole: bool = False,
) -> Iterator[DataFrame]:
    """Fetch each record of ``batches`` once and yield the parsed pages inside a transaction for loading ``table``.

    Pages are saved incrementally and retained until that transaction commits. An interrupted run therefore resumes
    where it stopped, while a run after a successful one re-fetches everything. A request whose record count has
    changed in the meantime is restarted.

    Two report tables are also published. ``<table>_requests`` lists every request with its verdict, including those
    skipped because they cannot be split to fit the row limit. ``<table>_failed_pages`` lists missing or incomplete
    pages; if there are any, :class:`IncompleteFetchError` is raised. Callers that treat absent records as deletions
    should set ``whole``, which makes oversized requests count as failures too.
    """
    parquet_options = {
        "parquet.block.row.count.limit": max(RECORDS_PER_ROW_GROUP // api.page_size, 1)
    }
    store = table.store
    skipped_observation = Observation()
    saved_pages = store.table(f"{table.name}_saved_pages", options=parquet_options)
    requests = plan_requests(api, endpoint.path, batches, sharding)
    requests = requests.withColumn(
        "request_id", F.xxhash64("request_id", "announced", F.lit(api.page_size))
    )
    fetchable_requests = requests.where(F.col("verdict") == FITS).select(
        *REQUEST_KEY, "parameters", "announced"
    )
    expected_pages = explode_page_numbers(
        fetchable_requests.withColumn(
            "expected_pages", F.ceil(F.col("announced") / api.page_size)
        )
    )
    is_recent = F.col("fetched_at") >= datetime.now(timezone.utc) - RESUME_WINDOW

    def find_missing_pages() -> DataFrame:
        return (
            expected_pages.join(
                saved_pages.read().where(is_recent), _PAGE_KEY, "left_anti"
            )
            if saved_pages.exists()
            else expected_pages
        )

    pending_pages, pending_count = materialize_with_metric(
        materialize, find_missing_pages()
    )
    num_batches = max(math.ceil(pending_count / PAGES_PER_BATCH), 1)
    fetched_count = 0
    for batch_index in range(num_batches):
        fetched_count += saved_pages.append(
            _filter_complete_pages(
                api,
                endpoint,
                pending_pages.where(
                    F.pmod(F.xxhash64(*_PAGE_KEY), num_batches) == batch_index
                ),
            )
        )

    accepted_verdicts = [FITS] if whole else [FITS, TOO_LARGE]
    failed_requests = requests.where(
        ~F.col("verdict").isin(accepted_verdicts)
    ).withColumn("page", F.lit(1))
    failed_pages = (
        union_all(failed_requests, find_missing_pages())
        if fetched_count < pending_count
        else failed_requests
    )
    observed_requests = requests.observe(
        skipped_observation,
        F.expr(f"sum(IF(verdict = '{TOO_LARGE}', announced, 0)) AS records"),
    )
    failed_count, _ = store.publish(
        lambda: store.table(f"{table.name}_failed_pages").replace(
            failed_pages.select(*_PAGE_KEY, "parameters")
        ),
        lambda: store.table(f"{table.name}_requests").replace(observed_requests),
    )
    if failed_count:
        raise IncompleteFetchError(
            f"{failed_count} pages are missing; see {table.name}_failed_pages in {store.root}"
        )
    if skipped_count := skipped_observation.get["records"]:
        log.warning(
            "%d records fit in no request and are left out; see %s_requests",
            skipped_count,
            table.name,
        )
    current_request_keys = broadcast_if_small(fetchable_requests.select(*REQUEST_KEY))
    with store.transaction():
        yield saved_pages.read().where(is_recent).join(
            current_request_keys, list(REQUEST_KEY), "left_semi"
        )
        store.withdraw(saved_pages.name)


def _filter_complete_pages(
    api: PagedApi, endpoint: Endpoint, pages: DataFrame
) -> DataFrame:
    """Fetch ``pages`` and keep the valid responses whose total count and page size match the request plan."""
    expected_size = f"least({api.page_size}, announced - (page - 1L) * {api.page_size})"
    responses = api.fetch_pages(
        pages.withColumnRenamed("announced", "planned"), carried=["planned"]
    )
    return (
        parse_pages(responses, endpoint)
        .where(f"announced = planned AND array_size(data) = {expected_size}")
        .drop("planned")
    )
