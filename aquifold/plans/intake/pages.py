"""Resumable ingestion of paginated API responses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.sinks.loads import filter_new_rows
from aquifold.sinks.store import Store
from aquifold.sources.api import REQUEST_KEY, parse_pages
from aquifold.sources.fetch import (
    RESPONSE_WRITE_OPTIONS,
    PagedApi,
    list_remaining_pages,
)
from aquifold.workspace import materialize_with_metric, materialize

PAGES_PER_BATCH = 20_000

_PAGE_KEY = (*REQUEST_KEY, "page")


def land_pages(
    api: PagedApi,
    requests: DataFrame,
    store: Store,
    pages_per_wave: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Fetch the pages of ``requests`` that have no valid response in ``store``, and return the ``api_pages`` table.

    Pages are fetched in batches of about ``pages_per_wave``. Each batch's attempts are committed atomically with its
    rows in ``api_good_pages``, so a restart need not reparse stored response bodies. Pages that still have no valid
    response are recorded in ``api_failed_pages``.
    """
    landed = store.table("api_pages", options=RESPONSE_WRITE_OPTIONS)
    valid_pages = store.table("api_good_pages")

    def fetch_missing(pages: DataFrame) -> None:
        pending, count = materialize_with_metric(
            materialize,
            filter_new_rows(pages.select(*_PAGE_KEY), valid_pages, _PAGE_KEY),
        )
        num_batches = max(math.ceil(count / pages_per_wave), 1)
        for batch in range(num_batches):
            responses = api.fetch_listed(
                pending.where(F.pmod(F.xxhash64(*_PAGE_KEY), num_batches) == batch),
                requests,
            )
            with store.transaction():
                landed.append(responses)
                valid_pages.append(
                    parse_pages(responses)
                    .where("data IS NOT NULL")
                    .select(*_PAGE_KEY, "page_size", "announced")
                )

    fetch_missing(requests.withColumn("page", F.lit(1)))
    fetch_missing(
        list_remaining_pages(
            valid_pages.read().join(requests, list(REQUEST_KEY), "left_semi")
        )
    )
    attempts = landed.read().groupBy(*_PAGE_KEY).agg(F.count("*").alias("attempts"))
    store.table("api_failed_pages").replace(
        filter_new_rows(attempts, valid_pages, _PAGE_KEY)
    )
    return landed.read()


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's attempt count and latest status, with the record count and body hash of its valid response."""
    parsed = parse_pages(pages.withColumn("digest", F.sha2("body", 256)))
    return parsed.groupBy(*_PAGE_KEY).agg(
        F.expr("int(count(*)) AS tries"),
        F.expr("max_by(status, fetched_at) AS status"),
        F.expr("bigint(max(array_size(data))) AS records"),
        F.expr("max(nvl2(data, digest, NULL)) AS body_sha256"),
    )
