"""Fetch a paginated web API on the executors, producing the response table that :mod:`aquifold.sources.api` reads."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.sources.api import (
    REQUEST_KEY,
    SUCCESS_STATUSES,
    compute_expected_pages,
    explode_page_numbers,
    parse_pages,
)
from aquifold.workspace import materialize

Transport = Callable[[str], tuple[int, str | None]]

ADDRESS_SETTING = "spark.aquifold.api.address"
NO_RESPONSE_STATUS = 0
# Spark decodes thousands of rows per batch, and one body can be megabytes. Batches never span row groups, so response
# tables use small row groups to limit memory. Writing many files also parallelizes parsing without a shuffle.
RESPONSE_WRITE_OPTIONS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "maxRecordsPerFile": 256,
}
# Bad Request and Not Found are permanent errors, so retrying cannot help.
_NON_RETRYABLE_STATUSES = (400, 404)
_MAX_BACKOFF_SECONDS = 300
_TIMEOUT_SECONDS = 120
_RESPONSE_SCHEMA = "status int, fetched_at bigint, body string"


def http_get(url: str) -> tuple[int, str | None]:
    """Send a GET request to ``url`` and return the status and body. The status is 0 if the connection fails."""
    try:
        with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status or SUCCESS_STATUSES[0], response.read().decode(
                errors="replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class PagedApi:
    """Client for a web API paginated by ``page`` and ``size`` parameters, with concurrency and retry limits.

    A page is retried until it returns a valid response or a non-retryable status, up to ``attempts`` attempts in total
    (unlimited if ``None``). Retries use exponential backoff. If ``base_url`` is empty, endpoints must be full URLs.
    """

    base_url: str
    page_size: int = 5000
    connections: int = 8
    attempts: int | None = 3
    first_pause_seconds: float = 1.0
    transport: Transport = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch all pages of each request and return every attempt, including failures.

        ``requests`` has one row per batch of keys: ``request_id``, ``endpoint`` and, optionally, a ``parameters``
        map and a ``page_size`` override. First pages determine the page count, and the remaining pages are distributed
        across ``connections`` tasks. Responses are materialized as they arrive, so no later step calls the API again.
        """
        first_pages = self.fetch_pages(requests.withColumn("page", F.lit(1)))
        return first_pages.unionByName(
            self.fetch_listed(list_remaining_pages(parse_pages(first_pages)), requests)
        )

    def fetch_listed(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        """Fetch only the given pages of ``requests``, such as those returned by ``missing_pages``."""
        return self.fetch_pages(
            pages.select(*REQUEST_KEY, "page").join(requests, list(REQUEST_KEY))
        )

    def fetch_pages(self, pages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Fetch the single ``page`` specified by each row. Rows must also include the request columns.

        The ``carried`` columns are passed through to each attempt, which avoids joining responses back to ``pages``.
        """
        page_requests = pages.selectExpr(
            "bigint(request_id) AS request_id",
            "endpoint",
            "page",
            f"int({'page_size' if 'page_size' in pages.columns else self.page_size}) AS page_size",
            (
                "parameters"
                if "parameters" in pages.columns
                else "cast(NULL AS map<string, string>) AS parameters"
            ),
            *carried,
        )
        fetch_url = partial(
            _fetch_with_retries, self.transport, self.attempts, self.first_pause_seconds
        )
        call_api = partial(
            _fetch_partition,
            self.base_url and f"{self.base_url.rstrip('/')}/",
            fetch_url,
        )
        schema = StructType(
            [
                *page_requests.drop("parameters").schema,
                *StructType.fromDDL(_RESPONSE_SCHEMA),
            ]
        ).toNullable()
        responses = page_requests.repartition(
            self.connections, *REQUEST_KEY, "page"
        ).mapInArrow(call_api, schema)
        return materialize(
            responses.withColumn("fetched_at", F.timestamp_micros("fetched_at")),
            RESPONSE_WRITE_OPTIONS,
        )


def resolve_paged_api(
    spark: SparkSession, service: PagedApi | str | None, page_size: int | None = None
) -> PagedApi:
    """Resolve a client or base URL (by default from the session config) to a client, optionally overriding its page size."""
    if not (service := service or spark.conf.get(ADDRESS_SETTING, None)):
        raise ValueError(
            f"give the API's address as the option service, or in the setting {ADDRESS_SETTING}"
        )
    api = PagedApi(service) if isinstance(service, str) else service
    return replace(api, page_size=page_size or api.page_size)


def list_remaining_pages(parsed: DataFrame) -> DataFrame:
    """List the expected pages from page 2 onward, based on the valid first pages in ``parsed``."""
    return explode_page_numbers(
        compute_expected_pages(parsed.where("page = 1")), first=2
    )


def _fetch_partition(
    prefix: str, attempts: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch pages on an executor, yielding one row per attempt with strictly increasing microsecond timestamps."""
    fetched_at = 0
    for batch in batches:
        for row_index, page in enumerate(batch.to_pylist()):
            query = {
                **dict(page["parameters"] or ()),
                "size": page["page_size"],
                "page": page["page"],
            }
            url = f"{prefix}{page['endpoint']}?{urllib.parse.urlencode(query)}"
            request_row = batch.drop_columns("parameters").slice(row_index, 1)
            for status, body in attempts(url):
                response_row = request_row.append_column(
                    "status", pa.array([status], pa.int32())
                )
                fetched_at = max(time.time_ns() // 1000, fetched_at + 1)
                response_row = response_row.append_column(
                    "fetched_at", pa.array([fetched_at])
                )
                yield response_row.append_column("body", pa.array([body], pa.string()))


def _fetch_with_retries(
    transport: Transport, most: int | None, pause: float, url: str
) -> Iterator[tuple[int, str | None]]:
    """Yield each response from ``url`` until one is valid or non-retryable, for up to ``most`` attempts."""
    for attempt in islice(count(), most):
        if attempt:
            time.sleep(pause)
            pause = min(2 * pause, _MAX_BACKOFF_SECONDS)
        status, body = transport(url)
        yield status, body
        if status in _NON_RETRYABLE_STATUSES or (
            status in SUCCESS_STATUSES and _is_valid_body(body)
        ):
            return


def _is_valid_body(body: str | None) -> bool:
    """Check that ``body`` is a JSON object with a ``data`` array. Records are discarded once parsed to save memory."""
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        return (
            json.loads(
                body,
                parse_constant=int,
                object_hook=lambda fields: type(fields.get("data")),
            )
            is list
        )
    except (ValueError, TypeError, RecursionError):
        return False
