"""Shard API requests until each is within the API's per-request row limit.

The API reports the total number of matching records, but pagination stops at a row limit. A *shard* is a list of keys
and a date range. Each iteration requests one record per pending shard to get its count, then splits the shards over the
limit: by key while there are several, then by date, then by ranges of a code field. Shards far over the limit are split
into more parts, so a heavily skewed key (e.g. a station with a third of all records) needs few iterations. Shards are
DataFrame rows and are never collected to a single process.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.ranking import with_row_number
from aquifold.operators.sets import union_all
from aquifold.sources.api import REQUEST_KEY, Endpoint, parse_pages
from aquifold.sources.fetch import PagedApi
from aquifold.workspace import materialize_with_metric, materialize

# In order: within the row limit; over the limit and not splittable; no count returned; same count as its
# parent and siblings, because the API ignores the filter parameter that distinguishes them.
SHARD_STATUSES = FITS, TOO_LARGE, UNANSWERED, UNFILTERED = (
    "fits",
    "too large",
    "unanswered",
    "unfiltered",
)
CODE_PARAMETERS = ("from_code", "before_code")

_FEWEST_PARTS, _MOST_PARTS = 4, 256
# An unbounded date range is first split on January 1 of these years. The first and last ranges stay open-ended.
_YEAR_BOUNDARIES = (1900, 1980, 2000, 2010, 2020, 2030, 2100)
_FIRST_DAY = f"nvl(first_day, DATE '{date.min}')"
_LAST_DAY = f"nvl(last_day, DATE '{date.max}')"
_DAYS = ("first_day", "last_day")
_CODES = ("from_code", "before_code")
_SHARD_COLUMNS = ("keys", *_DAYS, *_CODES)


@dataclass(frozen=True)
class ShardingConfig:
    """Query parameters used to shard requests to an endpoint, plus ``fixed`` parameters sent with every request.

    ``day_parameters`` name the start and end dates, both inclusive. Without a ``row_limit``, nothing is split.

    ``code_parameters`` name the inclusive lower bound and exclusive upper bound on the string field ``code_field``.
    They split shards that are still too large for a single key and day. In such requests, records with no code are
    returned only if the API sorts them before or after all other records.
    """

    key_parameter: str
    day_parameters: tuple[str, ...] = ()
    row_limit: int | None = None
    fixed: Mapping[str, str] = field(default_factory=dict)
    code_field: str | None = None
    code_parameters: tuple[str, ...] = CODE_PARAMETERS

    def parameters(self) -> Column:
        """Build a shard's query parameter map. Commas in a key are escaped so the API does not read it as two keys."""
        keys = F.expr(
            "array_join(transform(keys, key -> replace(replace(key, '%', '%25'), ',', '%2C')), ',')"
        )
        params = {
            self.key_parameter: keys,
            **{name: F.lit(value) for name, value in self.fixed.items()},
        }
        params |= zip(self.day_parameters, (F.col(day).cast("string") for day in _DAYS))
        params |= zip(self.code_parameters, map(F.col, _CODES))
        param_map = F.create_map(
            *(col for name, value in params.items() for col in (F.lit(name), value))
        )
        return F.map_filter(param_map, lambda _, value: value.isNotNull())


@dataclass(frozen=True)
class FetchScope:
    """The data one run fetches: a short list of ``keys`` and an optional date range ``[start, end)``."""

    keys: Sequence[str]
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if (
            isinstance(self.keys, str)
            or not self.keys
            or (self.start or date.min) >= (self.end or date.max)
        ):
            raise ValueError("a scope needs a list of keys, and a start before its end")

    def batch(self, spark: SparkSession) -> DataFrame:
        """Return the entire scope as a single batch to be sharded."""
        return self.dated(
            spark.range(1, numPartitions=1).select(
                F.lit(sorted({*map(str, self.keys)})).alias("keys")
            )
        )

    def dated(self, batches: DataFrame) -> DataFrame:
        """Add this scope's date range to the given key batches."""
        start, end = (F.lit(day).cast("date") for day in (self.start, self.end))
        return batches.withColumns({"first_day": start, "last_day": F.date_sub(end, 1)})

    def holds(self, key: Column, day: Column | None = None) -> Column:
        """Return a predicate for records in scope. A null date matches only if the range is unbounded at both ends."""
        in_scope = key.isin(*map(str, self.keys))
        in_scope = in_scope & (day >= self.start) if self.start else in_scope
        return in_scope & (day < self.end) if self.end else in_scope


def batch_keys(df: DataFrame, key_col: str, batch_size: int) -> DataFrame:
    """Group the sorted distinct non-null values of ``key_col`` into ``keys`` arrays of at most ``batch_size``."""
    numbered = with_row_number(
        df.select(F.col(key_col).cast("string").alias("key")).dropna().distinct(),
        "key",
        "number",
    )
    batches = numbered.groupBy(F.expr(f"(number - 1) div {batch_size:d}"))
    return batches.agg(F.sort_array(F.collect_list("key")).alias("keys")).select("keys")


def plan_requests(
    api: PagedApi, endpoint: str, batches: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Split ``batches`` into requests that cover each of their keys and days exactly once.

    Batches must have disjoint ``keys`` and may have a ``first_day`` and a ``last_day``; null means unbounded.
    The output has those columns plus ``from_code``, ``before_code``, ``request_id``, ``endpoint``, ``parameters``,
    the API-reported count (``announced``) and a ``verdict`` from ``SHARD_STATUSES``. Only requests with status
    ``FITS`` can be fetched in full.
    """
    if api.attempts == 0:
        raise ValueError("a request needs at least one attempt to learn its count")
    null_bounds = {
        name: F.lit(None).cast("date") for name in _DAYS if name not in batches.columns
    }
    null_bounds |= {name: F.lit(None).cast("string") for name in _CODES}
    shards = batches.withColumns(null_bounds).selectExpr(
        *_SHARD_COLUMNS, "bigint(NULL) AS parent", "bigint(NULL) AS of_parent"
    )
    can_split = "size(keys) > 1" + (
        f" OR {_FIRST_DAY} < {_LAST_DAY}" if sharding.day_parameters else ""
    )
    status_expr = f"""CASE
        WHEN announced IS NULL OR announced < 0 THEN '{UNANSWERED}'
        WHEN {"true" if sharding.row_limit is None else f"announced <= {sharding.row_limit:d}"} THEN '{FITS}'
        WHEN min(nvl(announced, 0)) OVER (PARTITION BY family) >= of_parent THEN '{UNFILTERED}'
        WHEN NOT ({can_split}) THEN '{TOO_LARGE}'
    END AS verdict"""
    # Partition by family first so this window shares a shuffle and sort with the status window.
    is_best = "row_number() OVER (PARTITION BY family, request_id ORDER BY announced DESC) = 1 AS is_best"
    resolved = []
    counts_expr = f"array(count_if(verdict IS NULL), count_if(verdict = '{TOO_LARGE}'))"
    while True:
        requests = shards.withColumns(
            {"endpoint": F.lit(endpoint), "parameters": sharding.parameters()}
        )
        requests = requests.withColumn(
            "request_id", F.xxhash64(F.map_entries("parameters"))
        )
        probes = requests.selectExpr(
            "*", "nvl(parent, request_id) AS family", "1 AS page", "1 AS page_size"
        )
        attempts = parse_pages(
            api.fetch_pages(probes, carried=[*_SHARD_COLUMNS, "family", "of_parent"])
        )
        shard_counts = (
            attempts.repartition("family").selectExpr("*", is_best).where("is_best")
        )
        shard_counts = shard_counts.withColumn("parameters", sharding.parameters())
        classified = shard_counts.selectExpr(
            *REQUEST_KEY, "parameters", *_SHARD_COLUMNS, "announced", status_expr
        )
        classified, (num_pending, num_too_large) = materialize_with_metric(
            materialize, classified, counts_expr
        )
        if num_too_large and sharding.code_field and sharding.code_parameters:
            classified = _with_code_split_points(api, endpoint, classified, sharding)
            classified, (num_pending, _) = materialize_with_metric(
                materialize, classified, counts_expr
            )
        else:
            classified = classified.withColumn(
                "code_cuts", F.lit(None).cast("array<string>")
            )
        resolved.append(classified.where("verdict IS NOT NULL").drop("code_cuts"))
        if not num_pending:
            return union_all(*resolved)
        shards = _split_shards(classified.where("verdict IS NULL"), sharding.row_limit)


def _with_code_split_points(
    api: PagedApi, endpoint: str, shards: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Add split points (``code_cuts``) to oversized shards, and reset those with any in their code range to pending.

    Split points are quantiles of the last full page available, which has the highest codes if the API sorts by code.
    The resulting ranges are contiguous, so an unrepresentative sample adds iterations but never loses records.
    """
    page_size = min(api.page_size, sharding.row_limit)
    is_too_large = f"verdict = '{TOO_LARGE}'"
    last_page = {
        "page": F.lit(sharding.row_limit // page_size),
        "page_size": F.lit(page_size),
    }
    responses = api.fetch_pages(shards.where(is_too_large).withColumns(last_page))
    pages = parse_pages(
        responses, Endpoint(endpoint, {sharding.code_field: "string"})
    ).where("data IS NOT NULL")
    samples = pages.selectExpr(
        "request_id", f"sort_array(array_compact(data.{sharding.code_field})) AS codes"
    )
    samples = samples.withColumn("top", F.array_max("codes"))
    num_parts = _parts(sharding.row_limit)
    quantiles = f"transform(sequence(1, {num_parts} - 1), part -> get(codes, int(part * size(codes) div {num_parts})))"
    # The maximum code gets its own range. A previously split range is also split at widening intervals above that code.
    above_max = "nvl2(from_code, transform(sequence(1, length(top)), at -> left(top, at) || '~'), array())"
    in_range = "cut > nvl(from_code, '') AND (cut < before_code) IS NOT FALSE"
    split_points = f"filter(concat({quantiles}, array(top, top || ' '), {above_max}), cut -> {in_range})"
    status_expr = f"""CASE
        WHEN {is_too_large} AND codes IS NULL THEN '{UNANSWERED}'
        WHEN array_size(code_cuts) > 0 THEN NULL
        ELSE verdict
    END"""
    with_splits = shards.join(samples, "request_id", "left").withColumn(
        "code_cuts", F.sort_array(F.array_distinct(F.expr(split_points)))
    )
    return with_splits.withColumn("verdict", F.expr(status_expr)).drop("codes", "top")


def _parts(row_limit: int) -> str:
    """Return SQL for the number of parts that fills each to half the row limit, assuming a uniform distribution."""
    return f"least(greatest(ceil(announced / {row_limit} * 2), {_FEWEST_PARTS}), {_MOST_PARTS})"


def _split_shards(shards: DataFrame, row_limit: int) -> DataFrame:
    """Split each shard at its ``code_cuts`` if it has any, otherwise evenly by key or by date."""
    sized = shards.selectExpr(
        "*",
        f"IF(size(keys) > 1, size(keys), datediff({_LAST_DAY}, {_FIRST_DAY}) + 1) AS units",
    )
    sized = sized.selectExpr("*", f"least({_parts(row_limit)}, units) AS parts")
    year_starts = ", ".join(f"DATE '{year}-01-01'" for year in _YEAR_BOUNDARIES)
    split_dates = f"""IF(first_day IS NULL AND last_day IS NULL, array({year_starts}),
        transform(sequence(1, parts - 1), part -> {_FIRST_DAY} + int(part * units div parts))) AS cuts"""
    by_keys = """transform(sequence(0, parts - 1), part ->
        struct(filter(keys, (key, at) -> at * parts div units = part) AS keys, first_day, last_day,
               from_code, before_code))"""
    by_days = """zip_with(array_prepend(cuts, first_day), array_append(cuts, last_day + 1), (first, next) ->
        struct(keys, first AS first_day, next - 1 AS last_day, from_code, before_code))"""
    by_codes = """zip_with(array_prepend(code_cuts, from_code), array_append(code_cuts, before_code), (first, next) ->
        struct(keys, first_day, last_day, first AS from_code, next AS before_code))"""
    child_shards = f"inline(IF(array_size(code_cuts) > 0, {by_codes}, IF(size(keys) > 1, {by_keys}, {by_days})))"
    return sized.selectExpr("*", split_dates).selectExpr(
        child_shards, "request_id AS parent", "announced AS of_parent"
    )
