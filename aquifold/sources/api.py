"""Parse records from the response table of a paginated web API.

The table has one row per page fetch attempt: ``request_id``, ``endpoint``, ``page``, ``page_size``,
``status`` and ``body``. Each body is JSON with the total record ``count`` for the request and the ``data`` for
that page. :mod:`aquifold.sources.fetch` populates this table from a live API.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from aquifold.functions.arguments import sql_literal
from aquifold.functions.numbers import DECIMAL_PATTERN
from aquifold.operators.columns import with_column_evaluated_once
from aquifold.operators.joins import join_null_safe
from aquifold.operators.sets import union_all
from aquifold.workspace import (
    checkpoint,
    repartition_for_parallelism,
    target_partition_count,
)

REQUEST_KEY = ("request_id", "endpoint")
# The API returns 200 for the last page of a request and 206 when more pages follow.
SUCCESS_STATUSES = (200, 206)

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'rejected')"""
_PAGES_PER_BLOCK = 10_000
# Page numbers are 32-bit integers.
_MAX_PAGE_NUMBER = 2**31 - 1
# ASCII codes of the characters that open a JSON array and a JSON object.
_OPENING_BRACKETS = ord("["), ord("{")


@dataclass(frozen=True)
class Endpoint:
    """An API path and the declared SQL types of the record fields that a job needs."""

    path: str
    fields: Mapping[str, str]

    def with_fields(self, *names: str) -> Endpoint:
        """Return a copy of this endpoint restricted to the given fields."""
        return Endpoint(self.path, {name: self.fields[name] for name in names})


def parse_pages(pages: DataFrame, endpoint: Endpoint | None = None) -> DataFrame:
    """Replace ``body`` with ``announced`` (the total record count) and ``data``; both are null for invalid pages.

    A valid page has a success status and a complete JSON body with a ``data`` array. Bodies go through Spark's
    typed parser first. Only those that it rejects, or in which it may have coerced an object or array to a string,
    are reparsed field by field. This distinguishes a truncated body from one with a malformed field, and sets that
    field to null. Without ``endpoint``, all pages are parsed and records are only counted.
    """
    if endpoint:
        pages = pages.where(f"endpoint = {sql_literal(endpoint.path)}")
    fields = endpoint.fields if endpoint else {"unread": "string"}
    record_ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    page_ddl = f"struct<count bigint, data array<struct<{record_ddl}>>>"
    record_type = StructType.fromDDL(record_ddl)
    # Both parsers stop after the first JSON value, so wrap the body to make trailing text a parse error.
    wrapped_body = (
        f"""IF(status IN {SUCCESS_STATUSES}, concat('{{"page":', body, '}}'), NULL)"""
    )
    strict_parse = F.expr(
        f"from_json({wrapped_body}, 'page {page_ddl}, rejected string', {_STRICT_JSON_OPTIONS})"
    )
    needs_reparse = f"strict.rejected IS NOT NULL OR {_has_json_like_text_sql('strict.page.data', ArrayType(record_type))}"
    lenient_parse = f"""transform(array(try_parse_json({wrapped_body})), json -> named_struct(
        'count', try_cast(to_json(try_variant_get(json, '$.page.count')) AS bigint),
        'data', {_try_extract_sql('json', '$.page.data', ArrayType(record_type))}))[0]"""
    passthrough_columns = [name for name in pages.columns if name != "body"]
    return (
        with_column_evaluated_once(
            repartition_for_parallelism(pages), "strict", strict_parse
        )
        .selectExpr(
            *passthrough_columns,
            f"IF({needs_reparse}, {lenient_parse}, strict.page) AS parsed",
        )
        .selectExpr(
            *passthrough_columns,
            "nvl2(parsed.data, parsed.count, NULL) AS announced",
            "parsed.data",
        )
    )


def _has_json_like_text_sql(value: str, data_type: DataType) -> str:
    """Build SQL that checks whether any string within ``value`` starts like a JSON array or object."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _has_json_like_text_sql(f"{value}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_has_json_like_text_sql('item', data_type.elementType)})"
    return (
        f"ascii({value}) IN {_OPENING_BRACKETS}"
        if isinstance(data_type, StringType)
        else "false"
    )


def _try_extract_sql(variant: str, path: str, data_type: DataType) -> str:
    """Build SQL that extracts ``path`` from ``variant``; values incompatible with ``data_type`` become null."""
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_try_extract_sql(variant, f'{path}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"named_struct({', '.join(fields)})"

    def extract_as(sql_type: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{sql_type}')"

    if isinstance(data_type, ArrayType):
        return f"transform({extract_as('array<variant>')}, item -> {_try_extract_sql('item', '$', data_type.elementType)})"
    if isinstance(data_type, StringType):
        return f"IF(ascii(to_json({extract_as('variant')})) IN {_OPENING_BRACKETS}, NULL, {extract_as('string')})"
    if isinstance(data_type, DoubleType):
        return f"try_cast(regexp_substr({extract_as('string')}, {sql_literal(DECIMAL_PATTERN)}) AS double)"
    return extract_as(data_type.simpleString())


def explode_records(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode parsed pages into one row per record, flattening nested objects to ``<object>_<field>`` columns."""
    records = parsed.selectExpr("inline(coalesce(data, array()))", *page_columns)
    columns = []
    for field in records.schema:
        type_name = field.dataType.typeName()
        if type_name == "struct":
            columns += [
                f"{field.name}.{subfield} AS {field.name}_{subfield}"
                for subfield in field.dataType.names
            ]
        elif type_name == "double":
            columns.append(
                f"IF(abs({field.name}) < double('Infinity'), {field.name}, NULL) AS {field.name}"
            )
        else:
            columns.append(field.name)
    return records.selectExpr(*columns)


def read_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the records from an endpoint's valid pages, including duplicates from repeated fetches."""
    return explode_records(parse_pages(pages, endpoint))


def _summarize_page_attempts(parsed: DataFrame) -> DataFrame:
    """Aggregate attempts to one row per request and page; ``records`` is null if no attempt succeeded."""
    return parsed.groupBy(*REQUEST_KEY, "page").agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(data IS NULL) AS failed_attempts"),
        F.expr("max(announced) AS announced"),
        F.expr("max(page_size) AS page_size"),
        F.expr("max(array_size(data)) AS records"),
    )


def _page_count_sql(record_count: str, page_size: str) -> str:
    return f"IF({page_size} > 0, {record_count} div {page_size} + int({record_count} % {page_size} > 0), NULL)"


def compute_expected_pages(parsed: DataFrame) -> DataFrame:
    """Return each request's reported record count (``announced``) and the resulting ``expected_pages``."""
    expected_pages = F.expr(_page_count_sql("max(announced)", "max(page_size)"))
    return parsed.groupBy(*REQUEST_KEY).agg(
        F.max("announced").alias("announced"), expected_pages.alias("expected_pages")
    )


def explode_page_numbers(requests: DataFrame, first: int = 1) -> DataFrame:
    """Explode each request into one row per ``page``, from ``first`` to its ``expected_pages``.

    Blocks of page numbers are repartitioned before being exploded, to spread a very large request across tasks.
    """
    last_page = f"least(expected_pages, {_MAX_PAGE_NUMBER})"
    block_end = f"least(_block + {_PAGES_PER_BLOCK - 1}, {last_page})"
    return (
        requests.where(f"expected_pages >= {first}")
        .selectExpr(
            "*",
            f"explode(sequence({first}, {last_page}, {_PAGES_PER_BLOCK})) AS _block",
        )
        .repartition(
            target_partition_count(requests.sparkSession), *REQUEST_KEY, "_block"
        )
        .selectExpr(
            *requests.columns,
            f"explode(sequence(int(_block), int({block_end}))) AS page",
        )
    )


def find_missing_page_ranges(*parsed: DataFrame) -> DataFrame:
    """Return each request's contiguous ranges of missing pages, as ``first_page`` and ``last_page``.

    Ranges extend to the last page expected or attempted. They are computed as gaps between received pages, block by
    block, so the cost does not depend on how many pages a request claims to have.
    """
    columns = (
        *REQUEST_KEY,
        "page",
        "page_size",
        "announced",
        "IF(data IS NULL OR page < 1, NULL, bigint(page)) AS received",
    )
    blocks = (
        union_all(*(pages.selectExpr(*columns) for pages in parsed))
        .groupBy(*REQUEST_KEY, F.expr(f"page div {_PAGES_PER_BLOCK} AS block"))
        .agg(
            F.sort_array(F.collect_set("received")).alias("received"),
            *(F.max(name).alias(name) for name in ("page", "page_size", "announced")),
        )
    )
    window_spec = f"PARTITION BY {', '.join(REQUEST_KEY)} ORDER BY block"
    previous_page = f"max(array_max(received)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_pages = _page_count_sql(
        f"max(announced) OVER ({window_spec})", f"max(page_size) OVER ({window_spec})"
    )
    end_sentinel = f"IF(lead(block) OVER ({window_spec}) IS NULL, least(greatest({expected_pages}, page), {_MAX_PAGE_NUMBER}) + 1, NULL)"
    return (
        blocks.selectExpr(
            *REQUEST_KEY,
            f"concat(array(coalesce({previous_page}, 0)), received, array({end_sentinel})) AS marks",
        )
        .selectExpr(
            *REQUEST_KEY,
            "inline(arrays_zip(marks, slice(marks, 2, size(marks)))) AS (mark, next_mark)",
        )
        .where("next_mark > mark + 1")
        .selectExpr(
            *REQUEST_KEY,
            "int(mark + 1) AS first_page",
            "int(next_mark - 1) AS last_page",
        )
    )


def missing_pages(*parsed: DataFrame) -> DataFrame:
    """Return the pages to refetch: expected or attempted, but never received. ``attempts`` may be 0."""
    page_stats = union_all(*map(_summarize_page_attempts, parsed))
    expected_pages = explode_page_numbers(
        compute_expected_pages(page_stats)
    ).selectExpr(*REQUEST_KEY, "page", "0L AS attempts", "NULL AS records")
    return (
        expected_pages.unionByName(page_stats.select(*expected_pages.columns))
        .groupBy(*REQUEST_KEY, "page")
        .agg(F.sum("attempts").alias("attempts"), F.max("records").alias("records"))
        .where("records IS NULL")
        .drop("records")
    )


def audit_requests(parsed: DataFrame) -> DataFrame:
    """Summarize each request's attempts, expected and received counts, and whether it is ``complete``."""
    page_stats = checkpoint(_summarize_page_attempts(parsed))
    received_page_count = (
        "count_if(records IS NOT NULL AND page >= 1 AND page <= expected_pages)"
    )
    return (
        join_null_safe(
            page_stats.drop("announced"),
            compute_expected_pages(page_stats),
            REQUEST_KEY,
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(failed_attempts) AS failed_attempts"),
            F.expr("max(announced) AS announced"),
            F.expr("max(expected_pages) AS expected_pages"),
            F.expr(f"max(expected_pages) - {received_page_count} AS missing_pages"),
            F.expr("coalesce(sum(records), 0) AS records"),
        )
        .selectExpr(
            "*", "(missing_pages = 0 AND records = announced) IS TRUE AS complete"
        )
    )
