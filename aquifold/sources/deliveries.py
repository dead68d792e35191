"""Scan and filter raw provider files. A delivery is the set of files with the same family, sender folder and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.functions.arguments import sql_literal
from aquifold.operators.joins import join_null_safe
from aquifold.sources.files import list_files
from aquifold.workspace import broadcast_if_small

DELIVERY_KEY = ("family", "folder", "period_start")
# Office applications create lock files next to open documents.
IS_LOCK_FILE = "startswith(file_name, '~')"

# Month abbreviations used in monthly workbook file names.
_MONTHS = (
    "janv",
    "fev",
    "mars",
    "avril",
    "mai",
    "juin",
    "juill",
    "aout",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTHLY_NAME_PATTERN = rf"_({'|'.join(_MONTHS)})(\d\d)\.xlsx\z"
_YEARLY_NAME_PATTERN = r"_((?:19|20)\d\d)"


def parse_period_start(name_column: str) -> Column:
    """Parse the first day of the month (``x_fev22.xlsx``) or year (``x_2020.csv``) from a file name; null if undated."""
    month = F.array_position(
        F.lit(list(_MONTHS)), F.regexp_extract(name_column, _MONTHLY_NAME_PATTERN, 1)
    ).cast("int")
    month_start = F.make_date(
        2000 + F.regexp_extract(name_column, _MONTHLY_NAME_PATTERN, 2).try_cast("int"),
        month,
        F.lit(1),
    )
    return F.coalesce(
        month_start,
        F.make_date(
            F.regexp_extract(name_column, _YEARLY_NAME_PATTERN, 1).try_cast("int"),
            F.lit(1),
            F.lit(1),
        ),
    )


def scan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """List metadata for every file under ``root``. Use :func:`aquifold.sources.files.read_files` to add the content.

    Files outside the ``<family>/<sender>/`` layout have a null family and folder. Undated files have a null period.
    """
    files = list_files(spark, root, shared_levels=2).withColumn(
        "parts", F.split("file_path", "/")
    )
    return files.withColumn("file_name", F.element_at("parts", -1)).select(
        "file_path",
        F.expr("IF(size(parts) = 3, parts[0], NULL) AS family"),
        F.expr("IF(size(parts) = 3, parts[1], NULL) AS folder"),
        "file_name",
        parse_period_start("file_name").alias("period_start"),
        F.col("modified_at").alias("received_at"),
        "size_bytes",
    )


def filter_usable_files(
    files: DataFrame, *families: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Filter files by ``families`` and optionally by ``years``, excluding lock files."""
    usable_files = files.where(
        f"family IN ({', '.join(map(sql_literal, families))}) AND NOT {IS_LOCK_FILE}"
    )
    return (
        usable_files
        if years is None
        else usable_files.where(F.year("period_start").isin(*years))
    )


def find_ambiguous_deliveries(files: DataFrame) -> DataFrame:
    """Return the keys of deliveries with more than one file, without reading any content."""
    return files.groupBy(*DELIVERY_KEY).count().where("count > 1").drop("count")


def filter_unambiguous_files(files: DataFrame) -> DataFrame:
    """Keep files with a unique delivery key. Undated files with the same sender and family count as one delivery."""
    return join_null_safe(
        files,
        broadcast_if_small(find_ambiguous_deliveries(files)),
        DELIVERY_KEY,
        "left_anti",
    )
