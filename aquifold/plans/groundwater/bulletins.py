"""Monthly expert ratings of groundwater level and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import month_end_key
from aquifold.functions.text import clean_code
from aquifold.operators.joins import resolve_surrogate_keys
from aquifold.operators.reshape import to_long
from aquifold.plans.sites.register import GROUNDWATER
from aquifold.sources.workbooks import SheetLayout
from aquifold.workspace import broadcast_dimension

CUMULATIVE = "bulletin_cumule"
MONTHLY = "bulletin_mensuel"
RATINGS_SHEET = SheetLayout(
    "ratings",
    sheet=1,
    header_row=1,
    texts={"station": "Num_BSS", "level": "Niveau", "evolution": "Evolution"},
    dates={"period": "periode"},
)

# Maps each rating column to its series code.
_SERIES_NAMES = {
    "level": "nappe_niveau_mensuel_expertise",
    "evolution": "nappe_variation_mensuelle_expertise",
}
# Bulletins use the borehole code, which is the prefix of every station code in that borehole.
_BOREHOLE_CODE_LENGTH = 10


def build_bulletin_series(
    rows: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Unpivot ratings into level and trend series for each station of a borehole, with a month-end date key.

    Cumulative workbooks have a date on each row. Monthly workbooks use the delivery period instead, and their
    codes contain dashes that are stripped before the join.
    """
    is_monthly = F.col("family") == MONTHLY
    ratings = rows.where("station IS NOT NULL").withColumns(
        {
            "site_code": F.when(is_monthly, clean_code("station", strip="-")).otherwise(
                F.col("station")
            ),
            "date_id": month_end_key(
                F.when(is_monthly, F.col("period_start")).otherwise(F.col("period"))
            ),
        }
    )
    groundwater_sites = broadcast_dimension(sites).where(f"typesite = {GROUNDWATER}")
    stations = groundwater_sites.select(
        clean_code("code", length=_BOREHOLE_CODE_LENGTH).alias("site_code"), "site_id"
    )
    id_columns = ["file_path", "site_code", "site_id", "date_id"]
    series = to_long(
        ratings.join(stations, "site_code", "left"),
        id_columns,
        _SERIES_NAMES,
        name="series_code",
    )
    keyed_series = resolve_surrogate_keys(
        series, codes, {"series_id": ("serie", "series_code")}
    )
    return keyed_series.select(*id_columns, "series_code", "series_id", "result")
