"""Quality classes and time series for the river fish score (IPR) and its seven metrics. Lower scores are better."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.measurements import bin_label
from aquifold.functions.numbers import format_decimal
from aquifold.functions.text import recode
from aquifold.operators.joins import classify_by_band, join_previous_period
from aquifold.operators.periods import filter_every_nth_period
from aquifold.operators.reshape import to_long
from aquifold.plans.sites.register import (
    TERRITORY_KEY,
    explode_territories,
    join_site_attributes,
)
from aquifold.workspace import checkpoint

METRICS = ("ner", "nel", "nte", "dit", "dio", "dii", "dti")
# Score class boundaries. The score is the sum of the metrics, so each metric uses these divided by the metric count.
SCORE_BREAKS = (-99, 5, 16, 25, 36, 1_000_000)
CLASS_LABELS = ("Très bon", "Bon", "Médiocre", "Mauvais", "Très mauvais")

_SCORE_SERIES = "Note IPR"
_METRIC_PREFIX = "valeur_"


def classify_scores(operations: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the scored operations with their ``score_class``, using the altitude-independent score bands."""
    score_bands = (
        codes.where("liste = 'indice_poisson' AND code = 'ipr'")
        .selectExpr("inline(classes)")
        .where("altitude_max IS NULL")
        .select(
            F.col("borne_inf").alias("lower_bound"),
            F.col("borne_sup").alias("upper_bound"),
            recode("libelle", {"Excellent": CLASS_LABELS[0]}).alias("score_class"),
        )
    )
    scored_operations = operations.where("ipr IS NOT NULL").selectExpr(
        "ope_id", "year", "station_code", "ipr AS score", *METRICS
    )
    return classify_by_band(scored_operations, score_bands, "score").drop(
        "lower_bound", "upper_bound"
    )


def classify_metrics(scores: DataFrame) -> DataFrame:
    """Unpivot the seven metric columns into one row per ``metric``, with its value and class."""
    id_columns = [name for name in scores.columns if name not in METRICS]
    breaks = [bound / len(METRICS) for bound in SCORE_BREAKS]
    metrics = to_long(scores, id_columns, METRICS, name="metric", value="metric_value")
    return metrics.withColumn(
        "metric_class", bin_label("metric_value", breaks, CLASS_LABELS)
    )


def build_index_series(metrics: DataFrame, sites: DataFrame) -> DataFrame:
    """Unpivot the score, metrics and their classes into sixteen text series per station, year and territory."""
    unpivoted = metrics.where("station_code IS NOT NULL").selectExpr(
        "station_code",
        "year",
        f"""stack(4,
            'IPR', '{_SCORE_SERIES}', score, NULL,
            'IPR', 'ClasseIPR', NULL, score_class,
            'Metriques', '{_METRIC_PREFIX}' || metric, metric_value, NULL,
            'Metriques', 'classe_' || metric, NULL, metric_class
        ) AS (series_type, series, value, label)""",
    )
    result = F.coalesce("label", format_decimal("value")).alias("result")
    series = unpivoted.groupBy(
        "station_code", "year", "series_type", "series", result
    ).agg(F.min("value").alias("value"))
    return explode_territories(
        join_site_attributes(series, sites, "station_code", "territoires")
    )


def compute_biennial_means(series: DataFrame) -> DataFrame:
    """Compute two-year means of the numeric series for every second year, counting back from the latest.

    The mean is null if the previous year is missing.
    """
    keys = ["station_code", "series", *TERRITORY_KEY]
    is_numeric = f"series = '{_SCORE_SERIES}' OR startswith(series, '{_METRIC_PREFIX}')"
    numeric_series = checkpoint(series.where(is_numeric).select(*keys, "year", "value"))
    with_previous_year = join_previous_period(
        filter_every_nth_period(numeric_series, "year"),
        numeric_series,
        keys,
        "year",
        "value",
    )
    return with_previous_year.selectExpr(
        *keys,
        "concat(year - 1, '-', year) AS period",
        "(previous_value + value) / 2 AS result",
    )
