"""Schemas and readers for the jobs' raw input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aquifold.session import set_utc_timezone
from aquifold.sinks.store import Store
from aquifold.sources.published import stream_published

Source = str | Sequence[str]

SCHEMAS: dict[str, str | None] = {
    "lab_analyses": """
        ligne_id bigint, date_prelevement date, cd_prelevement string, resultat double, rq_analyse int,
        lq_analyse double, cd_parametre string, nom_parametre string, cd_rdd string, nom_reseau string,
        cd_site string, lb_station string, cd_support string, lb_support string, cd_milieu string,
        cd_fraction string, cd_unite string, date_livraison date""",
    "level_readings": """
        code_bss string, date_mesure date, timestamp_mesure bigint, niveau_nappe_eau double,
        profondeur_nappe double, qualification string, nom_continuite string, mode_obtention string,
        statut string, nom_producteur string, received_at timestamp""",
    "bio_results": """
        code_station_hydrobio string, code_indice string, libelle_indice string, date_prelevement string,
        resultat_indice double, unite_indice string, code_support string, libelle_support string,
        code_qualification string, code_departement string, coordonnee_x double, coordonnee_y double""",
    "bathing_samples": """
        site_code string, plv_date date, plv_code string, colonies_pct string, cyano_cell_ml string,
        toxinogenes_cell_ml string, toxinogenes_mm3_l string, microcystines string, anatoxine_a string,
        cylindrospermopsine string, saxitoxine string""",
    # Every campaign adds columns to these sheets, so the schema is inferred from the files.
    "algae_sheets": None,
    "fish_operations": """
        ope_id bigint, pop_id bigint, sta_code_sandre string, pop_libelle string, pop_coordonnees_x double,
        pop_coordonnees_y double, typ_code_epsg int, ope_date timestamp, pro_libelle string, mop_libelle string,
        ope_surface_calculee double, ipr double, ner double, nel double, nte double, dit double, dio double,
        dii double, dti double""",
    "fish_lots": "lop_id bigint, ope_id bigint, pas_numero int, esp_code_alternatif string, lop_effectif int",
    "api_pages": """
        request_id bigint, endpoint string, page int, page_size int, status int, fetched_at timestamp,
        body string""",
    "delivery_files": """
        file_path string, family string, folder string, file_name string, period_start date,
        received_at timestamp, content binary""",
    "monitoring_sites": """
        site_id bigint, code string, libelle string, typesite int, commune string, coord_x double,
        coord_y double, longitude_wgs84 double, latitude_wgs84 double,
        territoires array<struct<typeega string, cdega string, lbega string>>, typologie string,
        altitude double, mode_gisement string, masse_eau string, nature string, num_geo string,
        site_plav boolean, suivi_renforce boolean""",
    "code_lists": """
        ref_id bigint, liste string, code string, libelle string, symbole string, unite_id bigint, groupe string,
        classes array<struct<
            classe int, libelle string, borne_inf double, borne_sup double, valide int, altitude_max double>>,
        espece struct<
            code_taxon string, nom_latin string, lien string, liste_rouge string,
            inf1 double, inf2 double, inf3 double, inf4 double, inf5 double>,
        abondances array<struct<typologie string, classe string>>""",
    "territory_shapes": "feature_id bigint, couche string, code string, libelle string, epsg int, geometrie string",
}


def source_folders(source: Source) -> list[str]:
    return [
        str(folder).rstrip("/")
        for folder in (source if isinstance(source, (list, tuple)) else [source])
    ]


class RawTables:
    """Reader for the raw tables in one or more source folders. The first folder containing a table takes precedence.

    Within a folder, the table published by a landing job is used if it exists, falling back to ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, source: Source):
        set_utc_timezone(spark)
        self._spark = spark
        self._folders = source_folders(source)

    def __getitem__(self, name: str) -> DataFrame:
        schema, (store, path) = SCHEMAS[name], self._find(name)
        if store.table(name).exists():
            return (
                store.table(name)
                .read()
                .select(*(StructType.fromDDL(schema).names if schema else "*"))
            )
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(path)

    def stream(
        self,
        name: str,
        files_per_batch: int,
        progress_path: str,
        *,
        reread: bool = False,
    ) -> DataFrame:
        """Stream the table's published loads (see :func:`stream_published`), or else its incoming Parquet files."""
        store, path = self._find(name)
        if store.table(name).exists():
            return stream_published(
                store.table(name), progress_path, files_per_batch, reread=reread
            )
        # By default Spark ignores a new file whose modification time is over a week old.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self._spark.readStream.schema(SCHEMAS[name]).options(**options)
        # The streaming file source accepts a single file only as a glob pattern.
        return reader.parquet(
            path if store.files.is_folder(path) else f"{store.root}/{{{name}.parquet}}"
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when any of the named tables changes, used to detect stale saved steps."""
        listings = [
            (
                store.folders(name)
                if store.table(name).exists()
                else sorted(store.files.walk(path))
            )
            for name, (store, path) in zip(names, map(self._find, names))
        ]
        return hashlib.sha256(repr(listings).encode()).hexdigest()

    @cached_property
    def _stores(self) -> list[Store]:
        """One store per folder, cached so that tables landed together are read from the same snapshot."""
        return [Store(self._spark, folder) for folder in self._folders]

    def _find(self, name: str) -> tuple[Store, str]:
        *candidates, fallback = self._stores
        matches = (
            s
            for s in candidates
            if s.table(name).exists() or f"{name}.parquet" in s.files.names(s.root)
        )
        store = next(matches, fallback)
        return store, f"{store.root}/{name}.parquet"
