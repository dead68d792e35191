"""Atomically switch multiple catalog views from one data version to the next.

A catalog can alter only one object at a time, so each view in a commit is first redefined to select its old or new
version based on a small *switch* view. Altering the switch is the commit point. Each view is then finalized to read
only the selected version. If a writer fails at any step, readers see either all old versions or all new ones, and
the next writer finalizes the remaining views.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from aquifold.filesystem import FileSystem
from aquifold.functions.arguments import quote_identifier, sql_literal

LOAD_COLUMN = "_load"

# View property holding the latest commit ID and which side of that commit the view exposes.
_COMMIT_PROPERTY = "aquifold.commit"
_BEFORE = "before"
_AFTER = "after"
_EITHER = "either"
# Table property holding the ID of the commit that is migrating an unversioned table to a view.
_MIGRATION_PROPERTY = "aquifold.adopting"
_UNVERSIONED_NAME_TEMPLATE = "{}_unversioned"


@dataclass(frozen=True)
class Version:
    """A view version: selected ``loads`` of the ``storage`` table, plus the migrated table ``adopted``, if any.

    ``columns`` maps names to types. The storage table is partitioned by load, then by ``partition_by``, and is
    bucketed by ``bucket_by`` into ``buckets`` buckets.
    """

    columns: Mapping[str, str]
    storage: str | None = None
    loads: Sequence[str] = ()
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    adopted: str | None = None
    comment: str = ""

    def query(self, *extra_columns: str) -> str:
        sources = [self.adopted] if self.adopted else []
        if self.storage:
            sources.append(
                f"{self.storage} WHERE {LOAD_COLUMN} IN ({', '.join(map(sql_literal, self.loads))})"
            )
        columns = ", ".join(map(quote_identifier, [*self.columns, *extra_columns]))
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {source}" for source in sources
        )


class VersionedViews:
    """Manage a schema's versioned views. Storage tables and switch views are kept in ``<schema>_versions``."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        self.hidden_schema = f"{schema}_versions"

    @cached_property
    def folder(self) -> str:
        """The location of the internal schema. Both schemas are created on first access if they do not exist."""
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        location = sql_literal(
            f"{self._spark.catalog.getDatabase(self._schema).locationUri}/_versions"
        )
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.hidden_schema} LOCATION {location}"
        )
        return self._spark.catalog.getDatabase(self.hidden_schema).locationUri

    def current(self, name: str) -> Version | None:
        """Return the version visible to readers, or ``None`` if ``name`` is missing or is not a versioned view."""
        commit_id, side = self._mark(name)
        if not commit_id:
            return None
        metadata = self._record(commit_id)[name][
            self._outcome(commit_id) if side == _EITHER else side
        ]
        return metadata and Version(**metadata)

    def settle(self, name: str) -> None:
        """Complete or roll back an interrupted commit involving ``name``, across all views in that commit."""
        commit_id, side = self._mark(name)
        if side == _EITHER:
            self._settle(commit_id)
        elif not commit_id and (
            migration_id := self._property(
                _UNVERSIONED_NAME_TEMPLATE.format(name), _MIGRATION_PROPERTY
            )
        ):
            self._cover(name, migration_id)

    def commit(self, versions: Mapping[str, Version]) -> None:
        """Atomically switch views to their new versions. Views with schema changes switch just after the others."""
        old_versions = {name: self.current(name) for name in versions}
        commit_id = self._new_record(old_versions, versions)
        self._spark.sql(
            f"CREATE VIEW {self._switch(commit_id)} AS SELECT '{_BEFORE}' AS side"
        )
        for name, new in versions.items():
            old = old_versions[name]
            view = f"{self._schema}.{name}"
            versions_by_side = {
                _BEFORE: old,
                _AFTER: (
                    new
                    if not old or [*old.columns.items()] == [*new.columns.items()]
                    else old
                ),
            }
            conditional_query = " UNION ALL ".join(
                f"SELECT * FROM ({version.query()}) WHERE (SELECT side FROM {self._switch(commit_id)}) = '{side}'"
                for side, version in versions_by_side.items()
                if version
            )
            if old:
                self._spark.sql(
                    f"ALTER VIEW {view} SET {_table_properties_sql(commit_id, _EITHER, old.comment)}"
                )
                self._spark.sql(f"ALTER VIEW {view} AS {conditional_query}")
            else:
                self._spark.sql(
                    f"CREATE VIEW {view} {_table_properties_sql(commit_id, _EITHER)} AS {conditional_query}"
                )
        self._spark.sql(
            f"ALTER VIEW {self._switch(commit_id)} AS SELECT '{_AFTER}' AS side"
        )
        self._settle(commit_id)

    def adopt(self, name: str) -> None:
        """Migrate a table to a versioned view. The table keeps its data and is renamed to ``<name>_unversioned``."""
        view = f"{self._schema}.{name}"
        version = Version(
            dict(self._spark.table(view).dtypes),
            adopted=_UNVERSIONED_NAME_TEMPLATE.format(view),
        )
        commit_id = self._new_record({name: None}, {name: version})
        self._spark.sql(
            f"ALTER TABLE {view} SET TBLPROPERTIES ('{_MIGRATION_PROPERTY}' = '{commit_id}')"
        )
        self._spark.sql(
            f"ALTER TABLE {view} RENAME TO {'.'.join(version.adopted.split('.')[-2:])}"
        )
        self._cover(name, commit_id)

    def _cover(self, name: str, commit_id: str) -> None:
        version = Version(**self._record(commit_id)[name][_AFTER])
        self._spark.sql(
            f"CREATE VIEW {self._schema}.{name} {_table_properties_sql(commit_id, _AFTER)} AS {version.query()}"
        )
        self._spark.sql(
            f"ALTER TABLE {version.adopted} UNSET TBLPROPERTIES ('{_MIGRATION_PROPERTY}')"
        )

    def _settle(self, commit_id: str) -> None:
        side = self._outcome(commit_id)
        for name, versions_by_side in self._record(commit_id).items():
            if self._mark(name) != (commit_id, _EITHER):
                continue
            view = f"{self._schema}.{name}"
            version = versions_by_side[side] and Version(**versions_by_side[side])
            if version:
                self._spark.sql(f"ALTER VIEW {view} AS {version.query()}")
                self._spark.sql(
                    f"ALTER VIEW {view} SET {_table_properties_sql(commit_id, side, version.comment)}"
                )
            else:
                self._spark.sql(f"DROP VIEW {view}")

    def _property(self, name: str, key: str) -> str:
        view = f"{self._schema}.{name}"
        properties = (
            self._spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
            if self._spark.catalog.tableExists(view)
            else []
        )
        return dict(map(tuple, properties)).get(key, "")

    def _mark(self, name: str) -> tuple[str, str]:
        commit_id, _, side = self._property(name, _COMMIT_PROPERTY).partition(":")
        return commit_id, side

    def _switch(self, commit_id: str) -> str:
        return f"{self.hidden_schema}.switch_{commit_id}"

    def _outcome(self, commit_id: str) -> str:
        return self._spark.table(self._switch(commit_id)).first().side

    def _new_record(
        self, before: Mapping[str, Version | None], after: Mapping[str, Version]
    ) -> str:
        commit_id = uuid.uuid4().hex
        record = {name: {_BEFORE: before[name], _AFTER: after[name]} for name in after}
        path = f"{self.folder}/_commits/{commit_id}.json"
        FileSystem(self._spark, path).create_text(
            path, json.dumps(record, indent=1, default=asdict)
        )
        return commit_id

    def _record(self, commit_id: str) -> dict[str, dict]:
        path = f"{self.folder}/_commits/{commit_id}.json"
        return json.loads(FileSystem(self._spark, path).read_text(path))


def _table_properties_sql(commit_id: str, side: str, comment: str = "") -> str:
    comment_sql = f", 'comment' = {sql_literal(comment)}" if comment else ""
    return f"TBLPROPERTIES ('{_COMMIT_PROPERTY}' = '{commit_id}:{side}'{comment_sql})"
