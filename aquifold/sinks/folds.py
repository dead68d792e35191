"""Merge-on-read tables for streaming appends, where write cost is proportional to batch size.

Each batch is reduced to mergeable rows and appended. Readers merge rows by key, and the writer compacts the
table once enough batches have accumulated. The table must grow by a fixed ratio between compactions, so each
row is rewritten only a few times on average.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.joins import (
    flag_membership,
    semi_join_null_safe,
    anti_join_null_safe,
)
from aquifold.sinks.loads import repartition_for_write
from aquifold.sinks.store import StoredTable
from aquifold.workspace import materialize_with_metric, materialize

BATCHES_PER_COMPACTION = 50
COMPACTION_GROWTH_RATIO = 0.5


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose logical content is ``reduce`` applied to all rows added so far.

    ``reduce`` must merge rows by key, preserve their columns, and be safe to reapply to its own output.
    """

    table: StoredTable
    reduce: Callable[[DataFrame], DataFrame]

    @property
    def _state(self) -> dict:
        return self.table.store.entry(self.table.name).get(
            "fold", _compacted_metadata(0)
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self._state["is_merged"]
            else self.reduce(self.table.read())
        )

    def add(self, rows: DataFrame) -> None:
        """Reduce ``rows`` and append them without looking up existing keys."""
        self._append(self.reduce(rows), repeats_keys=True)

    def add_winners(
        self, rows: DataFrame, keys: Sequence[str], bounded: Sequence[str]
    ) -> None:
        """Append only rows that are new or supersede an existing row. ``reduce`` must select one row per key.

        Stored keys stay unique until an existing row is superseded. The table scan is limited to the min/max
        range of ``rows`` in each of the ``bounded`` columns, which must not contain nulls.
        """
        if not self.table.exists():
            self.add(rows)
            return
        bounds_sql = ", ".join(
            f"array(string(min({name})), string(max({name})))" for name in bounded
        )
        rows, column_bounds = materialize_with_metric(
            materialize, self.reduce(rows), f"array({bounds_sql})"
        )
        pruned_df = self.table.read()
        for name, bounds in zip(bounded, column_bounds):
            pruned_df = pruned_df.where(
                F.col(name).between(
                    *(F.lit(bound).cast(rows.schema[name].dataType) for bound in bounds)
                )
            )
        matched_df = materialize(semi_join_null_safe(pruned_df, rows, keys))
        changes_df = anti_join_null_safe(
            self.reduce(rows.unionByName(matched_df)), matched_df, rows.columns
        )
        changes_df, has_updates = materialize_with_metric(
            materialize,
            flag_membership(changes_df, matched_df, keys, "_beats"),
            "any(_beats)",
        )
        self._append(changes_df.drop("_beats"), repeats_keys=bool(has_updates))

    def _append(self, rows: DataFrame, repeats_keys: bool) -> None:
        with self.table.store.transaction():
            was_empty = not self.table.exists() or not self.table.store.folders(
                self.table.name
            )
            previous_state = self._state
            row_count = self.table.append(repartition_for_write(rows, self.table))
            state = previous_state | {
                "is_merged": previous_state["is_merged"]
                and (was_empty or not row_count or not repeats_keys),
                "added_rows": previous_state["added_rows"] + row_count,
                "batches": previous_state["batches"] + bool(row_count),
            }
            meets_growth_threshold = (
                state["added_rows"] >= COMPACTION_GROWTH_RATIO * state["settled_rows"]
            )
            if state["batches"] >= BATCHES_PER_COMPACTION and meets_growth_threshold:
                state = _compacted_metadata(
                    self.table.replace(
                        repartition_for_write(
                            self.reduce(self.table.read()), self.table
                        )
                    )
                )
            self.table.store.record(self.table.name, fold=state)


def _compacted_metadata(rows: int) -> dict:
    return {"is_merged": True, "settled_rows": rows, "added_rows": 0, "batches": 0}
