"""Upsert whole records by key into a table that does not support MERGE.

Audit columns track which load inserted each record and which load last wrote it. Rerunning a load
with the same id is therefore idempotent, and can still report what the load inserted and updated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, when

from feedsync.operators.ids import generate_id
from feedsync.operators.joins import lookup_join
from feedsync.operators.reshape import (
    diff_struct_fields,
    require_columns,
    union_by_name,
)

AUDIT_COLUMNS = ["inserted_by", "written_by"]


def upsert_action(load_id: str) -> Column:
    """Return the action a load applied to a target record: "inserted", "updated" or "kept"."""
    return (
        when(col("inserted_by") == load_id, "inserted")
        .when(col("written_by") == load_id, "updated")
        .otherwise("kept")
    )


@dataclass(frozen=True)
class Upsert:
    """Match and update rules for upserting source rows into a target table.

    A match overwrites the record's ``day`` and all of its ``fields``, even with nulls, unless the
    target record has a later day. The resulting values are therefore independent of load order.
    """

    record_id: str
    identifier: str
    fields: Sequence[str]
    ignore_case: bool
    update_all_matches: bool
    day: str = "posted_day"

    def match_key(self) -> Column:
        key = lower(self.identifier) if self.ignore_case else col(self.identifier)
        return key.alias("match_key")

    def require_target(self, target: DataFrame) -> None:
        """Raise if the target is missing a column, since the upsert would drop its values."""
        columns = [self.record_id, self.day, *self.fields]
        require_columns(target, columns, f"the table keyed by {self.identifier}")

    def records_with(self, target: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join the target to the distinct ``keys`` on ``match_key``.

        Overwritten fields are dropped, as ``changes`` and ``written_records`` do not need them.
        """
        overwritten_cols = [name for name in self.fields if name != self.identifier]
        records = target.drop(*overwritten_cols).select("*", self.match_key())
        return lookup_join(records, keys, ["match_key"], "left_semi").drop("match_key")

    def first_matches(self, target: DataFrame) -> DataFrame:
        """Return the lowest id (``first_match``) and row count (``matches``) per ``match_key``."""
        return (
            target.filter(col(self.identifier).isNotNull())
            .groupBy(self.match_key())
            .agg(
                F.min(self.record_id).alias("first_match"), count("*").alias("matches")
            )
        )

    def changes(
        self, target: DataFrame, source: DataFrame, *keep_cols: str
    ) -> DataFrame:
        """Match source rows (at most one per key) to the target, reading only its keys and ids."""
        new_values = struct(self.day, *self.fields).alias("new")
        rows = source.select(self.match_key(), new_values, *keep_cols)
        return rows.join(
            self.first_matches(target).drop("matches"), "match_key", "left"
        )

    def written_records(
        self,
        target: DataFrame,
        changes: DataFrame,
        load_id: str,
        first_id: int,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the records updated or inserted by ``changes``, ready to write.

        Overwritten fields are not read from the target, and other columns keep their values.
        If the distinct ``keys`` of the changes are given, new ids are generated from them. One join
        then handles both inserts and updates, so the changes are computed and shuffled only once.
        """
        existing = (
            _with_audit_columns(target).select("*", self.match_key()).drop(*self.fields)
        )
        is_new = col("first_match").isNull()
        insert_cols = {
            self.record_id: generate_id("match_key", first_id),
            "inserted_by": lit(load_id),
        }
        if keys is None:
            inserts = changes.filter(is_new).withColumns(insert_cols)
            upserts = union_by_name([self._matched(existing, changes), inserts])
        else:
            new_keys = keys.join(
                self.first_matches(target), "match_key", "left"
            ).filter(is_new)
            stubs = new_keys.select("match_key", lit(True).alias("_blank")).withColumns(
                insert_cols
            )
            upserts = self._matched(
                union_by_name([existing, stubs]), changes, col("_blank")
            )
        upserts = upserts.drop(self.day).withColumn("written_by", lit(load_id))
        return upserts.select("*", "new.*").select(_with_audit_columns(target).columns)

    def preview(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return one row per target value that the changes would fill, erase or change."""
        records = target.select(
            self.record_id,
            self.day,
            self.match_key(),
            struct(*self.fields).alias("old"),
        )
        updates = self._matched(records, changes)
        effect = (
            when(col("old_value").isNull(), "filled")
            .when(col("new_value").isNull(), "erased")
            .otherwise("changed")
        )
        keep_cols = [self.record_id, *changes.drop("new", "first_match").columns]
        differences = diff_struct_fields(updates, "old", "new", self.fields, keep_cols)
        return differences.withColumn("effect", effect)

    def effective(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Drop no-op changes, keeping inserts and updates that modify at least one value."""
        changed_keys = self.preview(target, changes).select("match_key").distinct()
        inserts = changes.filter(col("first_match").isNull())
        return changes.join(changed_keys, "match_key", "left_semi").unionByName(inserts)

    def outcome(self, merged: DataFrame, load_id: str, *keep_cols: str) -> DataFrame:
        """Return each record with the load's ``action`` and its previous id (null for inserts)."""
        action = upsert_action(load_id)
        previous_id = when(action != "inserted", col(self.record_id))
        return _with_audit_columns(merged).select(
            previous_id.alias(self.record_id),
            action.alias("action"),
            *keep_cols,
            self.day,
            *self.fields,
        )

    def _matched(
        self, records: DataFrame, changes: DataFrame, is_stub: Column | bool = False
    ) -> DataFrame:
        """Join the records to overwrite with their changes. Stubs for new keys always qualify."""
        new_day = col(f"new.{self.day}")
        should_update = coalesce(self.day, new_day) <= new_day
        if not self.update_all_matches:
            should_update &= col(self.record_id) == col("first_match")
        return lookup_join(records, changes, ["match_key"], "inner").filter(
            should_update | is_stub
        )


def _with_audit_columns(df: DataFrame) -> DataFrame:
    missing = [name for name in AUDIT_COLUMNS if name not in df.columns]
    return df.select("*", *[lit(None).cast("string").alias(name) for name in missing])
