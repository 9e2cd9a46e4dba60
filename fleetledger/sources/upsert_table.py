"""A persisted table that supports out-of-order upserts and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from fleetledger.operators.joins import lookup_join
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys
from fleetledger.sources.batch_tables import OPENING_BATCH, Filter, AggregateTable
from fleetledger.sources.clustering import Near
from fleetledger.sources.scratch import materialize
from fleetledger.sources.sieve import Sieve

_VERSION_FIELDS = (
    StructField("changed_at", TimestampType()),
    StructField("change_no", LongType()),
    StructField("is_delete", BooleanType()),
)


class UpsertTable:
    """A merge-on-read table: an initial snapshot plus the latest change for each key.

    A merge writes only its own changes and never rewrites the snapshot. Deletes are kept as
    tombstones, so a late-arriving older change cannot restore a row. Reads can be pruned by the
    key or by any of ``cluster_columns``, each of which costs an extra copy of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        *cluster_columns: str,
    ) -> None:
        self._names, self._key = schema.names, key
        keys = (key, *cluster_columns)
        change_schema = StructType([*schema, *_VERSION_FIELDS])
        self._opening = AggregateTable(
            spark, f"{root}/opening", schema, clustered_by=keys
        )
        self._changes = AggregateTable(
            spark, f"{root}/changes", change_schema, self._newest_per_key, keys
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless it already exists. Keys may be null or duplicated."""
        self._opening.add(df, OPENING_BATCH)

    def merge_rows(
        self,
        changes: DataFrame,
        *,
        changed_at: Column,
        change_no: Column,
        is_delete: Column,
        batch_id: int | None = None,
    ) -> None:
        """Merge full-row changes, keeping the latest by ``changed_at``, then by ``change_no``.

        An already merged ``batch_id`` is skipped. Without one, the changes are treated as a
        new batch; merging them twice repeats the work but is idempotent.
        """
        if batch_id is None:
            last_batch_id = self._changes.last_batch()
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
        version_columns = {
            "changed_at": changed_at,
            "change_no": change_no,
            "is_delete": is_delete,
        }
        self._changes.add(changes.withColumns(version_columns), batch_id)

    def as_merged(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return a merged batch's changes, deduplicated by key and so cheaper to reread.

        Falls back to ``changes`` if the batch has been compacted with others.
        """
        stored = self._changes.added_by(batch_id)
        return (changes if stored is None else stored).select(self._names)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_dated().drop("changed_at")

    def read_dated(self) -> DataFrame:
        """Return the current rows with ``changed_at``, which is null for initial snapshot rows."""
        return self._overlay(self._opening.read(), self._changes.read())

    def read_narrowed(self, row_filter: Filter, near: Near) -> DataFrame:
        """Return the current rows that match a selective filter, without shuffling the rest.

        Changes are prefiltered to the keys with at least one matching version, and only those
        keys are resolved to their latest version. The filter must not match any row outside the
        pruning hint ``near``.
        """
        pruned = self._opening.read(near=near)
        if isinstance(row_filter, Sieve) and row_filter.near.key == self._key:
            # The filter keeps all of a key's rows or none, so skew can be measured without it.
            snapshot = row_filter(pruned)
            key_filter = row_filter
            skewed_keys = find_skewed_keys(pruned, self._key)
        else:
            # Materialize so that key collection, skew detection and the merge share one scan.
            snapshot = materialize(row_filter(pruned))
            matching_changes = row_filter(self._changes.unfolded(near=near)).select(
                self._names
            )
            key_filter = Sieve.values_of(snapshot.union(matching_changes), self._key)
            skewed_keys = find_skewed_keys(snapshot, self._key)
        latest_changes = self._changes.read(narrow=key_filter, near=key_filter.near)
        return row_filter(
            self._overlay(snapshot, latest_changes, skewed_keys).drop("changed_at")
        )

    def versions(self, near: Near, before: int | None = None) -> DataFrame:
        """Return current and superseded rows, optionally before a batch, without a shuffle."""
        changes = self._changes.unfolded(before, near).select(self._names)
        return self._opening.read(near=near).union(changes)

    def _overlay(
        self,
        snapshot: DataFrame,
        latest_changes: DataFrame,
        skewed_keys: HeavyKeys | None = None,
    ) -> DataFrame:
        unchanged = lookup_join(
            snapshot,
            latest_changes.select(self._key),
            self._key,
            "anti",
            heavy=skewed_keys,
        )
        upserts = latest_changes.where("NOT is_delete").select(
            *self._names, "changed_at"
        )
        return unchanged.unionByName(upserts, allowMissingColumns=True)

    def _newest_per_key(self, changes: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("*"), F.struct("changed_at", "change_no"))
        non_key_columns = [
            f"newest.{name}" for name in changes.columns if name != self._key
        ]
        return (
            changes.groupBy(self._key)
            .agg(latest.alias("newest"))
            .select(self._key, *non_key_columns)
        )
