"""Incrementally maintained asset register, enrollment and audit tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetledger import schemas
from fleetledger.domain import is_valid_event
from fleetledger.operators.copies import repeat_rows
from fleetledger.plans import audit
from fleetledger.session import run_concurrently
from fleetledger.sources.batch_tables import OPENING_BATCH, CountedTable
from fleetledger.sources.scratch import materialize
from fleetledger.sources.sieve import Sieve
from fleetledger.sources.upsert_table import UpsertTable

_SERIAL_COLUMN = "serial_number"
_AUDIT_ASSET_SCHEMA = schemas.select_fields(
    schemas.ASSETS,
    "asset_id",
    _SERIAL_COLUMN,
    "asset_status",
    "device_category",
    "assigned_to_id",
)
_AUDIT_ENROLLMENT_SCHEMA = schemas.select_fields(
    schemas.ENROLLMENT, _SERIAL_COLUMN, "primary_user"
)

# Columns the incremental audit requires from register changes and device events.
CHANGE_COLUMNS = ("change_id", "changed_at", "change_type", *_AUDIT_ASSET_SCHEMA.names)
EVENT_COLUMNS = (
    "event_id",
    "event_time",
    "event_type",
    *_AUDIT_ENROLLMENT_SCHEMA.names,
)


class AssetRegisterTable(UpsertTable):
    """Upsert table for the asset register, keyed by ``asset_id``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = schemas.ASSETS,
        *secondary_keys: str,
    ) -> None:
        super().__init__(spark, root, schema, "asset_id", *secondary_keys)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge inserts, updates and deletes, which may arrive out of order."""
        self.merge_rows(
            changes,
            changed_at=F.col("changed_at"),
            change_no=F.col("change_id"),
            is_delete=F.col("change_type") == "delete",
            batch_id=batch_id,
        )

    def serials_touched(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the old and new serials of the changed assets; may include false positives."""
        asset_filter = Sieve.values_of(changes, "asset_id")
        prior_versions = asset_filter(self.versions(asset_filter.near, before=batch_id))
        return prior_versions.select(_SERIAL_COLUMN).union(
            changes.select(_SERIAL_COLUMN)
        )


class EnrollmentTable(UpsertTable):
    """Upsert table for device enrollment, keyed by ``serial_number``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = schemas.ENROLLMENT
    ) -> None:
        super().__init__(spark, root, schema, _SERIAL_COLUMN)

    def merge(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Merge device events, ignoring those without a serial or an event time."""
        self.merge_rows(
            events.where(is_valid_event()),
            changed_at=F.col("event_time"),
            change_no=F.col("event_id"),
            is_delete=F.col("event_type") == "unenroll",
            batch_id=batch_id,
        )


class IncrementalAudit:
    """A persisted audit that is recomputed only for the serials affected by each batch.

    The same approximate key filter selects those serials from the register, the enrollment and
    the stored audit. False positives are harmless: their rows are unchanged, so the delta is zero.

    Writes are idempotent per batch, and the audit is written last. After a failure, replaying
    the same batches therefore resumes at the first incomplete one.
    """

    columns: tuple[str, ...] = audit.AUDIT_COLUMNS
    audit_rows: Callable[..., DataFrame] = staticmethod(audit.asset_audit)

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.register = AssetRegisterTable(
            spark, f"{root}/register", _AUDIT_ASSET_SCHEMA, _SERIAL_COLUMN
        )
        self.enrollment = EnrollmentTable(
            spark, f"{root}/enrollment", _AUDIT_ENROLLMENT_SCHEMA
        )
        schema = StructType([StructField(name, StringType()) for name in self.columns])
        self._stored = CountedTable(spark, f"{root}/audit", schema, _SERIAL_COLUMN)

    def create(self, assets: DataFrame, enrollment: DataFrame) -> None:
        """Write the initial register, enrollment and audit tables unless they already exist."""

        def write_initial_audit() -> None:
            if not self._stored.has(OPENING_BATCH):
                initial_audit = self.audit_rows(assets, enrollment)
                self._store(
                    self._stored.difference(self._stored.read(), initial_audit),
                    OPENING_BATCH,
                )

        run_concurrently(
            self.spark,
            lambda: self.register.create(assets),
            lambda: self.enrollment.create(enrollment),
            write_initial_audit,
        )

    def apply(
        self, batch_id: int, changes: DataFrame, events: DataFrame | None = None
    ) -> None:
        """Apply one batch of register changes and, optionally, device events."""
        if self._stored.has(batch_id):
            return

        def merge_changes() -> DataFrame:
            self.register.merge(changes, batch_id)
            merged = self.register.as_merged(changes, batch_id)
            return self.register.serials_touched(merged, batch_id)

        def merge_events() -> DataFrame:
            self.enrollment.merge(events, batch_id)
            return self.enrollment.as_merged(events, batch_id).select(_SERIAL_COLUMN)

        merge_tasks = (
            [merge_changes] if events is None else [merge_changes, merge_events]
        )
        affected_serials = reduce(
            DataFrame.union, run_concurrently(self.spark, *merge_tasks)
        )
        serial_filter = Sieve.values_of(affected_serials, _SERIAL_COLUMN)
        assets, enrollment = run_concurrently(
            self.spark,
            lambda: materialize(
                self.register.read_narrowed(serial_filter, serial_filter.near)
            ),
            lambda: materialize(
                self.enrollment.read_narrowed(serial_filter, serial_filter.near)
            ),
        )
        stale_audit = serial_filter(self._stored.unfolded(near=serial_filter.near))
        current_audit = self.audit_rows(assets, enrollment)
        self._store(self._stored.difference(stale_audit, current_audit), batch_id)

    def read(self) -> DataFrame:
        """Return the audit rows as of the last completed batch."""
        return repeat_rows(self._stored.read(), "row_count").select(*self.columns)

    def _store(self, delta: DataFrame, batch_id: int) -> None:
        self._stored.add(delta, batch_id)
