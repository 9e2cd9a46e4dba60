"""Streaming jobs that incrementally maintain the enrollment table and the audit counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger.plans import audit
from fleetledger.plans.incremental import (
    CHANGE_COLUMNS,
    EVENT_COLUMNS,
    EnrollmentTable,
    IncrementalAudit,
)
from fleetledger.sources.batch_tables import CountedTable
from fleetledger.sources.scratch import materialize
from fleetledger.streaming.job import StreamJob


class LiveEnrollment(StreamJob):
    """Merges the device event stream into the enrollment table.

    ``enrollment`` is the table's initial snapshot; it is not read again on restart.
    """

    def __init__(self, spark: SparkSession, root: str, enrollment: DataFrame) -> None:
        super().__init__(spark, root)
        self._table = EnrollmentTable(spark, f"{root}/enrollment")
        self._table.create(enrollment)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the enrollment table with the time of the event that last updated each row."""
        return self._table.read_dated().withColumnRenamed(
            "changed_at", "last_event_time"
        )


class LiveAuditSummary(StreamJob):
    """Maintains the audit counts as both the asset register and enrollment change.

    Start it with the asset register changes and the device events. ``assets`` and ``enrollment``
    are the initial snapshots of the two tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, assets: DataFrame, enrollment: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self._labels = _IncrementalAuditCounts(spark, root)
        self._labels.create(assets, enrollment)

    def prepare(self, changes: DataFrame, feed: DataFrame) -> DataFrame:
        # Spark cannot prune a batch's columns once it has been passed to process().
        return changes.select(*CHANGE_COLUMNS).unionByName(
            feed.select(*EVENT_COLUMNS), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.dropna(subset="change_id").select(*CHANGE_COLUMNS)
        events = batch.dropna(subset="event_id").select(*EVENT_COLUMNS)
        self._labels.apply(batch_id, changes, events)

    def result(self) -> DataFrame:
        """Return the row count for each audit status currently present."""
        return self._labels.totals.read()


class _IncrementalAuditCounts(IncrementalAudit):
    """An incremental audit that stores only status counts, per serial number and in total."""

    columns = ("serial_number", "audit_status")
    audit_rows = staticmethod(audit.weighted_audit)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        status_schema = StructType.fromDDL("audit_status string")
        self.totals = CountedTable(spark, f"{root}/totals", status_schema)

    def _store(self, delta: DataFrame, batch_id: int) -> None:
        delta = materialize(delta)
        self.totals.add(delta, batch_id)
        super()._store(delta, batch_id)
