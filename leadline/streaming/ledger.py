"""Tracks each user's first request and duplicate count in Spark's state store.

The ledger is a streaming aggregation. Partial aggregation reduces a hot key to one row per task
before the shuffle, and a batch touches only its own users' entries, regardless of state size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from leadline.operators.dedup import latest_by_key
from leadline.operators.leads import REQUEST_COLUMNS, USER
from leadline.operators.records import union
from leadline.schemas import JOINED_REQUEST_SCHEMA
from leadline.sources.state import StateReader

# Ledger input schema. Only requests restored from another store already have a duplicate count.
SCHEDULE_SCHEMA = "scheduled_at_ms BIGINT, forwarded BOOLEAN, restored BOOLEAN"
LEDGER_INPUT_SCHEMA = (
    f"{JOINED_REQUEST_SCHEMA}, {SCHEDULE_SCHEMA}, deduplicated_number BIGINT"
)

STORED_COLUMNS = (
    *REQUEST_COLUMNS,
    "deduplicated_number",
    "scheduled_at_ms",
    "forwarded",
)

# Requests are ordered by batch number first, so a late record cannot replace a published lead.
FIRST_REQUEST_SCHEMA = (
    f"batch_no BIGINT, {JOINED_REQUEST_SCHEMA.partition(', ')[2]}, {SCHEDULE_SCHEMA}"
)
RELEASE_TYPE = "STRUCT<rung_ms: BIGINT, step_time: TIMESTAMP>"
LEDGER_STATE_SCHEMA = (
    f"user_id STRING, first STRUCT<{FIRST_REQUEST_SCHEMA}>, requests BIGINT,"
    f" last_ms BIGINT, last_batch_no BIGINT, release {RELEASE_TYPE}"
)


def aggregate_ledger(requests: DataFrame, alarms: DataFrame | None = None) -> DataFrame:
    """Aggregate requests and fired alarms into a stream of the entries updated by each batch.

    An alarm marks its user's entry as ``forwarded``, and sets ``rung_now`` for that batch only.
    """
    changes = requests.select(
        *USER,
        struct(*StructType.fromDDL(FIRST_REQUEST_SCHEMA).names).alias("first"),
        expr("coalesce(deduplicated_number, 0) + 1 AS requests"),
        expr("if(restored, NULL, ts_ms) AS last_ms"),
        expr("batch_no AS last_batch_no"),
        expr(f"CAST(NULL AS {RELEASE_TYPE}) AS release"),
    )
    if alarms is not None:
        # In streaming, current_timestamp() is the batch timestamp and is stable across replays.
        release_expr = "struct(rung_ms, current_timestamp() AS step_time) AS release"
        changes = union(changes, alarms.selectExpr(*USER, release_expr))
    state = changes.groupBy(*USER).agg(
        F.min("first").alias("first"),
        F.sum("requests").alias("requests"),
        *(F.max(name).alias(name) for name in ("last_ms", "last_batch_no", "release")),
    )
    return _entries(
        state,
        "first.restored <=> true AS restored",
        "first.batch_no AS first_batch_no",
        "last_batch_no",
        "last_ms",
        "release.rung_ms",
        "release.step_time <=> current_timestamp() AS rung_now",
    )


class LedgerReader:
    """Reads a job's current or historical ledger state as a table, even while the job is running."""

    def __init__(self, spark: SparkSession, query_checkpoint: str):
        self._state = StateReader(spark, query_checkpoint, LEDGER_STATE_SCHEMA)

    def batches(self) -> list[int]:
        """Return the batch numbers whose state is still readable."""
        return self._state.batches()

    def last_batch(self) -> int:
        """Return the latest readable batch number, or -1 for the initial empty ledger."""
        return max(self.batches(), default=-1)

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Return each user's request, held or released, with its duplicate count as of a batch."""
        return _entries(self._state.read(batch_no))

    def changes(self, after_batch: int, through_batch: int) -> DataFrame:
        """Return the change feed between two batches, with the ``batch_no`` of each update."""
        return _entries(self._state.changes(after_batch, through_batch), "batch_no")

    def differences(self, old_batch: int, new_batch: int) -> DataFrame:
        """Return the entries that differ between two batches, with their values at ``new_batch``.

        Each row includes ``old_count``, ``old_forwarded`` and a ``change_type``: ``added`` for a
        new entry, ``released`` for an existing entry forwarded since, and ``repeated`` otherwise.
        """
        before = self.read(old_batch).selectExpr(
            *USER, "deduplicated_number AS old_count", "forwarded AS old_forwarded"
        )
        after = latest_by_key(
            self.changes(old_batch, new_batch), USER, ["batch_no"]
        ).drop("batch_no")
        change_type = expr("""CASE WHEN old_count IS NULL THEN 'added'
            WHEN forwarded AND NOT old_forwarded THEN 'released'
            WHEN deduplicated_number != old_count THEN 'repeated' END""")
        compared = after.join(before, USER, "left").withColumn(
            "change_type", change_type
        )
        return compared.filter("change_type IS NOT NULL")


def _entries(state: DataFrame, *extra_exprs: str) -> DataFrame:
    derived_exprs = {
        "user_id": "user_id",
        "deduplicated_number": "requests - 1",
        "forwarded": "first.forwarded <=> true OR release IS NOT NULL",
    }
    stored_exprs = (
        f"{derived_exprs.get(name, f'first.{name}')} AS {name}"
        for name in STORED_COLUMNS
    )
    return state.selectExpr(*stored_exprs, *extra_exprs)
