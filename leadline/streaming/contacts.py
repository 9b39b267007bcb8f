"""Streaming jobs that consume the contact changelog."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadline.operators.contacts import (
    CONTACT_KEY,
    contact_records,
    contact_writes,
    capture_changes,
)
from leadline.operators.dedup import latest_by_key
from leadline.schemas import ARRIVAL_ORDER, CONTACT_WRITE_SCHEMA
from leadline.sources.tables import Commits, KeyedTable
from leadline.sources.topics import Topic
from leadline.streaming.handoff import Handoff, LatestRowState, DownstreamBatch
from leadline.streaming.job import StreamJob


@dataclass(kw_only=True)
class ContactUpserts(StreamJob):
    """Upserts the latest write per key into the table at ``output``, handling out-of-order writes.

    Deletes are kept as tombstones so that a late-arriving older write cannot restore a key.
    """

    contacts: Topic
    output: str

    def inputs(self) -> list[Topic]:
        return [self.contacts]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output, CONTACT_KEY, ARRIVAL_ORDER)

    def writers(self) -> dict[str, DataStreamWriter]:
        writes = contact_writes(contact_records(self.contacts.stream(self.spark)))
        return {"upserts": writes.writeStream.foreachBatch(self._upsert)}

    def _upsert(self, writes: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_by_key(writes, CONTACT_KEY), batch_id)


@dataclass(kw_only=True)
class ContactChangeFeed(StreamJob):
    """Appends a change feed of inserts, updates and deletes to ``output``, with old and new values.

    No-op writes are skipped. The latest write per key is kept in Spark's state store.
    """

    contacts: Topic
    output: str

    def inputs(self) -> list[Topic]:
        return [self.contacts]

    @cached_property
    def feed(self) -> Commits:
        return Commits(self.spark, self.output)

    @cached_property
    def _writes(self) -> Handoff:
        return Handoff(self.spark, f"{self.checkpoint}/handoff", CONTACT_WRITE_SCHEMA)

    @cached_property
    def _last_writes(self) -> LatestRowState:
        return LatestRowState(
            self.spark, f"{self.checkpoint}/feedback", CONTACT_WRITE_SCHEMA, CONTACT_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        writes = contact_writes(contact_records(self.contacts.stream(self.spark)))
        return {"intake": writes.writeStream.foreachBatch(self._writes.send)}

    def followers(self) -> dict[str, DataStreamWriter]:
        previous_writes = self._last_writes.look_up(self._writes.rows)
        return {"state": self._writes.follow(previous_writes, self._compare)}

    def _compare(self, batch: DownstreamBatch) -> None:
        if not batch.received:
            return
        writes = self._writes.read(batch.received)
        change_events = capture_changes(writes, batch.outcomes).selectExpr(
            "seq",
            "record_key",
            """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                ELSE 'update' END AS action""",
            "old.name AS old_name",
            "old.telephone_number AS old_telephone_number",
            "new.name AS new_name",
            "new.telephone_number AS new_telephone_number",
        )
        self.feed.write(change_events, batch.number)
        self._last_writes.save(latest_by_key(writes, CONTACT_KEY), batch.number)
