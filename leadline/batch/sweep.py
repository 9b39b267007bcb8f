"""Batch release of held requests from a stored table, without a streaming query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadline.functions.requests import is_due
from leadline.operators.requests import to_released_log
from leadline.sources.tables import Commits, KeyedTable

INITIAL_LOAD = 0


class RequestSweeper:
    """Releases due requests from ``table``, keyed by partition and user, to ``published``."""

    def __init__(self, spark: SparkSession, table: str, published: str):
        self.table = KeyedTable(spark, table, ["partition_no", "user_id"])
        self.published = Commits(spark, published)

    def load(self, requests: DataFrame) -> None:
        """Run the initial load, unless the table has already been loaded."""
        if self.table.read() is None:
            self.table.upsert(requests, INITIAL_LOAD)

    def sweep(self, now_ms: int) -> DataFrame:
        """Mark due requests as forwarded, publish them, and return them.

        Requests are marked first. If a sweep is interrupted, the next one publishes what it marked.
        """
        last_commit_no = self.table.changes.numbers()[-1]
        if last_commit_no != INITIAL_LOAD:
            self._publish(last_commit_no)
        due_requests = self.table.read().filter(is_due(now_ms))
        self.table.upsert(
            due_requests.withColumn("forwarded", lit(True)), last_commit_no + 1
        )
        return self._publish(last_commit_no + 1)

    def _publish(self, commit_no: int) -> DataFrame:
        forwarded = self.table.changed_in(commit_no)
        self.published.write(to_released_log(forwarded), commit_no)
        return forwarded
