"""Incremental merges of logs into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from leadline.functions.times import WEEK_MS, arrived_in_week, utc_day, week_start_ms
from leadline.operators.contacts import (
    contact_records,
    contact_writes,
    get_current_contacts,
)
from leadline.operators.dedup import deduplicate_with_counts
from leadline.operators.leads import (
    REQUEST_COLUMNS,
    USER,
    flatten_matched_quotes,
    join_contacts_asof,
    quote_records,
    filter_user_quotes,
)
from leadline.operators.records import union
from leadline.operators.requests import to_new_leads_log, request_records
from leadline.operators.words import count_long_words
from leadline.session import cached
from leadline.sources.tables import (
    Commits,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
    select_or_empty,
)

LEDGER_SUMMARY_SCHEMA = (
    "user_id STRING, seq BIGINT, reference STRING, deduplicated_number BIGINT,"
    " inserted_week DATE, updated_week DATE"
)
DAILY_COUNT_SCHEMA = "day DATE, word STRING, word_count BIGINT, loads BIGINT"


def list_arrival_weeks(log: DataFrame) -> list[int]:
    """Return the Monday, in epoch milliseconds, of each week with arrivals, oldest first."""
    return sorted(
        row[0] for row in log.select(week_start_ms("ts_ms")).distinct().collect()
    )


def merge_contacts(table: VersionedTable, increment: DataFrame) -> DataFrame:
    """Merge a contact log increment into the table of current contacts and return the result."""
    writes = contact_writes(contact_records(increment))
    return table.replace(get_current_contacts(union(writes, table.read())))


class WeeklyLoadTracker:
    """Tracks each week's record count at the time it was loaded into ``target``.

    A week with an unchanged count is skipped. The latest week may have been incomplete, so it is
    reloaded if it has grown. Growth in an older week raises an error to avoid silent data loss.
    """

    def __init__(self, target: Commits):
        self.target = target
        self.sizes = Commits(target.spark, f"{target.root.path}/_sizes")

    def run(
        self, week_log: DataFrame, monday_ms: int, load: Callable[[int], None]
    ) -> None:
        """Call ``load`` with a new commit number >= ``monday_ms`` if the week needs loading."""
        record_count = week_log.count()
        week_commits = [
            commit_no
            for commit_no in self.sizes.numbers(monday_ms + WEEK_MS)
            if commit_no >= monday_ms
        ]
        if (
            week_commits
            and self.sizes.read(week_commits[-1]).first().records >= record_count
        ):
            return
        commit_no = max(
            [monday_ms, *(existing_no + 1 for existing_no in self.target.numbers())]
        )
        if commit_no >= monday_ms + WEEK_MS:
            raise ValueError(
                f"{self.target.root.path} already holds a later load than {monday_ms}"
            )
        load(commit_no)
        self.sizes.write(
            week_log.sparkSession.sql(f"SELECT {record_count}L AS records"), commit_no
        )


class WeeklyLeadDeduplicator:
    """Deduplicates leads in weekly batches, with user state in ``ledger`` and output in ``leads``."""

    def __init__(self, spark: SparkSession, ledger: str, leads: str):
        self.spark = spark
        self.ledger = KeyedTable(spark, ledger, USER)
        self.leads = Commits(spark, leads)
        self.loads = WeeklyLoadTracker(self.ledger.changes)

    def merge_week(
        self, quote_log: DataFrame, writes: DataFrame, monday_ms: int
    ) -> None:
        """Merge only the given week's quotes, using the full history of contact ``writes``.

        Weeks must be merged oldest first. See :class:`WeeklyLoadTracker` for rerun behavior.
        """
        week_log = quote_log.filter(arrived_in_week(monday_ms))

        def load(commit_no: int) -> None:
            self._update_ledger(week_log, writes, monday_ms, commit_no)
            changed = self.ledger.changed_in(commit_no)
            published_commits = [n for n in self.leads.numbers() if n >= monday_ms]
            if published_commits:
                published_users = request_records(
                    self.leads.read(*published_commits)
                ).select(*USER)
                changed = changed.join(published_users, USER, "left_anti")
            self.leads.write(to_new_leads_log(changed), commit_no)

        self.loads.run(week_log, monday_ms, load)

    def read(self) -> DataFrame:
        """Return each user's first request, duplicate count, and insert and last update weeks."""
        return select_or_empty(self.spark, self.ledger.read(), LEDGER_SUMMARY_SCHEMA)

    def _update_ledger(
        self, quote_log: DataFrame, writes: DataFrame, monday_ms: int, commit_no: int
    ) -> None:
        quotes = filter_user_quotes(quote_records(quote_log))
        visible_writes = writes.filter(col("ts_ms") < monday_ms + WEEK_MS)
        joined = flatten_matched_quotes(join_contacts_asof(quotes, visible_writes))
        week_start = utc_day(lit(monday_ms))
        with cached(
            joined.select(*REQUEST_COLUMNS, week_start.alias("inserted_week"))
        ) as requests:
            stored = self.ledger.lookup(requests, before=monday_ms)
            merged = deduplicate_with_counts(requests, USER, stored=stored)
            # Reloading must not compact the ledger, which has to stay readable as of Monday.
            write = self.ledger.upsert if commit_no == monday_ms else self.ledger.append
            write(merged.withColumn("updated_week", week_start), commit_no)


class DailyWordCounts:
    """A ``table`` of long-word counts, partitioned by send date and loaded by arrival week."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PartitionedTable(spark, path, "day")
        self.loads = WeeklyLoadTracker(self.table.loads)

    def load_week(self, line_log: DataFrame, monday_ms: int) -> None:
        """Load one week of lines, overwriting only the affected day partitions.

        Weeks must be loaded oldest first. See :class:`WeeklyLoadTracker` for rerun behavior.
        """
        week_log = line_log.filter(arrived_in_week(monday_ms))
        self.loads.run(
            week_log,
            monday_ms,
            lambda commit_no: self._add(week_log, monday_ms, commit_no),
        )

    def _add(self, week_log: DataFrame, monday_ms: int, commit_no: int) -> None:
        lines = week_log.withColumn(
            "day", utc_day(expr("unix_millis(coalesce(sent_at, ts))"))
        )
        days = [row.day for row in lines.select("day").distinct().collect()]
        new_counts = count_long_words(lines, "day").withColumn("loads", expr("1L"))
        merged = (
            union(new_counts, self.table.read(days, before=monday_ms))
            .groupBy("day", "word")
            .agg(F.sum("word_count").alias("word_count"), F.sum("loads").alias("loads"))
        )
        self.table.replace_partitions(merged, commit_no)

    def read(self) -> DataFrame:
        """Return the count per day and word, with the number of contributing ``loads``."""
        return select_or_empty(self.spark, self.table.read(), DAILY_COUNT_SCHEMA)
