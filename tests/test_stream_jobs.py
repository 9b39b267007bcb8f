"""Tests for the streaming jobs on small synthetic inputs."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from leadline.functions.requests import calling_hours_rule, defer_to_calling_hours
from leadline.functions.times import HOUR_MS
from leadline.operators.requests import request_records
from leadline.operators.validation import MalformedRecordError
from leadline.plans.changelogs import changelog_failover
from leadline.sources.tables import Commits
from leadline.sources.topics import FolderTopic, to_kafka
from leadline.streaming.contacts import ContactChangeFeed, ContactUpserts
from leadline.streaming.fixed_lookup import FixedLookupLeads
from leadline.streaming.floods import FloodAlerts
from leadline.streaming.job import request_stop, run
from leadline.streaming.leads import (
    DeduplicatedLeads,
    DelayedLeads,
    EnrichedLeads,
    LedgerUpdates,
)
from leadline.streaming.waiting import MissedQuoteRecovery
from leadline.streaming.wall_clock import WallClockLeads
from leadline.streaming.words import (
    FirstSeenWords,
    HourlyWordCounts,
    LineArchive,
    RunningWordCounts,
    WordCounter,
)
from tests.logs import (
    START_MS,
    as_if_large,
    contact,
    append_log_file,
    published,
    quote,
    record,
    rows,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_enrichment_emits_nested_request_with_quote_key(lead_job):
    job = lead_job(
        EnrichedLeads, [quote(1, "1", "ref1", key="e1")], [contact(0, "1", id="9")]
    )
    [(key, payload)] = published(job, "record_key", "payload")
    assert key == "e1"
    assert json.loads(payload) == {
        "userId": "9",
        "quotesNumber": 1,
        "reference": "ref1",
        "contactDetails": {"name": "Ada", "telephoneNumber": "1"},
    }


def test_static_lookup_uses_only_latest_contact(lead_job):
    quotes = [quote(0, "1"), quote(20, "1"), quote(20, "2"), quote(20, None)]
    contacts = [
        contact(10, "1"),
        contact(30, "1", "Bo"),
        contact(0, "2"),
        record(30, "2", None),
    ]
    job = lead_job(FixedLookupLeads, quotes, contacts)
    assert published(job, "name") == [("Bo",), ("Bo",)]
    assert job.quarantined.numbers() == []


@pytest.mark.parametrize("strict", [False, True])
def test_static_lookup_validates_contacts(lead_job, strict):
    job = lead_job(
        FixedLookupLeads, [quote(1, "1")], [record(0, "1", "{bad")], strict=strict
    )
    if strict:
        with pytest.raises(ValueError, match="of contacts is malformed"):
            job.drain()
    else:
        job.drain()
        assert rows(job.quarantined.read_all(), "log_name", "payload") == [
            ("contacts", "{bad")
        ]


def test_as_of_join_handles_contacts_read_ahead_of_quote_batches(lead_job, tmp_path):
    versions = [
        contact(10, "1"),
        contact(20, "1", "Bo"),
        record(30, "1", None),
        contact(40, "1", "Cy"),
    ]
    for seconds in (5, 15, 22, 25, 35, 40):
        append_log_file(tmp_path / "quotes", [quote(seconds, "1", offers=seconds)])
    job = lead_job(EnrichedLeads, contacts=versions)
    job.quotes = FolderTopic(job.quotes.path, files_per_batch=1)
    assert published(job, "quotes_number", "name") == [
        (15, "Ada"),
        (22, "Bo"),
        (25, "Bo"),
        (40, "Cy"),
    ]
    assert len(Commits(job.spark, job.output.path).numbers()) == 6


def test_late_quote_joins_contact_as_of_its_timestamp(lead_job, at_scale):
    versions = [
        contact(seconds, "1", f"v{seconds}") for seconds in (0, 10, 20, 90, 30_000)
    ]
    lead_job(EnrichedLeads, [quote(1, "1")], versions[:-1]).drain()
    lead_job(EnrichedLeads, [quote(20_000, "1")], versions[-1:]).drain()
    job = lead_job(EnrichedLeads, [quote(70, "1")])
    assert published(job, "name") == [("v0",), ("v20",), ("v90",)]


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
def test_contact_only_batch_recovers_pending_quote(spark, lead_job, tmp_path, size):
    job_kwargs = {"dead_letters": str(tmp_path / "dead")}
    with size(spark):
        lead_job(
            MissedQuoteRecovery, [quote(0, "1"), quote(0, "2")], **job_kwargs
        ).drain()
        job = lead_job(MissedQuoteRecovery, contacts=[contact(10, "1")], **job_kwargs)
        assert published(job, "user_id") == [("1",)]
        job = lead_job(MissedQuoteRecovery, [quote(100, "9")], **job_kwargs)
        assert published(job, "user_id") == [("1",)]
    assert rows(Commits(spark, job.dead_letters).read_all(), "user_id") == [("2",)]


def test_due_rule_sets_delay_per_request(lead_job):
    quotes = [quote(0, "1", offers=2), quote(0, "2", offers=9), quote(5, "3")]
    contacts = [contact(0, "1"), contact(0, "2")]
    job = lead_job(
        DelayedLeads, quotes, contacts, due_rule="ts_ms + 1000 * quotes_number"
    )
    assert published(job, "user_id", "scheduled_at_ms") == [("1", START_MS + 2000)]


def test_request_due_before_arrival_is_not_counted_as_duplicate(lead_job):
    quotes = [quote(5, "1"), quote(6, "1")]
    job = lead_job(DelayedLeads, quotes, [contact(0, "1")], due_rule="ts_ms - 1000")
    assert published(job, "scheduled_at_ms", "deduplicated_number") == [
        (START_MS + 4000, 0)
    ]


def test_calling_hours_include_start_and_exclude_end(spark):
    start, end, next_start = (hours * HOUR_MS for hours in (8, 20, 32))
    expected = {
        -1: start,
        start - 1: start,
        start: start,
        end - 1: end - 1,
        end: next_start,
    }
    times_df = spark.createDataFrame([(ms,) for ms in (*expected, None)], "ms BIGINT")
    assert dict(rows(times_df, "ms", defer_to_calling_hours("ms"))) == expected | {
        None: None
    }


def test_overnight_leads_survive_restart_and_emit_once_in_calling_hours(
    spark, lead_job
):
    contacts = [
        contact(0, "night"),
        contact(0, "day", number=""),
        contact(0, "mute", number=None),
    ]
    day1_quotes = [
        quote(12 * 3600, "day"),
        quote(12 * 3600, "mute"),
        quote(21 * 3600, "night"),
    ]
    job = lead_job(DelayedLeads, day1_quotes, contacts, due_rule=calling_hours_rule())
    assert published(job, "user_id") == [("day",)]

    day2_quotes = [quote(31 * 3600, "night"), quote(31 * 3600, "mute")]
    job = lead_job(
        DelayedLeads,
        day2_quotes,
        [contact(30 * 3600, "mute")],
        due_rule=calling_hours_rule(),
    )
    assert published(job, "user_id") == [("day",)]
    job.clock.advance_to(START_MS + 32 * HOUR_MS)
    assert published(job, "user_id") == [("day",)]
    job.finish()
    leads_df = request_records(job.output.read(spark, "released_idle BOOLEAN"))
    assert rows(
        leads_df, "user_id", "scheduled_at_ms", "deduplicated_number", "released_idle"
    ) == [
        ("day", START_MS + 12 * HOUR_MS + 50_000, 0, False),
        ("night", START_MS + 32 * HOUR_MS, 1, True),
    ]


def test_failover_resumes_changelogs_without_gaps_or_duplicates(spark, tmp_path):
    quotes = [
        quote(seconds, "1", reference=f"at {seconds}") for seconds in (1, 59, 60, 61)
    ]
    append_log_file(tmp_path / "quotes_created.parquet", quotes)
    append_log_file(tmp_path / "contact_details.parquet", [contact(0, "1")])
    lines = [record(59, None, "string string"), record(60, None, "string")]
    append_log_file(tmp_path / "text_lines.parquet", lines)
    stores_df = changelog_failover(
        spark, str(tmp_path), work_dir=str(tmp_path), at="2024-01-01 00:01"
    )
    assert rows(
        stores_df, "record_key", "restored_seq", "restored_count", "final_count"
    ) == [
        ("1", quotes[1]["seq"], 1, 3),
        ("string", lines[0]["seq"], 2, 3),
    ]
    assert rows(FolderTopic(f"{tmp_path}/words").read(spark), "payload") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    updates_df = request_records(
        FolderTopic(f"{tmp_path}/requests").read(spark, "lead_seq BIGINT")
    )
    assert rows(updates_df, "deduplicated_number", "lead_seq", "reference") == [
        (duplicate_count, quotes[0]["seq"], "at 1") for duplicate_count in range(4)
    ]


def test_ledger_changelog_is_emitted_in_timestamp_order(spark, lead_job):
    job = lead_job(
        LedgerUpdates, [quote(seconds, "1") for seconds in (3, 1, 2)], [contact(0, "1")]
    )
    job.drain()
    messages = to_kafka(job.output.read(spark)).collect()
    assert [
        json.loads(message.value)["deduplicatedNumber"] for message in messages
    ] == [0, 1, 2]


def test_running_counts_are_emitted_in_order_with_position_headers(spark, tmp_path):
    lines = [
        record(1, None, "string", seq=1),
        record(0, None, "string a string", seq=2),
    ]
    output = FolderTopic(f"{tmp_path}/out")
    job_kwargs = {
        "checkpoint": f"{tmp_path}/c",
        "lines": append_log_file(tmp_path / "lines", lines),
    }
    RunningWordCounts(spark=spark, output=output, **job_kwargs).drain()
    messages = to_kafka(output.read(spark, "pos INT")).collect()
    assert [message.value for message in messages] == [b"1", b"2", b"3"]
    positions = [
        tuple(int(value) for _, value in message.headers) for message in messages
    ]
    assert positions == [(START_MS, 2, 0), (START_MS, 2, 2), (START_MS + 1000, 1, 0)]


def test_out_of_order_lines_are_counted_and_words_deduplicated(spark, tmp_path):
    for line in (record(86_400, None, "string"), record(0, None, "string filter")) * 2:
        append_log_file(tmp_path / "lines", [line])
    job_kwargs = {
        "spark": spark,
        "lines": FolderTopic(f"{tmp_path}/lines", files_per_batch=1),
    }
    late_topic = FolderTopic(f"{tmp_path}/late")
    first_seen_topic = FolderTopic(f"{tmp_path}/firsts")
    hourly_job = HourlyWordCounts(
        **job_kwargs,
        checkpoint=f"{tmp_path}/a",
        output=f"{tmp_path}/counts",
        late_lines=late_topic,
    )
    hourly_job.drain()
    FirstSeenWords(
        **job_kwargs, checkpoint=f"{tmp_path}/b", output=first_seen_topic
    ).drain()
    assert rows(hourly_job.table.read(), "word", "word_count") == [
        ("filter", 2),
        *[("string", 2)] * 2,
    ]
    assert rows(first_seen_topic.read(spark), "payload") == [("filter",), ("string",)]


def test_duplicate_is_counted_in_state_but_not_published(lead_job):
    quotes = [
        quote(0, "1", "missed"),
        quote(2, "1", "ref1", key="e1"),
        quote(3, "1", "ref2", 3),
    ]
    job = lead_job(DeduplicatedLeads, quotes, [contact(1, "1", id="9")])
    columns = ("record_key", "user_id", "reference", "deduplicated_number")
    assert published(job, *columns) == [("e1", "1", "ref1", 0)]
    assert rows(job.store.read(), *columns) == [("e1", "1", "ref1", 1)]


def test_delayed_request_is_emitted_once_strictly_after_due_time(lead_job):
    job = lead_job(
        DelayedLeads, [quote(0, "1", "ref1"), quote(10, "1", "ref2")], [contact(0, "1")]
    )
    columns = (
        "record_key",
        "reference",
        "deduplicated_number",
        "scheduled_at_ms",
        "forwarded",
    )
    emitted_rows = [("1", "ref1", 1, START_MS + 50_000, True)]
    for elapsed_ms, expected in [
        (11_000, []),
        (50_000, []),
        (50_001, emitted_rows),
        (251_000, emitted_rows),
    ]:
        job.clock.advance_to(START_MS + elapsed_ms)
        assert published(job, *columns) == expected

    resumed_job = lead_job(DelayedLeads, [quote(300, "1")])
    assert published(resumed_job, *columns) == emitted_rows
    assert rows(resumed_job.stored_requests(), "deduplicated_number", "forwarded") == [
        (2, True)
    ]


def test_job_without_quotes_has_empty_output_and_state(lead_job):
    job = lead_job(DelayedLeads, contacts=[contact(0, "1")])
    assert published(job) == rows(job.stored_requests()) == []


def test_malformed_records_are_quarantined_with_raw_payload(lead_job):
    quotes = [record(0, "e0", "{bad"), record(0, "e1", None), quote(1, "1")]
    job = lead_job(EnrichedLeads, quotes, [contact(0, "1"), record(0.5, "1", "[]")])
    assert published(job, "name") == [("Ada",)]
    assert rows(job.quarantined.read_all(), "log_name", "payload", "reason") == [
        ("contacts", "[]", "not_object"),
        ("quotes", "{bad", "not_object"),
    ]


def test_malformed_record_blocks_output_until_strict_mode_is_disabled(lead_job):
    malformed_quote = quote(0, "1", offers="several")
    strict_job = lead_job(
        EnrichedLeads, [malformed_quote, quote(1, "1")], [contact(0, "1")], strict=True
    )
    with pytest.raises(
        Exception,
        match=f"record {malformed_quote['seq']} in partition 0 of quotes is malformed",
    ):
        strict_job.drain()
    assert Commits(strict_job.spark, strict_job.output.path).numbers() == []
    assert published(lead_job(EnrichedLeads), "name") == [("Ada",)]


def test_unmatched_quote_survives_restart_and_is_recovered_or_dead_lettered(
    lead_job, tmp_path
):
    job_kwargs = {"dead_letters": str(tmp_path / "dead")}
    lead_job(MissedQuoteRecovery, [quote(0, "1"), quote(0, "2")], **job_kwargs).drain()
    contacts = [record(10, "1", None), contact(50, "1"), contact(50.001, "2")]
    job = lead_job(MissedQuoteRecovery, [quote(60, "3")], contacts, **job_kwargs)
    assert published(job, "user_id") == [("1",)]
    assert rows(Commits(job.spark, job.dead_letters).read_all(), "user_id") == [("2",)]
    assert rows(job.waiting_quotes(), "user_id") == [("3",)]


def test_wall_clock_job_emits_exactly_once_without_new_input(lead_job):
    quotes = [
        quote(1, "1", "ref2"),
        quote(0, "1", "ref1"),
        quote(0, "2"),
        quote(0, "3"),
    ]
    contacts = [
        contact(5, "1"),
        contact(0, "2"),
        record(1, "2", None),
        record(2, "1", "{bad"),
    ]
    started_at_ms = time.time() * 1000
    job = lead_job(WallClockLeads, quotes, contacts, hold_ms=3_000)
    columns = ("record_key", "reference", "name", "deduplicated_number", "forwarded")
    [(*values, due_ms, emitted_at_ms)] = published(
        job, *columns, "scheduled_at_ms", "ts_ms"
    )
    assert values == ["1", "ref1", "Ada", 1, True]
    assert started_at_ms + 3_000 <= due_ms < emitted_at_ms
    assert rows(job.quarantined.read_all(), "payload") == [("{bad",)]

    quotes = [quote(9, "1"), quote(9, "2"), quote(9, "3", "ref3")]
    resumed_job = lead_job(
        WallClockLeads, quotes, [contact(0.5, "2"), contact(8, "3", "Cy")], hold_ms=1
    )
    assert published(resumed_job, *columns) == [
        ("1", "ref1", "Ada", 1, True),
        ("3", "ref3", "Cy", 0, True),
    ]
    assert rows(resumed_job.stored_requests(), "user_id", "deduplicated_number") == [
        ("1", 2),
        ("3", 0),
    ]


def test_wall_clock_job_reads_input_once_and_quarantines_all_malformed_records(
    lead_job,
):
    # Deliberately malformed payloads, with seq values that route them to the same task as user "0".
    malformed_quotes = [record(1, None, "{bad", seq=-n) for n in (1, 2, 3)]
    quotes = [quote(0, "0"), *malformed_quotes]
    contacts = [contact(0, "0"), record(1, "0", "[]", seq=-1)]
    job = lead_job(WallClockLeads, quotes, contacts)
    rows_read = []

    def is_request_stored(queries):
        ingest_query, state_query = queries
        rows_read[:] = [batch.numInputRows for batch in ingest_query.recentProgress]
        rows_updated = (
            batch.stateOperators[0].numRowsUpdated
            for batch in state_query.recentProgress
        )
        return bool(rows_read) and any(rows_updated)

    run([job], until=is_request_stored)
    assert sum(rows_read) == len(quotes) + len(contacts)
    stored_rows = rows(job.stored_requests(), "user_id", "name", "deduplicated_number")
    assert stored_rows == [("0", "Ada", 0)]
    assert rows(
        job.quarantined.read_all(), "log_name", "seq", "record_key", "payload"
    ) == [
        ("contacts", -1, "0", "[]"),
        *(("quotes", seq, None, "{bad") for seq in (-3, -2, -1)),
    ]


def test_strict_wall_clock_job_fails_before_writing_output(lead_job, tmp_path):
    quotes = [quote(0, "1"), record(1, "event", "{bad")]
    job = lead_job(WallClockLeads, quotes, [contact(0, "1")], hold_ms=1, strict=True)
    with pytest.raises(Exception, match=MalformedRecordError.__name__):
        job.drain()
    assert not list((tmp_path / "output").rglob("*.parquet"))


def test_stale_out_of_order_contact_updates_are_ignored(spark, tmp_path):
    newer = [contact(20, "1", "New"), record(20, "2", None)]
    older = [contact(10, "1", "Old"), contact(10, "2"), contact(10, "3")]
    for records in (newer, older):
        job_kwargs = {
            "spark": spark,
            "contacts": append_log_file(tmp_path / "log", records),
        }
        upsert_job = ContactUpserts(
            **job_kwargs, checkpoint=f"{tmp_path}/a", output=f"{tmp_path}/table"
        )
        feed_job = ContactChangeFeed(
            **job_kwargs, checkpoint=f"{tmp_path}/b", output=f"{tmp_path}/feed"
        )
        upsert_job.drain()
        feed_job.drain()
    assert rows(upsert_job.table.read(), "record_key", "name") == [
        ("1", "New"),
        ("2", None),
        ("3", "Ada"),
    ]
    assert rows(feed_job.feed.read_all(), "record_key", "action") == [
        ("1", "insert"),
        ("3", "insert"),
    ]


def test_late_lines_go_to_side_output_and_are_not_counted(spark, tmp_path):
    lines = [
        record(3600, None, "timely", sent_at=START_MS + 3_000_000),
        record(3600, None, "overdue", sent_at=START_MS + 2_999_999),
        record(3599, None, "future", sent_at=START_MS + 9_000_000),
    ]
    job = HourlyWordCounts(
        spark=spark,
        checkpoint=f"{tmp_path}/checkpoint",
        lines=append_log_file(tmp_path / "lines", lines),
        output=f"{tmp_path}/counts",
        late_lines=FolderTopic(f"{tmp_path}/late"),
    )
    job.drain()
    assert rows(job.table.read()) == [(START_MS, "future", 1), (START_MS, "timely", 1)]
    assert rows(job.late_lines.read(spark), "payload") == [("overdue",)]


def test_archive_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", " ", "null", '"\\', "a\r\nb\u2028c\x00", "\ufeffZoë 😀"]
    lines = append_log_file(
        tmp_path / "lines", [record(n * 50_000.001, t, t) for n, t in enumerate(texts)]
    )
    job = LineArchive(
        spark=spark, checkpoint=f"{tmp_path}/c", lines=lines, output=f"{tmp_path}/o"
    )
    job.drain()
    assert rows(job.as_log()) == rows(lines.read(spark).drop("ts_ms"))
    assert len(list(tmp_path.glob("o/day=*"))) == 4


def test_flood_spanning_restarts_alerts_once_when_window_closes(spark, tmp_path):
    alert = [("1", START_MS, 11, 15)]
    batches = [
        ([quote(seconds, "1") for seconds in (0, 1, 2, 3, 4, 240)], [], []),
        ([quote(299, "1", offers=2) for _ in range(4)], [], [("1", START_MS, 10, 14)]),
        ([quote(299.999, "1"), quote(300, "2")], alert, alert),
        ([quote(900, "1"), quote(299, "late")], alert, alert),
    ]
    for records, expected_closed, expected_all in batches:
        job = FloodAlerts(
            spark=spark,
            checkpoint=f"{tmp_path}/checkpoint",
            quotes=append_log_file(tmp_path / "quotes", records),
            output=f"{tmp_path}/alerts",
        )
        job.drain()
        assert (rows(job.read()), rows(job.read(with_open=True))) == (
            expected_closed,
            expected_all,
        )
    assert rows(job.late.read_all(), "user_id") == [("late",)]


def test_running_job_processes_new_input_and_stops_on_request(spark, tmp_path):
    lines = append_log_file(tmp_path / "lines", [record(0, None, "string")])
    job = WordCounter(
        spark=spark, checkpoint=f"{tmp_path}/c", lines=lines, output=f"{tmp_path}/out"
    )
    stop_event = threading.Event()
    # A stop request made before startup targets an earlier run and must be ignored.
    request_stop(spark, job.checkpoint)

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(job.table.changes.numbers()) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, stop_event, interval_ms=100)
        try:
            wait_for_batches(1)
            append_log_file(tmp_path / "lines", [record(1, None, "string filter")])
            wait_for_batches(2)
            request_stop(spark, job.checkpoint)
            future.result(timeout=60)
        finally:
            stop_event.set()
    assert spark.streams.active == []
    assert (
        rows(job.table.read())
        == rows(job.stored_counts())
        == [("filter", 1), ("string", 2)]
    )
