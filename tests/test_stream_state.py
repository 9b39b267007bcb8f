"""Tests for the lead jobs' Spark state stores and timers, using synthetic records."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from leadline.operators.requests import request_records
from leadline.plans.lead_streams_sql import (
    DEBOUNCED_LEADS,
    DELAYED_LEADS,
    MISSED_QUOTE_RECOVERY,
)
from leadline.session import SHUFFLE_PARTITIONS, STATE_PARTITIONS
from leadline.sources.state import StateReader
from leadline.sources.tables import Commits
from leadline.sources.topics import FolderTopic, from_kafka, to_kafka
from leadline.sources.versions import KeyHistoryTable
from leadline.streaming.job import started
from leadline.streaming.leads import (
    LEAD_ORIGIN_COLUMNS,
    DeduplicatedLeads,
    DelayedLeads,
    EnrichedLeads,
    LedgerUpdates,
)
from leadline.streaming.matching import STATE_QUERY
from leadline.streaming.timers import HELD, PENDING_EVENTS_SCHEMA
from leadline.streaming.waiting import DebouncedLeads, MissedQuoteRecovery
from leadline.streaming.wall_clock import WallClockLeads, current_time_ms
from tests.awkward_logs import generate_edge_case_logs
from tests.logs import (
    START_MS,
    assert_matches_sql,
    contact,
    append_log_file,
    delete_last_commits,
    published,
    quote,
    rows,
    run_sql,
    setting,
)

TIMEOUT_SECONDS = 180


def seconds_since_log_start():
    """Return the wall-clock time in seconds since the start of the synthetic logs."""
    return time.time() - START_MS / 1000


def read_timer_state(job, operator_id, **options):
    reader = job.spark.read.format("statestore").options(
        operatorId=operator_id, **options
    )
    return reader.load(job.query_checkpoint(STATE_QUERY))


def get_timer_offsets_ms(job, operator_id=0):
    """Return the expiration times of the job's timers, in milliseconds since START_MS."""
    timers_df = read_timer_state(job, operator_id, readRegisteredTimers=True)
    return [ms - START_MS for (ms,) in rows(timers_df, "expiration_timestamp_ms")]


def run_with_contact_writes(job, commits):
    """Run a job while updating an unrelated user's contact twice a second.

    Stop once the output has `commits` commits and return the time in epoch milliseconds.
    """
    stop_event = threading.Event()
    deadline = time.monotonic() + TIMEOUT_SECONDS
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, stop_event)
        try:
            while len(Commits(job.spark, job.output.path).numbers()) < commits:
                assert time.monotonic() < deadline and not future.done()
                append_log_file(
                    job.contacts.path, [contact(seconds_since_log_start(), "busy")]
                )
                time.sleep(0.5)
            return current_time_ms()
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize("kind", [DelayedLeads, WallClockLeads])
def test_leads_are_emitted_during_continuous_contact_writes_and_on_restart(
    spark, lead_job, kind
):
    contacts = [
        contact(0, "soon"),
        contact(0, "later"),
        contact(0, "never", number=None),
    ]
    rule = "if(telephone_number IS NULL, NULL, now_ms + 1000 * quotes_number)"
    quotes = [
        quote(seconds_since_log_start(), "soon", offers=6),
        quote(seconds_since_log_start(), "never"),
    ]
    job = lead_job(kind, quotes, contacts, due_rule=rule)
    observed_at_ms = run_with_contact_writes(job, commits=1)

    job = lead_job(
        kind, [quote(seconds_since_log_start(), "later", offers=20)], due_rule=rule
    )
    ingest_and_stop_before_due = job.catch_up if kind is WallClockLeads else job.drain
    ingest_and_stop_before_due()
    due_ms = dict(rows(job.stored_requests(), "user_id", "scheduled_at_ms"))
    assert due_ms["soon"] < observed_at_ms and due_ms["never"] is None

    time.sleep(max(0, due_ms["later"] - current_time_ms()) / 1000)
    run_with_contact_writes(lead_job(kind, due_rule=rule), commits=2)
    leads = rows(request_records(job.output.read(spark)), "user_id", "scheduled_at_ms")
    assert leads == [(user, due_ms[user]) for user in ("later", "soon")]


def test_due_lead_polling_uses_one_task_per_core_despite_more_shuffle_partitions(
    spark, lead_job
):
    cores = spark.sparkContext.defaultParallelism
    with setting(spark, SHUFFLE_PARTITIONS, str(3 * cores)):
        job = lead_job(WallClockLeads, [quote(0, "1")], [contact(0, "1")])
        with started([job]) as runner:
            runner.wait(lambda: all(query.lastProgress for query in runner.queries))
            operators = [
                op
                for query in runner.queries
                for op in query.lastProgress.stateOperators
            ]
        assert spark.conf.get(SHUFFLE_PARTITIONS) == str(3 * cores)
    assert [op.numShufflePartitions for op in operators] == [cores] * 3


def test_partition_count_scales_with_input_up_to_shuffle_partitions(
    spark, lead_job, monkeypatch
):
    monkeypatch.setattr("leadline.session.INPUT_BYTES_PER_PARTITION", 1)
    with setting(spark, SHUFFLE_PARTITIONS, "1000"):
        assert (
            lead_job(DelayedLeads, [quote(0, "1")], [contact(0, "1")]).partitions
            == 1000
        )


def test_job_resumes_with_different_partition_count(spark, lead_job):
    users = [str(n) for n in range(10)]
    quotes, contacts = (
        [factory(0, user) for user in users] for factory in (quote, contact)
    )
    lead_job(DelayedLeads, quotes, contacts).drain()
    with setting(spark, STATE_PARTITIONS, "3"):
        job = lead_job(
            DelayedLeads,
            [quote(seconds, user) for seconds in (9, 99) for user in users],
        )
        assert published(job, "user_id", "deduplicated_number") == [
            (user, 1) for user in users
        ]
    assert job.partitions == 3
    assert rows(job.stored_requests(), "deduplicated_number") == [(2,)] * len(users)


def test_initial_state_seeds_timers_and_only_first_requests_register_new_ones(
    spark, lead_job
):
    initial_state_df = spark.sql(f"""
        SELECT user_id, 0L AS ts_ms, 0L AS seq, 1 AS quotes_number, 'old' AS reference,
            'Ada' AS name, '1' AS telephone_number, 4L AS deduplicated_number,
            {START_MS} + due AS scheduled_at_ms, forwarded
        FROM VALUES ('held', 30000, false), ('sent', 0, true), ('unscheduled', NULL, false)
            AS old(user_id, due, forwarded)""")
    users = ("held", "sent", "unscheduled", "new")
    quotes = [quote(seconds, user) for seconds in range(20) for user in users]
    job = lead_job(DelayedLeads, quotes, [contact(0, user) for user in users])
    job.start_from(initial_state_df)
    assert published(job) == []
    pending_df = read_timer_state(job, 1, stateVarName=HELD)
    assert rows(pending_df, "list_element.user_id") == [("held",), ("new",)]
    assert get_timer_offsets_ms(job, 1) == [30_001, 50_001]

    job = lead_job(
        DelayedLeads, [quote(seconds, "held") for seconds in (30, 30.001, 99)]
    )
    job.start_from(initial_state_df)
    assert published(job, "user_id", "deduplicated_number") == [
        ("held", 25),
        ("new", 19),
    ]
    assert get_timer_offsets_ms(job, 1) == []


def test_new_quote_resets_single_debounce_timer(lead_job):
    lead_job(DebouncedLeads, [quote(0, "1", "first")], [contact(0, "1")]).drain()
    job = lead_job(DebouncedLeads, [quote(50, "1", "second")])
    assert published(job) == [] and get_timer_offsets_ms(job) == [100_001]
    assert rows(job.open_bursts(), "reference", "burst_size") == [("first", 2)]

    run_with_contact_writes(job, commits=1)
    assert published(job, "reference", "deduplicated_number") == [("first", 1)]
    assert get_timer_offsets_ms(job) == rows(job.open_bursts()) == []


def test_only_open_bursts_are_serialized_to_json(lead_job):
    quotes = [quote(0, "1", "over"), quote(99, "1", "open")]
    job = lead_job(DebouncedLeads, quotes, [contact(0, "1")])
    assert published(job, "reference", "name") == [("over", "Ada")]
    serialized_df = job.handoff.read([0]).filter("content IS NOT NULL")
    assert rows(serialized_df, "ts_ms") == [(START_MS + 99_000,)]
    assert rows(job.open_bursts(), "reference", "name") == [("open", "Ada")]


def test_matching_contact_cancels_pending_quote_timer(lead_job, tmp_path):
    job_kwargs = {"dead_letters": str(tmp_path / "dead")}
    job = lead_job(MissedQuoteRecovery, [quote(0, "1"), quote(1, "2")], **job_kwargs)
    assert published(job) == [] and get_timer_offsets_ms(job) == [50_001, 51_001]
    job = lead_job(MissedQuoteRecovery, contacts=[contact(9, "1")], **job_kwargs)
    assert published(job, "user_id") == [("1",)] and get_timer_offsets_ms(job) == [
        51_001
    ]


def test_timer_does_not_rewrite_other_pending_quotes_of_hot_key(
    spark, lead_job, tmp_path
):
    job_kwargs = {"dead_letters": str(tmp_path / "dead"), "lanes": 1}
    first_job = lead_job(
        MissedQuoteRecovery, [quote(n / 10, "busy") for n in range(400)], **job_kwargs
    )
    first_job.drain()
    schema = f"user_id STRING, lane INT, {PENDING_EVENTS_SCHEMA}"
    state = StateReader(spark, first_job.query_checkpoint(STATE_QUERY), schema, HELD)
    previous_batch = max(state.batches())

    # The first quote has the same timestamp as a pending quote, so they share a timer.
    job = lead_job(
        MissedQuoteRecovery, [quote(39, "busy"), quote(52.45, None)], **job_kwargs
    )
    job.drain()
    updates_df = state.changes(previous_batch, max(state.batches())).filter(
        "NOT deleted"
    )
    assert sorted(len(events) for (events,) in rows(updates_df, "events")) == [5, 11]
    assert job.waiting_quotes().count() == 401 - 25

    job = lead_job(MissedQuoteRecovery, contacts=[contact(60.55, "busy")], **job_kwargs)
    assert len(published(job)) == 401 - 106
    assert get_timer_offsets_ms(job) == [52_501, *range(53_001, 61_001, 1000)]
    assert rows(job.waiting_quotes(), "ts_ms") == [
        (START_MS + 100 * n,) for n in range(25, 106)
    ]


@pytest.mark.parametrize(
    "kind, sql",
    [
        (DelayedLeads, DELAYED_LEADS),
        (DebouncedLeads, DEBOUNCED_LEADS),
        (MissedQuoteRecovery, MISSED_QUOTE_RECOVERY),
    ],
    ids=["delayed", "debounced", "recovered"],
)
def test_timer_output_matches_reference_sql_across_batches(
    spark, lead_job, tmp_path, awkward_dir, kind, sql
):
    logs = generate_edge_case_logs()
    quotes = sorted(
        logs["quotes_created"], key=lambda record: (record["ts"], record["seq"])
    )
    for start in range(0, len(quotes), 430):
        append_log_file(tmp_path / "quotes", quotes[start : start + 430])
    job_kwargs = (
        {"dead_letters": f"{tmp_path}/dead"} if kind is MissedQuoteRecovery else {}
    )
    job = lead_job(kind, contacts=logs["contact_details"], **job_kwargs)
    job.quotes = FolderTopic(job.quotes.path, files_per_batch=1)
    job.drain()
    output_df = request_records(
        job.output.read(spark, "contact_seq BIGINT, wait_ms BIGINT")
    )
    columns = run_sql(sql, awkward_dir).schema.names
    assert assert_matches_sql(output_df.select(*columns), sql, awkward_dir) > 0
    assert not (tmp_path / "checkpoint/handoff/commit=0").exists()


def test_state_store_supports_time_travel_and_change_feed(lead_job):
    contacts = [contact(0, user) for user in "abcd"]
    job = lead_job(
        DelayedLeads, [quote(0, "a"), quote(0, "b"), quote(60, "c")], contacts
    )
    job.drain()
    old_batch = job.store.last_batch()
    job = lead_job(DelayedLeads, [quote(61, "b"), quote(200, "d")])
    job.drain()
    new_batch = job.store.last_batch()
    columns = ("user_id", "deduplicated_number", "forwarded")

    assert rows(job.stored_requests(old_batch), *columns) == [
        ("a", 0, True),
        ("b", 0, True),
        ("c", 0, False),
    ]
    assert rows(job.store.changes(old_batch, new_batch), "batch_no", *columns) == [
        (old_batch + 1, "b", 1, True),
        (old_batch + 1, "d", 0, False),
        (old_batch + 2, "c", 0, True),
    ]
    assert rows(
        job.store.differences(old_batch, new_batch),
        "user_id",
        "change_type",
        "old_count",
    ) == [
        ("b", "repeated", 0),
        ("c", "released", 0),
        ("d", "added", None),
    ]
    assert job.store.differences(new_batch, new_batch).isEmpty()
    with pytest.raises(ValueError, match=f"does not retain batch {new_batch + 1}"):
        job.stored_requests(new_batch + 1)


def test_late_quote_neither_replaces_nor_duplicates_lead(lead_job, tmp_path):
    lead_job(DeduplicatedLeads, [quote(9, "1", "published")], [contact(0, "1")]).drain()
    delete_last_commits(tmp_path)
    job = lead_job(DeduplicatedLeads, [quote(1, "1", "late")])
    assert published(job, "reference") == [("published",)]
    assert rows(job.stored_requests(), "reference", "deduplicated_number") == [
        ("published", 1)
    ]


def test_sources_are_read_once_and_state_is_updated_only_for_users_in_batch(lead_job):
    users = [str(n) for n in range(50)]
    quotes, contacts = (
        [factory(0, user) for user in users] for factory in (quote, contact)
    )
    lead_job(DeduplicatedLeads, quotes, contacts).drain()
    job = lead_job(DeduplicatedLeads, [quote(1, "0")] * 99 + [quote(1, "1")])
    with started([job], interval_ms=0) as runner:
        for query in runner.queries * 2:
            query.processAllAvailable()
        ingest_progress, state_progress = (
            next(batch for batch in query.recentProgress if batch.numInputRows)
            for query in runner.queries
        )
    assert [source.numInputRows for source in ingest_progress.sources] == [
        len(users),
        100,
        0,
    ]
    assert state_progress.stateOperators[0].numRowsUpdated == 2


def test_state_restored_from_kafka_messages_matches_original(spark, lead_job, tmp_path):
    quotes = [
        quote(10, "1", "first", key="e1"),
        quote(500, "1"),
        quote(7, "2", key=None),
    ]
    original_job = lead_job(LedgerUpdates, quotes, [contact(0, "1"), contact(0, "2")])
    original_job.drain()
    messages_df = to_kafka(
        original_job.output.read(spark, LEAD_ORIGIN_COLUMNS)
    ).selectExpr(
        "*", "0 AS partition", "0L AS offset", "current_timestamp() AS timestamp"
    )
    restored_job = LedgerUpdates(
        spark=spark,
        checkpoint=f"{tmp_path}/successor",
        quotes=append_log_file(tmp_path / "no_quotes", []),
        contacts=original_job.contacts,
        output=FolderTopic(f"{tmp_path}/continued"),
    )
    restored_job.restore(
        SimpleNamespace(read=lambda _, *columns: from_kafka(messages_df, *columns))
    )
    restored_job.drain()
    assert (
        rows(restored_job.stored_requests())
        == rows(original_job.stored_requests())
        != []
    )


def test_on_time_quotes_do_not_read_contact_history(lead_job, tmp_path):
    lead_job(
        EnrichedLeads, contacts=[contact(0, "1", "Old"), contact(5, "1", "New")]
    ).drain()
    history_files = list(tmp_path.glob("checkpoint/contact_history/**/*.parquet"))
    for file in history_files:
        # Corrupt the file so that any attempt to read it fails the job.
        file.write_bytes(b"not parquet")
    job = lead_job(
        EnrichedLeads, [quote(5, "1"), quote(7, "1")], [contact(6, "1", "Newer")]
    )
    assert history_files and published(job, "name") == [("New",), ("Newer",)]


def test_history_lookup_prunes_buckets_and_avoids_shuffle(
    spark, tmp_path, at_scale, capsys
):
    table = KeyHistoryTable(
        spark, str(tmp_path), "key STRING, ts_ms BIGINT, seq BIGINT", "key"
    )
    versions_df = spark.range(1000).selectExpr(
        "string(id % 100) AS key", "id AS ts_ms", "id AS seq"
    )
    for _ in range(2):
        table.append(versions_df)
    period_df = spark.range(7, 8).selectExpr(
        "string(id) AS key", "250L AS from_ms", "407L AS to_ms"
    )
    result_df = table.in_force(period_df)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert plan.count("Exchange") == 1 and plan.index("FileScan") < plan.index(
        "Exchange"
    )
    assert rows(result_df, "ts_ms") == [(207,), (307,), (407,)]
