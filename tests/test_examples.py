"""Minimal examples of the five main jobs. Names and numbers are synthetic."""

import pytest

from leadline.operators.requests import request_records
from leadline.sources.topics import FolderTopic
from leadline.streaming.leads import DeduplicatedLeads, DelayedLeads, EnrichedLeads
from leadline.streaming.words import LongWords, WordCounter
from tests.logs import START_MS, contact, append_log_file, quote, record, rows

LINES = [
    record(0, None, "some string that we will split by words and filter"),
    record(0, None, "Hey, let's check this string"),
]
QUOTES = [quote(0, "1", "ref1", 1, key="xx1"), quote(0, "1", "ref2", 3, key="xx2")]
REQUEST_COLUMNS = (
    "record_key",
    "user_id",
    "quotes_number",
    "reference",
    "name",
    "deduplicated_number",
)


@pytest.fixture
def lead_job(spark, tmp_path, two_partitions):
    return lambda job_class, quotes: job_class(
        spark=spark,
        checkpoint=f"{tmp_path}/checkpoint",
        quotes=append_log_file(tmp_path / "quotes", quotes),
        contacts=append_log_file(tmp_path / "contacts", [contact(0, "1")]),
        output=FolderTopic(f"{tmp_path}/output"),
    )


def published(job):
    job.drain()
    return rows(request_records(job.output.read(job.spark)), *REQUEST_COLUMNS)


def test_long_words_are_published_in_order(spark, tmp_path):
    lines = append_log_file(tmp_path / "lines", LINES[:1])
    words = FolderTopic(f"{tmp_path}/words")
    LongWords(
        spark=spark, checkpoint=f"{tmp_path}/checkpoint", lines=lines, output=words
    ).drain()
    assert [row.payload for row in words.read(spark).collect()] == ["string", "filter"]


def test_long_word_counts_are_stored_in_state(spark, tmp_path):
    lines = append_log_file(tmp_path / "lines", LINES)
    counter = WordCounter(spark=spark, checkpoint=f"{tmp_path}/checkpoint", lines=lines)
    counter.drain()
    assert rows(counter.stored_counts()) == [("filter", 1), ("string", 2)]


def test_quote_with_matching_contact_produces_request(lead_job):
    assert published(lead_job(EnrichedLeads, QUOTES[:1])) == [
        ("xx1", "1", 1, "ref1", "Ada", 0)
    ]


def test_duplicate_quote_only_increments_stored_counter(lead_job):
    job = lead_job(DeduplicatedLeads, QUOTES)
    assert published(job) == [("xx1", "1", 1, "ref1", "Ada", 0)]
    assert rows(job.store.read(), *REQUEST_COLUMNS) == [
        ("xx1", "1", 1, "ref1", "Ada", 1)
    ]


def test_delayed_request_is_published_once_as_clock_advances(lead_job):
    job = lead_job(DelayedLeads, QUOTES)
    lead = ("1", "1", 1, "ref1", "Ada", 1)
    for seconds, expected in [(0, []), (11, []), (131, [lead]), (251, [lead])]:
        job.clock.advance_to(START_MS + seconds * 1000)
        assert published(job) == expected
