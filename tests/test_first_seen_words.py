"""Tests for the job that publishes first-seen words. All input lines are synthetic."""

from leadline.sources.topics import FolderTopic
from leadline.streaming.job import started
from leadline.streaming.words import FirstSeenWords
from tests.logs import append_log_file, record, rows


def test_publishes_first_seen_words_and_reads_each_line_once(
    spark, tmp_path, two_partitions
):
    append_log_file(
        tmp_path / "lines",
        [record(2, "b", "string"), record(1, "a", "a string string")],
    )
    append_log_file(tmp_path / "lines", [record(3, None, "string, or filter")])
    job = FirstSeenWords(
        spark=spark,
        checkpoint=f"{tmp_path}/checkpoint",
        lines=FolderTopic(f"{tmp_path}/lines", files_per_batch=1),
        output=FolderTopic(f"{tmp_path}/output"),
    )
    with started([job], interval_ms=None) as running:
        (query,) = running.queries
        query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]
    actual = rows(job.output.read(spark, "pos INT"), "payload", "record_key", "pos")
    assert actual == [("filter", None, 2), ("string", "a", 1)]
