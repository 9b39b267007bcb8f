"""Recover jobs from their published changelogs after their checkpointed state is lost."""

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.times import epoch_ms
from leadline.operators.contacts import DETAIL_FIELDS
from leadline.operators.validation import union_logs
from leadline.plans import inputs
from leadline.session import get_work_dir
from leadline.sources.topics import FolderTopic, TimeRangeTopic
from leadline.streaming.job import drain
from leadline.streaming.leads import LedgerUpdates
from leadline.streaming.words import RunningWordCounts


def changelog_failover(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    at: str = "2024-01-15 12:00",
) -> DataFrame:
    """Fail over the word and lead state stores to new jobs using only their changelogs.

    The first pair of jobs publishes every state update up to ``at``. A second pair, with separate
    checkpoints, restores each key from its latest record and appends to the changelogs. Returns
    one row per key in the final stores, with the record it was restored from, if any.
    """
    base_dir = get_work_dir(spark, work_dir)
    failover_ms = epoch_ms(at)
    drain(_build_jobs(spark, data_dir, base_dir, run_no=1, until_ms=failover_ms))

    word_count_job, ledger_job = _build_jobs(
        spark, data_dir, base_dir, run_no=2, since_ms=failover_ms
    )
    words_df = word_count_job.restore(FolderTopic(f"{base_dir}/words"))
    requests_df = ledger_job.restore(FolderTopic(f"{base_dir}/requests"))
    drain([word_count_job, ledger_job])

    restored_cols = ("record_key", "restored_seq", "restored_count")
    restored_df = union_logs(
        words=words_df.select("word", "seq", "word_count").toDF(*restored_cols),
        requests=requests_df.select("user_id", "seq", "deduplicated_number").toDF(
            *restored_cols
        ),
    )
    final_df = union_logs(
        words=word_count_job.stored_counts().toDF("record_key", "final_count"),
        requests=ledger_job.store.read().selectExpr(
            "user_id AS record_key",
            "deduplicated_number AS final_count",
            "reference",
            *DETAIL_FIELDS,
        ),
    )
    return final_df.join(restored_df, ["log_name", "record_key"], "left").selectExpr(
        "log_name AS store_name",
        *restored_cols,
        "final_count",
        "reference",
        *DETAIL_FIELDS,
    )


def _build_jobs(
    spark: SparkSession, data_dir: str, base_dir: str, run_no: int, **time_range: int
) -> tuple[RunningWordCounts, LedgerUpdates]:
    """Build one run's jobs. Batch IDs restart per run, so each has its own changelog subdirectory."""
    word_count_job = RunningWordCounts(
        spark=spark,
        checkpoint=f"{base_dir}/checkpoints/words-{run_no}",
        lines=TimeRangeTopic(inputs.topic(data_dir, inputs.LINES), **time_range),
        output=FolderTopic(f"{base_dir}/words/run={run_no}"),
    )
    ledger_job = LedgerUpdates(
        spark=spark,
        checkpoint=f"{base_dir}/checkpoints/requests-{run_no}",
        quotes=TimeRangeTopic(inputs.topic(data_dir, inputs.QUOTES), **time_range),
        contacts=TimeRangeTopic(
            inputs.topic(data_dir, inputs.CONTACTS), None, time_range.get("until_ms")
        ),
        output=FolderTopic(f"{base_dir}/requests/run={run_no}"),
    )
    return word_count_job, ledger_job
